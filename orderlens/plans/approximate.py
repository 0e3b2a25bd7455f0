"""Approximate reports for very large tables.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  A sketch is one
value of bounded size per group and merges map-side, so a count over billions of
ids never shuffles the ids themselves.  Quantiles use Spark's
``percentile_approx`` summaries, again fixed-size and mergeable.

Heavy hitters need no sketch in Spark: a grouped count with partial
aggregation already sends at most one row per seller per task, and its
result is exact, which is within any error bound.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import days_between
from orderlens.plans.reports import delivered
from orderlens.sources.tables import MarketTables

# Sketches with 2^k registers have a relative standard deviation of about 1.04 / sqrt(2^k).
# Six deviations fit the 5% allowed for buyers, and almost five the 2% allowed for orders.
BUYER_SKETCH, ORDER_SKETCH = 14, 16
# Rank accuracy of the quantile summaries: rank error at most 1/10000.
QUANTILE_ACCURACY = 10_000
# Share of all item rows that makes a seller a heavy hitter (compared exactly).
HEAVY_HITTER_SHARE = "0.01"


def approx_distinct_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct persons per customer state, over customers as given."""
    customers = MarketTables(spark, root).raw("shop_customers")
    return customers.groupBy(F.col("customer_state").alias("state")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", BUYER_SKETCH)).cast("double").alias("persons_estimate")
    )


def approx_delivery_day_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: delivered orders and estimated 50th, 90th and 99th percentile delivery days."""
    t = MarketTables(spark, root)
    rows = delivered(t.orders).join(t.customers.select("customer_id", "customer_state"), "customer_id")
    days = days_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
        .select("state", "delivered_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_top_sellers(spark: SparkSession, root: str, share: str = HEAVY_HITTER_SHARE) -> DataFrame:
    """Sellers holding at least `share` of all item rows (as given), with their row counts."""
    items = MarketTables(spark, root).raw("shop_order_items")
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_rows"))
    # A global aggregate is exactly one row; attaching it to every seller is no pairwise join.
    total = per_seller.agg(F.sum("_rows").alias("_total"))
    return (
        per_seller.crossJoin(total)
        .where(F.col("_rows") >= F.col("_total") * F.lit(Decimal(str(share))))
        .select("seller_id", F.col("_rows").cast("double").alias("units_estimate"))
    )


def approx_order_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct order ids in orders, items and payments, as given."""
    t = MarketTables(spark, root)

    def estimate(name: str, alias: str) -> DataFrame:
        return t.raw(name).agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", ORDER_SKETCH)).cast("double").alias(alias))

    # Three one-row estimates side by side.
    return (
        estimate("shop_orders", "orders_total")
        .crossJoin(estimate("shop_order_items", "orders_with_items"))
        .crossJoin(estimate("shop_order_payments", "orders_with_payments"))
    )
