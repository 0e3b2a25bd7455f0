"""Seller reports: a per-seller scorecard and the top sellers of each state.

Item rows are reduced to one row per (seller, order) with partial
aggregation before anything else; a seller holding a large share of all
items then contributes one row per order, and the later join to orders is
keyed on order_id, which no seller can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.exact import percent
from orderlens.operators.ranking import top_n_per_group
from orderlens.plans.reports import is_late
from orderlens.plans.reviews import distinct_reviews
from orderlens.sources.tables import MarketTables

MONEY_TOTAL = DecimalType(22, 2)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller with items: orders, units, sales, delivered and late orders, mean review score."""
    t = MarketTables(spark, root)
    per_seller_order = (
        t.items.groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("_units"), F.sum("price").alias("_goods"))
        .join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    )
    orders = t.orders.select(
        "order_id",
        ((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()).alias("_delivered"),
        is_late().alias("_late"),
    )
    scores = (
        distinct_reviews(t.reviews)
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_scored"))
    )
    rows = per_seller_order.join(orders, "order_id", "left").join(scores, "order_id", "left")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_goods").cast(MONEY_TOTAL).alias("goods_value"),
        F.count_if(F.col("_delivered")).alias("delivered_orders"),
        F.count_if(F.col("_delivered") & F.col("_late")).alias("late_orders"),
        F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_scored")).alias("mean_score"),
    )


def top_sellers_by_revenue_per_state(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five sellers with the highest merchandise value in each seller state."""
    t = MarketTables(spark, root)
    goods = t.items.groupBy("seller_id").agg(F.sum("price").cast(MONEY_TOTAL).alias("goods_value"))
    per_seller = goods.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    return top_n_per_group(
        per_seller,
        ["seller_state"],
        [F.col("goods_value").desc_nulls_last(), F.col("seller_id").asc()],
        n,
        "state_rank",
    ).select("seller_state", "seller_id", "goods_value", "state_rank")


def seller_handoff_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders handed to the carrier, and those handed over after the seller's shipping limit.

    An order's limit for a seller is the earliest shipping_limit_date among
    that seller's valid items in the order; the hand-off is late when the
    order's carrier date is strictly later.  Only valid orders with a carrier
    date count, and only sellers of the seller table.
    """
    t = MarketTables(spark, root)
    limits = t.items.groupBy("seller_id", "order_id").agg(F.min("shipping_limit_date").alias("_limit"))
    handed = t.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    rows = limits.join(handed, "order_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    return (
        rows.groupBy("seller_id", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("handed_orders"),
            F.count_if(F.col("order_delivered_carrier_date") > F.col("_limit")).alias("late_handoffs"),
        )
        .withColumn("late_pct", percent(F.col("late_handoffs"), F.col("handed_orders"), 2, 5))
    )
