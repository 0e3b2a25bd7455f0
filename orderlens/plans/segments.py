"""Buyers and products sorted into classes by their place among all others.

A place is found by counting how many persons, or how much sales value, lie beyond
each distinct value (``operators.cumulative``), so no task ever ranks the whole table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.time import day_of
from orderlens.operators.cumulative import total_below
from orderlens.plans.reports import effective, order_item_values
from orderlens.session import work_root
from orderlens.sources.tables import MarketTables

MONEY = DecimalType(22, 2)
NOTHING = Decimal("0.00")
SCORES = 5


def buyer_measures(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: days since the last purchase, orders and spend."""
    bought = orders.select("order_id", "customer_id", day_of(F.col("order_purchase_timestamp")).alias("_day"))
    bought = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id").join(order_item_values(items), "order_id", "left")
    persons = bought.groupBy("customer_unique_id").agg(
        F.max("_day").alias("_last"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("value"), F.lit(NOTHING)).cast(MONEY).alias("spend")
    )
    work_root(persons.sparkSession)  # checkpoints go to the shared folder
    persons = persons.checkpoint()  # read once for every score
    latest = persons.agg(F.max("_last").alias("_latest"))
    return persons.crossJoin(latest).select("customer_unique_id", F.datediff("_latest", "_last").alias("recency_days"), "orders", "spend")


def with_score(persons: DataFrame, worse_first: F.Column, out: str) -> DataFrame:
    """Add a score from 1 to `SCORES` by the share of persons who are strictly worse; equal values share a score."""
    ranked = persons.withColumn("_value", worse_first)
    worse = total_below(ranked, "_value", F.lit(1), "_worse").crossJoin(persons.agg(F.count(F.lit(1)).alias("_n")))
    score = F.expr(f"int(1 + (_worse * {SCORES}) div _n)")
    return ranked.join(worse.select("_value", score.alias(out)), "_value").select(*persons.columns, out)


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of every buyer, each scored against all other buyers."""
    t = MarketTables(spark, root)
    persons = buyer_measures(effective(t.orders), t.customers, t.items)
    scored = with_score(persons, -F.col("recency_days"), "recency_score")
    scored = with_score(scored, F.col("orders"), "frequency_score")
    return with_score(scored, F.col("spend"), "spend_score")


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every product's goods value, the value sold of better products, and its class.

    Class A holds the products with which sales reach 80 % of all value, class B those up to 95 %.
    """
    t = MarketTables(spark, root)
    sold = t.items.select("order_id", "product_id", "price").join(effective(t.orders).select("order_id"), "order_id")
    value = sold.groupBy("product_id").agg(F.sum("price").alias("_sold"))
    products = t.products.select("product_id").join(value, "product_id", "left")
    products = products.select("product_id", F.coalesce("_sold", F.lit(NOTHING)).cast(MONEY).alias("goods_value"), (-F.coalesce("_sold", F.lit(NOTHING))).alias("_value"))
    above = total_below(products, "_value", F.col("goods_value"), "_above")
    total = products.agg(F.sum("goods_value").alias("_total"))
    part = lambda percent: F.col("_above") * 100 < F.col("_total") * percent
    return products.join(above, "_value").crossJoin(total).select(
        "product_id", "goods_value", F.col("_above").cast(MONEY).alias("value_above"), F.when(part(80), "A").when(part(95), "B").otherwise("C").alias("abc_class")
    )
