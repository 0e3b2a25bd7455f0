"""Products that buyers put in the same order.

Every order's products are paired with each other, so the work of an order grows
with the square of its products.  Orders of more than ``PART`` products are cut into
parts, and each two parts meet in a join key of their own: a very large order is
spread over many tasks, and no pair is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import MarketTables

PART = 1_000


def product_pairs(items: DataFrame, part: int = PART) -> DataFrame:
    """(order_id, product_a, product_b) for every two products of an order, the smaller id first."""
    held = items.select("order_id", "product_id").distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / part).cast("int")
    dealt = held.select("order_id", "product_id", parts.alias("_parts")).withColumn("_part", F.pmod(F.xxhash64("product_id"), "_parts").cast("int"))
    # The key of two parts is (lower, higher).
    one = dealt.select("order_id", F.col("product_id").alias("one"), F.col("_part").alias("_low"), F.explode(F.sequence("_part", F.col("_parts") - 1)).alias("_high"))
    other = dealt.select("order_id", F.col("product_id").alias("other"), F.explode(F.sequence(F.lit(0), "_part")).alias("_low"), F.col("_part").alias("_high"))
    met = one.join(other, ["order_id", "_low", "_high"]).where((F.col("_low") < F.col("_high")) | (F.col("one") < F.col("other")))
    return met.select("order_id", F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))


def pair_lift(items: DataFrame, part: int = PART) -> DataFrame:
    """Per pair of products: how many orders hold both, and how much more often than chance."""
    counts = items.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"))
    orders = items.agg(F.count_distinct("order_id").alias("_n"))
    together = product_pairs(items, part).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        together = together.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.col("_n") / expected
    # The number of orders is a single row.
    return together.crossJoin(orders).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, as a base for recommendations."""
    return pair_lift(MarketTables(spark, root).items)
