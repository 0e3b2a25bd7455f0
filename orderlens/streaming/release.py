"""Releases orders for dispatch once they are paid in full, from the streams of items and payments.

Both streams feed one running sum per order, so either may run ahead of the other by any time.  State
is kept for every order and every distinct row: nothing is dropped for arriving late, and repeated
rows count once.  Each micro-batch writes only the orders whose sums it changed; the newest entry of an
order is its state.  A replayed batch overwrites its own entries.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(22, 2)


def order_sums(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: the value of its items, what was paid, and whether it can be released."""
    nothing = F.lit(Decimal("0.00"))
    sold = items.dropDuplicates(items.columns).select(
        "order_id", F.coalesce(F.col("price") + F.col("freight_value"), nothing).cast(MONEY).alias("_value"), nothing.cast(MONEY).alias("_paid"), F.lit(1).alias("_items")
    )
    paid = payments.dropDuplicates(payments.columns).select(
        "order_id", nothing.cast(MONEY).alias("_value"), F.coalesce("payment_value", nothing).cast(MONEY).alias("_paid"), F.lit(0).alias("_items")
    )
    sums = sold.unionByName(paid).groupBy("order_id").agg(
        F.sum("_value").cast(MONEY).alias("items_value"), F.sum("_paid").cast(MONEY).alias("paid_value"), F.sum("_items").alias("_items")
    )
    released = (F.col("_items") > 0) & (F.col("paid_value") >= F.col("items_value"))
    return sums.select("order_id", "items_value", "paid_value", released.alias("released"))


def run_release(sums: DataFrame, out: str, checkpoint: str, on_batch: Callable[[int], None] | None = None) -> None:
    """Process everything available and log the changed orders of each micro-batch under `out`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = sums.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def release_table(spark: SparkSession, out: str) -> DataFrame:
    """The newest state of every order."""
    log = spark.read.parquet(f"{out}/batch_id=*")
    newest = log.groupBy("order_id").agg(F.max(F.struct("_batch", "items_value", "paid_value", "released")).alias("_last"))
    return newest.select("order_id", "_last.items_value", "_last.paid_value", "_last.released")
