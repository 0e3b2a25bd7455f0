"""Live boards over table streams: status counts, hourly value, late
deliveries per day and daily review scores.

A board is a streaming aggregation in complete mode whose full result is
written to a Parquet table after every micro-batch through ``foreachBatch``
with overwrite.  Overwriting is idempotent, and Spark replays an unfinished
micro-batch after a restart with the same files (its offsets are logged
before it runs), so restarts neither lose nor double rows.  Nothing is
dropped for arriving late: the boards keep all-time state instead of
watermarking it away, and exact repeated rows are removed with streaming
deduplication, whose state holds one entry per distinct key.  For very large
streams, run them with the RocksDB state store provider so that state lives
on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.time import day_of
from orderlens.schema import TableSpec


def table_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under `path` (a folder or a glob) with the table's declared schema."""
    reader = spark.readStream.schema(spec.struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_files(root: str, name: str) -> str:
    """Glob naming exactly one table's file or folder inside a folder of tables."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def run_board(
    board: DataFrame,
    table: str,
    checkpoint: str,
    on_batch: Callable[[int], None] | None = None,
) -> None:
    """Process everything available and keep `table` equal to the board's full result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        batch.write.mode("overwrite").parquet(table)

    query = (
        board.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def status_board(orders: DataFrame) -> DataFrame:
    """Distinct order ids seen with each status (an id with two statuses counts under both)."""
    return (
        orders.select("order_status", "order_id")
        .dropDuplicates(["order_status", "order_id"])
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def hourly_value_board(items: DataFrame, purchase_times: DataFrame) -> DataFrame:
    """Units and goods value per tumbling hour of the order's purchase time.

    `purchase_times` is a static table of (order_id, purchase_ts), one row
    per order id.
    """
    cols = items.columns
    return (
        items.dropDuplicates(cols)
        .join(purchase_times, "order_id")
        .groupBy(F.window("purchase_ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast(DecimalType(22, 2)).alias("goods_value"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "units",
            "goods_value",
        )
    )


def earliest_purchase_times(orders: DataFrame) -> DataFrame:
    """(order_id, purchase_ts): the earliest purchase time among the rows of each order id."""
    return orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchase_ts"))


def late_delivery_board(orders: DataFrame) -> DataFrame:
    """Per delivery day: distinct delivered order ids, and those delivered after the estimate."""
    rows = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        day_of(F.col("order_delivered_customer_date")).alias("day"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
    )
    delivered = rows.select("day", "order_id", F.lit("delivered").alias("kind"))
    late = rows.where(F.col("_late")).select("day", "order_id", F.lit("late").alias("kind"))
    return (
        delivered.unionByName(late)
        .dropDuplicates(["kind", "day", "order_id"])
        .groupBy("day")
        .agg(
            F.count_if(F.col("kind") == "delivered").alias("delivered"),
            F.count_if(F.col("kind") == "late").alias("late"),
        )
    )


def review_score_board(reviews: DataFrame) -> DataFrame:
    """Per review creation day: distinct reviews, scored ones and their mean score."""
    return (
        reviews.dropDuplicates(reviews.columns)
        .groupBy(day_of(F.col("review_creation_date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_score").alias("scored"),
            F.avg("review_score").alias("mean_score"),
        )
    )
