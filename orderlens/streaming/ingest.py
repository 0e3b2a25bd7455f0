"""Incremental, restartable ingest of order files into a keyed orders table.

The table is a log: a micro-batch writes its own distinct rows into a folder of
its own and touches nothing else, so its work follows the new rows, not the size
of the table.  Spark replays an unfinished batch with the same files after
a restart, and a replayed batch overwrites exactly its own folder, so stopping
and restarting at any point neither loses nor doubles a row.

Keys are settled when the table is read, with one aggregation on the key (see
``operators.validity``): an id is in the orders table while all its rows, however many
batches apart they arrived, are equal.  As soon as a different one arrives, the id
leaves the table and its rows are in quarantine, with those that lack an id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.validity import key_not_null, valid_rows
from orderlens.schema import ORDERS


def append_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the distinct rows of one micro-batch; a repeated call replaces them."""
    batch.select(*ORDERS.column_names).distinct().write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def ingest_orders(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> None:
    """Ingest every available order file under `source` into the keyed table at `out`."""
    reader = spark.readStream.schema(ORDERS.struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        append_batch(batch, batch_id, out)

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _arrived(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ORDERS.struct).parquet(f"{out}/batch_id=*")


def keyed_orders(spark: SparkSession, out: str) -> DataFrame:
    """The ingested orders table: one row per valid order id, eight order columns."""
    return valid_rows(_arrived(spark, out), ORDERS.key)


def quarantined_orders(spark: SparkSession, out: str) -> DataFrame:
    """Rows held back: every distinct row of a conflicting id, and rows without an id."""
    rows, key = _arrived(spark, out).distinct(), list(ORDERS.key)
    conflicting = rows.where(key_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*key)
    held = rows.join(conflicting, key, "left_semi").withColumn("status", F.lit("conflict"))
    return held.unionByName(rows.where(~key_not_null(key)).withColumn("status", F.lit("null_key")))
