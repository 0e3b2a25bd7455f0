"""Exports of the tables: CSV in the extract's dialect, and a database copy.

``csv_round_trip`` proves the CSV dialect lossless on the real tables: every
table is written out, read back with its declared schema, and compared with
the original as a multiset (one aggregation over both sides tagged, so no
row is collected to the driver).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.session import work_root
from orderlens.sources.csv_dialect import read_csv, write_csv
from orderlens.sources.tables import MarketTables


def multiset_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of a, rows of b, and rows_matched, the size of their multiset intersection."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("_ca"), F.sum("_b").alias("_cb"))
    return per_row.agg(
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("long").alias("rows_a"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("long").alias("rows_b"),
        F.coalesce(F.sum(F.least("_ca", "_cb")), F.lit(0)).cast("long").alias("rows_matched"),
    )


def round_trip_table(spark: SparkSession, df: DataFrame, spec: schema.TableSpec, folder: str) -> DataFrame:
    """Write one table as CSV, read it back typed, and count written, read and matched rows."""
    write_csv(df, folder)
    back = read_csv(spark, folder, spec)
    return multiset_overlap(df, back).select(
        F.lit(spec.name).alias("table_name"),
        F.col("rows_a").alias("rows_written"),
        F.col("rows_b").alias("rows_read"),
        "rows_matched",
    )


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export every table to CSV in the extract's dialect, read it back typed, and compare."""
    t = MarketTables(spark, root)
    base = "/".join([work_root(spark), "orderlens", "csv", uuid.uuid4().hex])
    frames = [round_trip_table(spark, t.raw(ts.name), ts, f"{base}/{ts.name}") for ts in schema.ALL_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)
