"""Bulk copy of snapshot tables into a relational database over JDBC.

Each table is written with ``mode('overwrite')`` so an earlier copy is
replaced, and with ``createTableColumnTypes`` so the database table gets the
declared types (text with length limits, exact decimals, smallint, integer,
zoneless timestamps) instead of Spark's defaults.  Executors write in
parallel, one connection per partition, in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schema
from orderlens.sources.tables import read_table


def column_types(spec: schema.TableSpec) -> str:
    """The `createTableColumnTypes` option for a table: declared database types."""
    parts = []
    for col in spec.columns:
        t = col.dtype
        if isinstance(t, T.StringType):
            db = f"VARCHAR({col.limit})" if col.limit else "TEXT"
        elif isinstance(t, T.DecimalType):
            db = f"DECIMAL({t.precision},{t.scale})"
        elif isinstance(t, T.ShortType):
            db = "SMALLINT"
        elif isinstance(t, T.IntegerType):
            db = "INTEGER"
        elif isinstance(t, T.TimestampNTZType):
            db = "TIMESTAMP"
        else:
            raise TypeError(f"no database type for {t}")
        parts.append(f"{col.name} {db}")
    return ", ".join(parts)


def write_table(df: DataFrame, url: str, spec: schema.TableSpec, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Create or replace `spec.name` in the database and write every row of `df`."""
    (
        df.select(*spec.column_names)
        .write.mode("overwrite")
        .option("createTableColumnTypes", column_types(spec))
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, spec.name, properties=properties)
    )


def copy_snapshot(spark: SparkSession, snapshot: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Copy all nine tables of a published snapshot; return (table_name, rows_copied) read back."""
    counts = []
    for spec in schema.ALL_TABLES:
        write_table(read_table(spark, snapshot, spec.name), url, spec, properties)
        copied = spark.read.jdbc(url, spec.name, properties=properties).agg(F.count(F.lit(1)).alias("n")).collect()[0].n
        counts.append((spec.name, copied))
    return spark.createDataFrame(counts, "table_name string, rows_copied long")
