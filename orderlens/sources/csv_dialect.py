"""The extract's CSV dialect: writing tables out and reading them back typed.

Dialect: UTF-8, a header line, comma separated, fields quoted with double
quotes and inner quotes doubled.  A null is an empty unquoted field; an
empty string is a quoted empty field.  Values keep leading and trailing
blanks, CR and LF, quotes, emoji and accents.

Reading binds columns by position to the declared schema (header names are
skipped, never trusted) and never infers types.  Spark's reader would turn a
quoted empty field into null when ``nullValue`` is the empty string, so the
reader sets ``nullValue`` to a sentinel that never occurs in data: an
unquoted empty field then maps to null and a quoted one to ``''``.  Files
with quoted line breaks cannot be split between tasks; a table is read as a
folder of files, one task per file, so parallelism comes from writing
several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.schema import TableSpec

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NULL_SENTINEL = "\u0001NULL\u0001"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as a folder of CSV files in the extract's dialect."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", WRITE_TIMESTAMP_FORMAT)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True) -> DataFrame:
    """Read CSV files of one table with its declared schema, failing on malformed rows."""
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", str(multiline).lower())
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", "true")
        .schema(spec.struct)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True) -> DataFrame:
    """Read CSV files of one table with every declared column as text (for strict coercion)."""
    text_schema = T.StructType([T.StructField(c.name, T.StringType(), True) for c in spec.columns])
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", str(multiline).lower())
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("enforceSchema", "true")
        .schema(text_schema)
        .csv(path)
    )
