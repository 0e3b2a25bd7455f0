"""Typed coercion of text columns, with every unparsable value accounted for.

A CSV table is first read with every column as text; each column is then
converted to its declared type here.  A value that is present but cannot be
converted exactly is a type violation, never a silent null:

* integers and smallints: optional sign and digits, surrounding blanks
  allowed, within the type's range;
* decimals: plain decimal notation; extra fractional digits round half away
  from zero; values beyond the precision are violations;
* timestamps: ``yyyy-MM-dd HH:mm[:ss[.ffffff]]`` (or ``T`` as separator) on a
  real calendar day, read without any time-zone shift.

Checking the text shape first matters: a bare cast accepts ``2018`` as a
timestamp and other forms a typed reader would misread.  Everything is a
built-in expression, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import TableSpec

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"


def coerce_column(text: Column, dtype: T.DataType) -> Column:
    """The typed value of a text column, or null when absent or invalid."""
    if isinstance(dtype, T.StringType):
        return text
    value = F.trim(text)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.LongType)):
        return F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(value.rlike(_DECIMAL), value.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(value.rlike(_TIMESTAMP), F.regexp_replace(value, "T", " ").try_cast(dtype))
    raise TypeError(f"no coercion to {dtype}")


def typed_columns(spec: TableSpec) -> list[Column]:
    """The declared columns converted from their text form."""
    return [coerce_column(F.col(c.name), c.dtype).alias(c.name) for c in spec.columns]


def first_invalid(spec: TableSpec) -> Column:
    """Over a text row: the name of the first column whose value does not convert, or null."""
    expr = None
    for c in spec.columns:
        bad = F.col(c.name).isNotNull() & coerce_column(F.col(c.name), c.dtype).isNull()
        expr = F.when(bad, F.lit(c.name)) if expr is None else expr.when(bad, F.lit(c.name))
    return expr


def type_violations(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Per column that is not text: values present, and those of them that do not convert to the declared type."""
    typed = [c for c in spec.columns if not isinstance(c.dtype, T.StringType)]
    if not typed:
        return text.sparkSession.createDataFrame([], "table_name string, column_name string, values_checked long, violations long")
    counts = []
    for c in typed:
        bad = F.col(c.name).isNotNull() & coerce_column(F.col(c.name), c.dtype).isNull()
        counts.append(F.struct(F.lit(c.name).alias("column_name"), F.count(c.name).alias("values_checked"), F.count_if(bad).alias("violations")))
    return text.agg(F.array(*counts).alias("_e")).select(F.explode("_e").alias("_e")).select(F.lit(spec.name).alias("table_name"), "_e.*")
