"""Key validation: turn a raw keyed table into one row per valid key.

A key is valid when it is fully non-null and every row holding it is the
same row; exact copies then load once, and a key held by two different rows
is dropped altogether.  The check is one aggregation on the key: each group
keeps the smallest and the largest whole row and survives when the two are
equal (nulls compare equal).  Because min and max combine map-side, copies of
a hot key are reduced to one row per task before the shuffle, so a key or a
group of copies holding a large share of the table does not overload one
reducer.  The result is hash-partitioned on the key, which later joins and
aggregations on the same key reuse without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_not_null(key: Sequence[str]) -> Column:
    """True when every part of the key is present."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def valid_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is non-null and held by exactly one distinct row."""
    key = list(key)
    cols = df.columns
    rest = [c for c in cols if c not in key]
    if not rest:
        return df.where(key_not_null(key)).distinct()
    whole = F.struct(*[F.col(c) for c in rest])
    return (
        df.where(key_not_null(key))
        .groupBy(*key)
        .agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*[F.col(k) for k in key], *[F.col("_lo")[c].alias(c) for c in rest])
        .select(*cols)
    )
