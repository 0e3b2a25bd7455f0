"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def changed_keys(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose row differs, with both whole rows and the kind of ``change``.

    Keys are unique and not null.  Nulls equal nulls.  The row that a version lacks is null.
    """
    old = before.select(*key, F.struct(*before.columns).alias("before"))
    new = after.select(*key, F.struct(*before.columns).alias("after"))
    kind = F.when(F.col("before").isNull(), ADDED).when(F.col("after").isNull(), REMOVED).otherwise(CHANGED)
    both = old.join(new, list(key), "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    return both.select("before", "after", kind.alias("change"))


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """The rows that were added, removed or changed, with their kind of ``change``.

    A changed row comes as it is now.  Without a key, equal rows are matched one to one
    and the surplus on either side was added or removed.
    """
    columns = before.columns
    if key:
        return changed_keys(before, after, key).select(F.coalesce("after", "before").alias("row"), "change").select("row.*", "change")
    # Equal rows are counted before they are shuffled, however often one repeats.
    side = lambda df, sign: df.groupBy(*columns).agg((F.count(F.lit(1)) * sign).alias("_n"))
    surplus = side(before, -1).unionByName(side(after, 1)).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))
    return surplus.select(*columns, F.when(F.col("_n") > 0, ADDED).otherwise(REMOVED).alias("change"), each.alias("_each")).drop("_each")


def changed_groups(before: DataFrame, after: DataFrame, group: str) -> DataFrame:
    """The values of ``group`` whose rows differ in any column, number or repeats; nulls equal nulls.

    Each version's rows of a group are added up as 128-bit digests, in whatever order they come.
    """
    columns = before.columns
    # Nulls are told apart by a text of their own; the length in front keeps neighbouring values apart.
    text = lambda c: F.col(c).cast("string")
    whole = F.concat(*[F.coalesce(F.concat(F.length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in columns])
    part = lambda first: F.conv(F.substring("_digest", first, 8), 16, 10).cast("long")
    starts = range(1, 33, 8)

    def side(df: DataFrame, sign: int) -> DataFrame:
        digests = df.select(group, F.md5(whole.cast("binary")).alias("_digest"))
        return digests.groupBy(group).agg((F.count(F.lit(1)) * sign).alias("_n"), *[(F.sum(part(i)) * sign).alias(f"_{i}") for i in starts])

    sums = ["_n", *[f"_{i}" for i in starts]]
    both = side(before, -1).unionByName(side(after, 1)).groupBy(group).agg(*[F.sum(c).alias(c) for c in sums])
    return both.where(" or ".join(f"{c} != 0" for c in sums)).select(group)
