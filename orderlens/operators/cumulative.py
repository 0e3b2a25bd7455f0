"""Running totals over a whole table without sorting it in one task.

A window without partitions would gather all rows in one task.  Here values are
dealt into ranges, each range adds up its own rows, and only the ranges' sums,
one row for each partition, are added up in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import work_root


def total_below(df: DataFrame, value: str, amount: F.Column, out: str) -> DataFrame:
    """One row per distinct `value`, with the sum of `amount` over all rows of a smaller value.

    The sum is zero for the smallest value.  Rows without a value are left out.
    """
    work_root(df.sparkSession)  # checkpoints go to the shared folder
    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum(amount).alias("_amount"))
    # Written once, because the limits of the ranges are estimated anew on every run.
    ranged = per_value.repartitionByRange(value).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum("_amount").alias("_sum"))
    ranges = ranges.select("_range", F.sum("_sum").over(earlier).alias("_earlier"))
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    total = F.coalesce("_earlier", zero) + F.coalesce(F.sum("_amount").over(within), zero)
    return ranged.join(ranges, "_range").select(value, total.alias(out))
