"""Grouped counts, conditional rates and shares of a total.

``late_rate`` is the shared shape of every late-delivery report: count the
delivered orders of each group, count the late ones, and give the exact
rounded percentage.  ``with_shares`` attaches each group's percentage of a
grand total.  The totals are a window over the grouped rows, so the input is
aggregated once; a window without keys gathers them in one task, which suits
the few rows of a report and nothing larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exact import percent


def late_rate(df: DataFrame, keys: Sequence[str | Column], late: Column) -> DataFrame:
    """Per group: delivered_orders, late_orders and late_pct (decimal(4,1))."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"))
        .withColumn("late_pct", percent(F.col("late_orders"), F.col("delivered_orders"), 1, 4))
    )


def with_shares(df: DataFrame, parts: dict[str, str], scale: int, precision: int) -> DataFrame:
    """Add, for each `measure -> share_name`, 100 · measure / total over all rows (a report's groups)."""
    everything = Window.partitionBy()
    out = df.withColumns({f"_total_{m}": F.sum(m).over(everything) for m in parts})
    for measure, share in parts.items():
        out = out.withColumn(share, percent(F.col(measure), F.col(f"_total_{measure}"), scale, precision))
    return out.drop(*[f"_total_{m}" for m in parts])
