"""Weekly demand per product category, forecast for the coming weeks.

Each category is one row with its series of weekly units, newest week first.  A
forecast repeats the mean of the last few weeks.  How many weeks are averaged is
chosen for all categories together: the span whose forecasts would have been
closest on earlier weeks, none of which the forecast itself is tested on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import day_of
from orderlens.plans.reports import effective
from orderlens.sources.tables import MarketTables

AHEAD = 4                      # weeks forecast at once
SPANS = (1, 2, 4, 8, 13, 26)   # weeks that may be averaged
TRIALS = 13                    # earlier weeks from which each span is tried


def weekly_series(days: DataFrame) -> DataFrame:
    """(category, latest, units): per category the units of every week, the one that ends on the latest day first.

    `days` has one row per unit sold, with its category and day.
    """
    latest = days.agg(F.max("day").alias("latest"), F.min("day").alias("_first"))
    weeks = days.groupBy("category", "day").agg(F.count(F.lit(1)).alias("n")).crossJoin(latest)
    week = (F.datediff("latest", "day") / 7).cast("int")
    weeks = weeks.groupBy("category", "latest", (F.datediff("latest", "_first") / 7).cast("int").alias("oldest"), week.alias("week")).agg(F.sum("n").alias("n"))
    # One entry per week: the series of a category stays short however many units it sells.
    sold = weeks.groupBy("category", "latest", "oldest").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("_sold"))
    units = F.transform(F.sequence(F.lit(0), "oldest"), lambda w: F.coalesce(F.col("_sold")[w], F.lit(0)))
    return sold.select("category", "latest", units.alias("units"))


def _mean(first: F.Column | int, span: int) -> F.Column:
    """Mean of `span` weeks from the week numbered `first` backwards; weeks before the series count as none sold."""
    history = F.slice("units", F.lit(first) + 1, F.lit(span))
    return F.aggregate(history, F.lit(0).cast("long"), lambda a, b: a + b) / F.lit(float(span))


def _forecast(series: DataFrame, known: int, out: str) -> DataFrame:
    """Add the forecast made when the newest `known` weeks were still to come."""
    def miss(span: int) -> F.Column:
        trials = F.sequence(F.lit(known + AHEAD), F.lit(known + AHEAD + TRIALS - 1))
        squares = lambda first: F.aggregate(
            F.slice("units", first - AHEAD + 1, F.lit(AHEAD)), F.lit(0.0), lambda a, u: a + (u - _mean(first, span)) * (u - _mean(first, span))
        )
        return F.aggregate(trials, F.lit(0.0), lambda a, first: a + squares(first))

    # One row for the whole table: the best span.
    best = series.agg(F.array_min(F.array(*[F.struct(F.sum(miss(s)).alias("miss"), F.lit(s).alias("span")) for s in SPANS])).alias("_best"))
    choice = F.coalesce(*[F.when(F.col("_best.span") == s, _mean(known, s)) for s in SPANS])
    return series.crossJoin(best).withColumn(out, choice).drop("_best")


def forecast_weeks(days: DataFrame) -> DataFrame:
    """Forecasts for the last known weeks, made without them, and for the coming weeks."""
    series = _forecast(_forecast(weekly_series(days), AHEAD, "_tested"), 0, "_coming")
    # Week 0 is the latest known week, and week -1 the first to come.
    rows = series.select("*", F.explode(F.sequence(F.lit(-AHEAD), F.lit(AHEAD - 1))).alias("_week"))
    past = F.col("_week") >= 0
    return rows.select(
        "category",
        F.date_sub("latest", F.col("_week") * 7 + 6).alias("week_start"),
        F.when(past, F.get("units", F.greatest("_week", F.lit(0)))).cast("long").alias("units"),
        F.when(past, F.col("_tested")).otherwise(F.col("_coming")).alias("forecast"),
    )


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per category and week: four known weeks with their forecast, and the coming four."""
    t = MarketTables(spark, root)
    sold = t.items.select("order_id", "product_id").join(effective(t.orders).select("order_id", "order_purchase_timestamp"), "order_id")
    sold = sold.join(t.products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
    return forecast_weeks(sold.select("category", day_of(F.col("order_purchase_timestamp")).alias("day")))
