"""Simple models fitted on the whole data with distributed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.sources.tables import MarketTables

EXACT = DecimalType(38, 4)


def fit_line_from_sums(sums: DataFrame) -> DataFrame:
    """Ordinary least squares y = intercept + slope·x from exact sufficient statistics.

    `sums` has one row: n, sx, sy, sxx, sxy, syy as exact decimals.  The
    centred products n·sxy - sx·sy and so on are formed exactly, then divided
    once in floating point, so the fit does not depend on summation order
    and suffers no cancellation.
    """
    n, sx, sy = F.col("n").cast(EXACT), F.col("sx").cast(EXACT), F.col("sy").cast(EXACT)
    cxy = (n * F.col("sxy").cast(EXACT) - sx * sy).cast("double")
    cxx = (n * F.col("sxx").cast(EXACT) - sx * sx).cast("double")
    cyy = (n * F.col("syy").cast(EXACT) - sy * sy).cast("double")
    slope = F.try_divide(cxy, cxx)
    return sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.try_divide(F.col("sy").cast("double") - slope * F.col("sx").cast("double"), F.col("n").cast("double")).alias(
            "intercept"
        ),
        slope.alias("slope"),
        F.try_divide(cxy * cxy, cxx * cyy).alias("r2"),
    )


def freight_weight_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of freight value against product weight, one pair per valid item.

    Items are reduced to per-product sums before the join (weight is a
    product attribute), so a best-selling product cannot skew the join, and
    the sums over items follow exactly from the per-product ones.
    """
    t = MarketTables(spark, root)
    y = F.col("freight_value")
    per_product = (
        t.items.where(y.isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("k"), F.sum(y).alias("y1"), F.sum(y * y).alias("y2"))
    )
    weights = t.products.where(F.col("product_weight_g").isNotNull()).select(
        "product_id", F.col("product_weight_g").cast("long").alias("x")
    )
    joined = per_product.join(weights, "product_id")
    sums = joined.agg(
        F.sum("k").alias("n"),
        F.sum((F.col("k") * F.col("x")).cast(DecimalType(38, 0))).alias("sx"),
        F.sum("y1").alias("sy"),
        F.sum((F.col("k") * F.col("x")).cast(DecimalType(20, 0)) * F.col("x").cast(DecimalType(10, 0))).alias("sxx"),
        F.sum(F.col("x").cast(DecimalType(20, 0)) * F.col("y1")).alias("sxy"),
        F.sum("y2").alias("syy"),
    )
    return fit_line_from_sums(sums)
