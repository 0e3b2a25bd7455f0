"""Payment reports: type mix, installments, and payments against item values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.exact import exact_mean
from orderlens.operators.rates import with_shares
from orderlens.plans.reports import order_item_values
from orderlens.sources.tables import MarketTables

MONEY_TOTAL = DecimalType(22, 2)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type: payment rows, distinct orders, value and share of all value."""
    payments = MarketTables(spark, root).payments
    per_pair = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v")
    )
    per_type = per_pair.groupBy("payment_type").agg(
        F.sum("_n").cast("long").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_v").cast(MONEY_TOTAL).alias("total_value"),
    )
    return with_shares(per_type, {"total_value": "value_pct"}, 2, 5)


def installment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit card payments per number of installments, with exact mean value."""
    payments = MarketTables(spark, root).payments
    return (
        payments.where(F.col("payment_type") == "credit_card")
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY_TOTAL).alias("total_value"))
        .withColumn("mean_value", exact_mean(F.col("total_value"), F.col("payments"), 2, 18))
    )


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders whose payments do not add up to the value of their items."""
    t = MarketTables(spark, root)
    zero = F.lit(Decimal("0.00"))
    items_value = order_item_values(t.items).withColumnRenamed("value", "_items")
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    both = (
        t.orders.select("order_id")
        .join(items_value, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("_items"), zero).cast(MONEY_TOTAL).alias("items_value"),
            F.coalesce(F.col("_paid"), zero).cast(MONEY_TOTAL).alias("paid_value"),
        )
    )
    return both.where(F.col("items_value") != F.col("paid_value")).withColumn(
        "difference", (F.col("paid_value") - F.col("items_value")).cast(MONEY_TOTAL)
    )


def split_among_sellers(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What buyers paid for each order, divided among its sellers to the cent.

    Parts are in proportion to what each seller sold in the order, or equal if that adds up to nothing.
    They are rounded down, and the cents left over go one each to the parts that lost most.
    """
    whole, money = DecimalType(38, 0), DecimalType(22, 2)
    cents = lambda amount: (amount * 100).cast(whole)
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    sold = items.groupBy("order_id", "seller_id").agg(F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(Decimal("0.00"))).alias("_value"))
    order = Window.partitionBy("order_id")
    sold = sold.withColumn("_all", F.sum("_value").over(order))
    weight = F.when(F.col("_all") == 0, F.lit(Decimal(1)).cast(whole)).otherwise(cents(F.col("_value")))
    parts = paid.join(sold.withColumn("_weight", weight).withColumn("_weights", F.sum("_weight").over(order).cast(whole)), "order_id", "left")
    share = (cents(F.col("_paid")) * F.col("_weight")).cast(whole)
    parts = parts.withColumn("_lost", F.pmod(share, "_weights").cast(whole)).withColumn("_part", ((share - F.col("_lost")) / F.col("_weights")).cast(whole))
    left_over = cents(F.col("_paid")) - F.sum("_part").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_lost"), "seller_id"))
    parts = parts.withColumn("_left", left_over).withColumn("_place", place)
    part = (F.col("_part") + F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0)) * F.lit(Decimal("0.01"))
    return parts.select(
        "order_id",
        "seller_id",
        F.coalesce("_value", F.lit(Decimal("0.00"))).cast(money).alias("seller_value"),
        F.when(F.col("_weight").isNull(), F.col("_paid")).otherwise(part).cast(money).alias("paid_share"),
    )


def seller_payment_split(spark: SparkSession, root: str) -> DataFrame:
    """Settlement: each seller's part of what was paid for an order; no cent is lost or made up."""
    t = MarketTables(spark, root)
    return split_among_sellers(t.items, t.payments)
