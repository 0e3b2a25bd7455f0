"""Buyer reports and place-name hygiene.

A buyer (person) is ``customer_unique_id``; the marketplace issues a new
``customer_id`` for every order, so person-level questions join orders to
customers first.  Per-person work is reduced with partial aggregation before
any per-person window, so a person with very many orders contributes a
bounded number of rows to each task (one per state or month).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.exact import percent
from orderlens.functions.text import folded, folded_seller_city
from orderlens.functions.time import month_text, months_apart
from orderlens.plans.reports import effective, order_item_values
from orderlens.sources.tables import MarketTables


def _orders_with_person(t: MarketTables, orders: DataFrame) -> DataFrame:
    return orders.join(t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: persons, persons with two or more valid orders in total, and their share."""
    t = MarketTables(spark, root)
    per_person_state = (
        _orders_with_person(t, t.orders.select("order_id", "customer_id"))
        .groupBy("customer_unique_id", F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    totals = per_person_state.withColumn(
        "_total", F.sum("_orders").over(Window.partitionBy("customer_unique_id"))
    )
    return (
        totals.groupBy("state")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_total") >= 2).alias("repeat_persons"))
        .withColumn("repeat_pct", percent(F.col("repeat_persons"), F.col("persons"), 2, 5))
    )


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per person: valid orders, first and last purchase, total spend."""
    t = MarketTables(spark, root)
    spend = order_item_values(t.items).withColumnRenamed("value", "_spend")
    rows = _orders_with_person(
        t, t.orders.select("order_id", "customer_id", "order_purchase_timestamp")
    ).join(spend, "order_id", "left")
    return rows.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.coalesce(F.sum("_spend"), F.lit(Decimal("0.00"))).cast(DecimalType(22, 2)).alias("total_spend"),
    )


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Persons per first-purchase month cohort and months since, over effective orders."""
    t = MarketTables(spark, root)
    ts = F.col("order_purchase_timestamp")
    person_months = (
        _orders_with_person(t, effective(t.orders).select("customer_id", "order_purchase_timestamp"))
        .groupBy("customer_unique_id", F.date_trunc("month", ts).alias("_month"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    with_cohort = person_months.withColumn(
        "_cohort", F.min("_month").over(Window.partitionBy("customer_unique_id"))
    )
    return with_cohort.groupBy(
        month_text(F.col("_cohort")).alias("cohort"), months_apart(F.col("_cohort"), F.col("_month")).alias("months_after")
    ).agg(F.count(F.lit(1)).alias("persons"))


def city_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Customer city spellings grouped under one folded name per state, with counts."""
    t = MarketTables(spark, root)
    spellings = (
        t.customers.where(F.col("customer_city").isNotNull())
        .groupBy("customer_city", "customer_state")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.withColumn("folded_city", folded(F.col("customer_city")))
        .groupBy("folded_city", F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("long").alias("customers"))
    )


def seller_city_variants(spark: SparkSession, root: str) -> DataFrame:
    """Seller city spellings grouped under one folded name per upper-cased state."""
    sellers = MarketTables(spark, root).raw("shop_sellers")
    spellings = (
        sellers.where(F.col("seller_city").isNotNull())
        .groupBy("seller_city", F.upper("seller_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.withColumn("folded_city", folded_seller_city(F.col("seller_city")))
        .groupBy("folded_city", "state")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("long").alias("sellers"))
    )
