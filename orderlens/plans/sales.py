"""Sales reports: order facts, monthly volume and value, categories, baskets.

The common first step reduces valid items to one row per order (units,
goods, freight and value).  Joining that to the valid orders is one-to-one on
order_id, so the join can neither fan out nor be skewed, and everything after
it works on order grain.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.exact import percent
from orderlens.functions.time import day_of, iso_weekday, month_text
from orderlens.operators.ranking import top_n_per_group
from orderlens.operators.rates import with_shares
from orderlens.plans.reports import effective, order_item_values
from orderlens.schema import EFFECTIVE_STATUSES
from orderlens.sources.tables import MarketTables

LOST_STATUSES = ("canceled", "unavailable")

# Order value bands: label and exclusive upper bound, in ascending order.
VALUE_BANDS: tuple[tuple[str, int | None], ...] = (
    ("<50", 50),
    ("50-100", 100),
    ("100-200", 200),
    ("200-500", 500),
    ("500+", None),
)


def item_totals(items: DataFrame) -> DataFrame:
    """Per order_id: units, goods_value, freight_total and order_value of its items.

    goods and freight each ignore nulls; order_value sums price + freight over
    items where both are set.  Each is null when nothing was summed.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("goods_value"),
        F.sum("freight_value").alias("freight_total"),
        F.sum(F.col("price") + F.col("freight_value")).alias("order_value"),
    )


def order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per valid order with items: status, purchase time, units and values."""
    totals = item_totals(items)
    dec = DecimalType(20, 2)
    return orders.select("order_id", "order_status", "order_purchase_timestamp").join(totals, "order_id").select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "units",
        F.col("goods_value").cast(dec).alias("goods_value"),
        F.col("freight_total").cast(dec).alias("freight_total"),
        F.col("order_value").cast(dec).alias("order_value"),
    )


def order_values(spark: SparkSession, root: str) -> DataFrame:
    """Per-order fact table: units and value of goods and freight for each valid order with items."""
    t = MarketTables(spark, root)
    return order_facts(t.orders, t.items)


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase month: all valid, effective and delivered."""
    orders = MarketTables(spark, root).orders
    return orders.groupBy(month_text(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status").isin(*EFFECTIVE_STATUSES)).alias("effective_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
    )


def monthly_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise value and freight per purchase month over effective orders."""
    t = MarketTables(spark, root)
    per_order = effective(t.orders).select("order_id", "order_purchase_timestamp").join(item_totals(t.items), "order_id")
    return per_order.groupBy(month_text(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("goods_value").cast(DecimalType(22, 2)).alias("goods_value"),
        F.sum("freight_total").cast(DecimalType(22, 2)).alias("freight_value"),
    )


def _category_order_units(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, order_id): units and goods of the order's items of known products."""
    per_product_order = items.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("goods")
    )
    return (
        per_product_order.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy(F.col("product_category_name").alias("category"), "order_id")
        .agg(F.sum("units").alias("units"), F.sum("goods").alias("goods"))
    )


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units, orders and merchandise value per product category, with share of value."""
    t = MarketTables(spark, root)
    per_category = (
        _category_order_units(t.items, t.products)
        .groupBy("category")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("goods").cast(DecimalType(22, 2)).alias("goods_value"),
        )
    )
    labels = t.translation.select(
        F.col("product_category_name").alias("category"), F.col("product_category_name_english").alias("category_english")
    )
    named = per_category.join(labels, "category", "left")
    return with_shares(named, {"goods_value": "share_pct"}, 2, 5).select(
        "category", "category_english", "units", "orders", "goods_value", "share_pct"
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many valid orders have 0, 1, 2 … units, with each count's share of orders."""
    t = MarketTables(spark, root)
    units = t.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_units"))
    per_order = t.orders.select("order_id").join(units, "order_id", "left")
    counts = per_order.groupBy(F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return with_shares(counts, {"orders": "orders_pct"}, 2, 5)


def value_band(value: Column) -> Column:
    """Label of the value band an order value falls in."""
    expr = None
    for label, below in VALUE_BANDS:
        cond = value.isNotNull() if below is None else value < below
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Effective orders by value band, with shares of orders and of value."""
    t = MarketTables(spark, root)
    values = order_item_values(t.items).where(F.col("value").isNotNull())
    per_order = effective(t.orders).select("order_id").join(values, "order_id")
    bands = per_order.groupBy(value_band(F.col("value")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast(DecimalType(22, 2)).alias("value")
    )
    return with_shares(bands, {"orders": "orders_pct", "value": "value_pct"}, 1, 4)


def category_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and orders per product category and purchase month, effective orders only."""
    t = MarketTables(spark, root)
    per_cat_order = _category_order_units(t.items, t.products)
    months = effective(t.orders).select("order_id", month_text(F.col("order_purchase_timestamp")).alias("month"))
    return (
        per_cat_order.join(months, "order_id")
        .groupBy("category", "month")
        .agg(F.sum("units").cast("long").alias("units"), F.count(F.lit(1)).alias("orders"))
    )


def _order_values_with_customer(t: MarketTables) -> DataFrame:
    """Effective orders joined to their customer, with value (0 when no priced items)."""
    values = order_item_values(t.items)
    return (
        effective(t.orders)
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .join(values, "order_id", "left")
        .withColumn("value", F.coalesce(F.col("value"), F.lit(Decimal("0.00"))))
    )


def state_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Each customer state's share of effective orders and of their value."""
    t = MarketTables(spark, root)
    per_state = (
        _order_values_with_customer(t)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast(DecimalType(22, 2)).alias("value"))
    )
    return with_shares(per_state, {"orders": "orders_pct", "value": "value_pct"}, 2, 5)


def daily_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Effective orders and their value per purchase day and customer state."""
    t = MarketTables(spark, root)
    return (
        _order_values_with_customer(t)
        .groupBy(day_of(F.col("order_purchase_timestamp")).alias("day"), F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast(DecimalType(22, 2)).alias("value"))
    )


def purchase_weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per weekday (1 = Monday) and hour of purchase."""
    orders = MarketTables(spark, root).orders
    ts = F.col("order_purchase_timestamp")
    return orders.groupBy(iso_weekday(ts).alias("weekday"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per status: valid orders, and how many were approved, handed to a carrier, delivered."""
    orders = MarketTables(spark, root).orders
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered_to_customer"),
    )


def cancellation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of ordered units per category whose order was canceled or unavailable."""
    t = MarketTables(spark, root)
    per_cat_order = _category_order_units(t.items, t.products)
    lost = t.orders.select("order_id", F.col("order_status").isin(*LOST_STATUSES).alias("_lost"))
    return (
        per_cat_order.join(lost, "order_id")
        .groupBy("category")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.sum(F.when(F.col("_lost"), F.col("units")).otherwise(0)).cast("long").alias("lost_units"),
        )
        .withColumn("lost_pct", percent(F.col("lost_units"), F.col("units"), 2, 5))
    )


def top_cities_per_state(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three cities (upper-cased) with most effective orders in each customer state."""
    t = MarketTables(spark, root)
    per_city = (
        effective(t.orders)
        .select("customer_id")
        .join(t.customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
        .groupBy(F.col("customer_state").alias("state"), F.upper("customer_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return top_n_per_group(
        per_city, ["state"], [F.col("order_count").desc(), F.col("city").asc_nulls_last()], n, "state_rank"
    )


def top_categories_per_state(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three categories with most units bought in each customer state."""
    t = MarketTables(spark, root)
    per_cat_order = _category_order_units(t.items, t.products)
    states = t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "customer_state"), "customer_id"
    )
    per_state = (
        per_cat_order.join(states, "order_id")
        .groupBy(F.col("customer_state").alias("state"), "category")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    return top_n_per_group(
        per_state, ["state"], [F.col("units").desc(), F.col("category").asc_nulls_last()], n, "state_rank"
    )
