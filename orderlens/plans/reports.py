"""The six core order reports.

Each report has a DataFrame-level builder that takes validated tables (so it
can run on any snapshot) and a job function of ``(spark, root)`` that reads
the tables of a folder and validates them first.

Where the reports reduce item rows to orders, they aggregate the items
before joining (one row per order on both sides of the join), so no join
key can fan out and a popular product, seller or city never concentrates
rows in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.exact import exact_mean, percent
from orderlens.operators.ranking import top_k, top_n_per_group
from orderlens.operators.rates import late_rate
from orderlens.schema import EFFECTIVE_STATUSES
from orderlens.sources.tables import MarketTables

# Bucket labels of the city histogram with their inclusive bounds; the last
# bucket is open.
CITY_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("1", 1, 1),
    ("2-4", 2, 4),
    ("5-9", 5, 9),
    ("10-49", 10, 49),
    ("50+", 50, None),
)


def order_item_values(items: DataFrame) -> DataFrame:
    """One row per order_id: value = sum of price + freight over items where both are set.

    An item with either amount null adds null, which the sum skips; the value
    is null when no item of the order is priced.
    """
    return items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))


def priced_items(items: DataFrame) -> DataFrame:
    """Items whose price and freight are both set."""
    return items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())


def effective(orders: DataFrame, statuses: Sequence[str] = EFFECTIVE_STATUSES) -> DataFrame:
    """Orders whose status is one of `statuses`, compared exactly."""
    return orders.where(F.col("order_status").isin(*statuses))


def is_late() -> F.Column:
    """Delivered strictly after the estimate; a null estimate is on time."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def delivered(orders: DataFrame) -> DataFrame:
    """Orders with status 'delivered' and a delivery time."""
    return orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())


# --------------------------------------------------------------------------
# Busiest cities


def busiest_cities(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    n: int = 10,
    statuses: Sequence[str] = EFFECTIVE_STATUSES,
) -> DataFrame:
    """The n cities (upper-cased name with state) with most effective orders that have items.

    avg_order_value is the exact mean of the orders' values, where an order's
    value sums price + freight over its items with both set (null when none).
    """
    values = order_item_values(items)
    per_order = (
        effective(orders, statuses)
        .select("order_id", "customer_id")
        .join(values, "order_id")
        .join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
    )
    per_city = per_order.groupBy(
        F.upper("customer_city").alias("city"), F.col("customer_state").alias("state")
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("value").alias("_total"),
        F.count("value").alias("_valued"),
    )
    ranked = top_k(
        per_city,
        [F.col("order_count").desc(), F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last()],
        n,
    )
    return ranked.select(
        "city", "state", "order_count", exact_mean(F.col("_total"), F.col("_valued"), 2, 18).alias("avg_order_value")
    )


def top_cities_by_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten busiest customer cities by effective orders with items, and their mean order value."""
    t = MarketTables(spark, root)
    return busiest_cities(t.customers, t.orders, t.items, n)


# --------------------------------------------------------------------------
# Late deliveries per customer state


def late_rate_by_customer_state(orders: DataFrame, customers: DataFrame, more_than: int = 100) -> DataFrame:
    """Share of delivered orders that arrived after the estimate, per customer state."""
    population = delivered(orders).join(customers.select("customer_id", "customer_state"), "customer_id")
    rates = late_rate(population, [F.col("customer_state").alias("state")], is_late())
    return rates.where(F.col("delivered_orders") > more_than).orderBy(
        F.col("late_pct").desc(), F.col("state").asc_nulls_last()
    )


def late_delivery_rate_by_state(spark: SparkSession, root: str, more_than: int = 100) -> DataFrame:
    """Late-delivery rate per customer state, for states with more than 100 delivered orders."""
    t = MarketTables(spark, root)
    return late_rate_by_customer_state(t.orders, t.customers, more_than)


# --------------------------------------------------------------------------
# Best sellers per category


def best_sellers_per_category(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n products with most units (item rows) in each category; ties by product id."""
    units = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units_sold"))
    sold = units.join(products.select("product_id", "product_category_name"), "product_id")
    ranked = top_n_per_group(
        sold,
        ["product_category_name"],
        [F.col("units_sold").desc(), F.col("product_id").asc()],
        n,
        "category_rank",
    )
    return ranked.select(
        F.col("product_category_name").alias("category"), "product_id", "units_sold", "category_rank"
    ).orderBy(F.col("category").asc_nulls_last(), "category_rank")


def top_products_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Three best-selling products by units within each category, ranked without shared places."""
    t = MarketTables(spark, root)
    return best_sellers_per_category(t.items, t.products, n)


# --------------------------------------------------------------------------
# Orders supplied from several seller cities


def count_multi_city_orders(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: how many orders have items from sellers in more than one city."""
    pairs = items.select("order_id", "seller_id").distinct()
    cities = pairs.join(sellers.select("seller_id", "seller_city"), "seller_id")
    per_order = cities.groupBy("order_id").agg(F.count_distinct("seller_city").alias("_cities"))
    return per_order.agg(F.count_if(F.col("_cities") > 1).alias("multi_city_orders"))


def multi_seller_city_orders(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders whose items come from sellers in more than one city."""
    t = MarketTables(spark, root)
    return count_multi_city_orders(t.items, t.sellers)


# --------------------------------------------------------------------------
# Order counts of three tables side by side


def reconcile_order_counts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: valid orders, distinct orders among items, distinct orders among payments."""
    a = orders.agg(F.count(F.lit(1)).alias("orders_total"))
    b = items.agg(F.count_distinct("order_id").alias("orders_with_items"))
    c = payments.agg(F.count_distinct("order_id").alias("orders_with_payments"))
    # Three one-row aggregates side by side.
    return a.crossJoin(b).crossJoin(c)


def order_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Order counts from the orders, items and payments tables, side by side."""
    t = MarketTables(spark, root)
    return reconcile_order_counts(t.orders, t.items, t.payments)


# --------------------------------------------------------------------------
# Histogram of cities by order volume


def city_bucket(count: F.Column) -> F.Column:
    """Label of the bucket a city's order count falls in."""
    expr = None
    for label, lo, hi in CITY_BUCKETS:
        cond = count >= lo if hi is None else count.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def city_volume_histogram(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str] = EFFECTIVE_STATUSES
) -> DataFrame:
    """Cities (raw name, any state) bucketed by effective order count, with shares."""
    joined = effective(orders, statuses).select("customer_id").join(
        customers.select("customer_id", "customer_city"), "customer_id"
    )
    per_city = joined.groupBy("customer_city").agg(F.count(F.lit(1)).alias("orders"))
    buckets = per_city.groupBy(city_bucket(F.col("orders")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum("orders").cast("long").alias("order_count"),
        F.min("orders").alias("_smallest"),
    )
    # At most five bucket rows: the totals are taken from them, not from a
    # second pass over the orders.
    totals = buckets.agg(F.sum("city_count").alias("_cities"), F.sum("order_count").alias("_orders"))
    return (
        buckets.crossJoin(totals)
        .select(
            "bucket",
            "city_count",
            "order_count",
            percent(F.col("city_count"), F.col("_cities"), 1, 4).alias("city_pct"),
            percent(F.col("order_count"), F.col("_orders"), 1, 4).alias("order_pct"),
            "_smallest",
        )
        .orderBy("_smallest")
        .drop("_smallest")
    )


def city_volume_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of customer cities by number of effective orders, with shares."""
    t = MarketTables(spark, root)
    return city_volume_histogram(t.orders, t.customers)
