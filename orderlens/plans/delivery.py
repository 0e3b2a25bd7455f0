"""Delivery reports: late rates by seller state, category and month; delivery
times; freight by state, route and distance.

Item rows are first reduced to the grain a report needs (distinct order and
seller state, order and category, or order and seller) with partial
aggregation, and only then joined to orders, customers and sellers.  A
popular seller or category therefore sends at most one row per order through
each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.exact import exact_mean, percent
from orderlens.functions.geo import haversine_km
from orderlens.functions.time import MICROS_PER_DAY, exact_sum, micros_between, month_text
from orderlens.operators.rates import late_rate
from orderlens.plans.geography import zip_centres
from orderlens.plans.reports import delivered, effective, is_late, priced_items
from orderlens.sources.tables import MarketTables

# Distance bands in km: label, inclusive lower bound, exclusive upper bound.
DISTANCE_BANDS: tuple[tuple[str, float, float | None], ...] = (
    ("0-100", 0.0, 100.0),
    ("100-500", 100.0, 500.0),
    ("500-1000", 500.0, 1000.0),
    ("1000+", 1000.0, None),
)


def _delivered_population(t: MarketTables) -> DataFrame:
    return delivered(t.orders).select("order_id", is_late().alias("_late"))


def late_rate_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Late share of delivered orders per seller state; an order counts once per distinct state."""
    t = MarketTables(spark, root)
    pairs = t.items.select("order_id", "seller_id").distinct()
    states = pairs.join(t.sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    return late_rate(states.join(_delivered_population(t), "order_id"), ["seller_state"], F.col("_late"))


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, category) among items of known products."""
    pairs = items.select("order_id", "product_id").distinct()
    return (
        pairs.join(products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", F.col("product_category_name").alias("category"))
        .distinct()
    )


def late_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Late share of delivered orders per product category; an order counts once per category."""
    t = MarketTables(spark, root)
    cats = order_categories(t.items, t.products)
    return late_rate(cats.join(_delivered_population(t), "order_id"), ["category"], F.col("_late"))


def late_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Late share of delivered orders per month of the estimated delivery date."""
    orders = delivered(MarketTables(spark, root).orders)
    return late_rate(orders, [month_text(F.col("order_estimated_delivery_date")).alias("month")], is_late())


def delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Days from purchase to delivery per customer state: mean, shortest, longest, and vs estimate."""
    t = MarketTables(spark, root)
    rows = delivered(t.orders).join(t.customers.select("customer_id", "customer_state"), "customer_id")
    # Means divide exact sums of microseconds once, whatever the summation order.
    took = micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    past = micros_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    day = F.lit(MICROS_PER_DAY)
    return rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (exact_sum(took).cast("double") / F.count(took) / day).alias("mean_days"),
        (F.min(took) / day).alias("min_days"),
        (F.max(took) / day).alias("max_days"),
        F.try_divide(exact_sum(past).cast("double"), F.count(past)).alias("_past"),
    ).withColumn("mean_days_late_vs_estimate", F.col("_past") / day).drop("_past")


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Freight as a share of what buyers pay per customer state, effective orders."""
    t = MarketTables(spark, root)
    per_order = priced_items(t.items).groupBy("order_id").agg(F.sum("price").alias("_goods"), F.sum("freight_value").alias("_freight"))
    rows = (
        effective(t.orders)
        .select("order_id", "customer_id")
        .join(per_order, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    money = DecimalType(22, 2)
    return (
        rows.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_goods").cast(money).alias("goods_value"),
            F.sum("_freight").cast(money).alias("freight_value"),
        )
        .withColumn(
            "freight_pct", percent(F.col("freight_value"), F.col("goods_value") + F.col("freight_value"), 2, 5)
        )
    )


def _order_customer_states(t: MarketTables) -> DataFrame:
    return t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "customer_state"), "customer_id"
    )


def state_to_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Units and orders from each seller state to each customer state, with exact mean freight."""
    t = MarketTables(spark, root)
    per_order_seller = t.items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_priced")
    )
    per_order_state = (
        per_order_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("_units").alias("_units"), F.sum("_freight").alias("_freight"), F.sum("_priced").alias("_priced"))
    )
    return (
        per_order_state.join(_order_customer_states(t), "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("_units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("_freight").alias("_freight"),
            F.sum("_priced").alias("_priced"),
        )
        .select(
            "seller_state",
            "customer_state",
            "units",
            "orders",
            exact_mean(F.col("_freight"), F.col("_priced"), 2, 18).alias("mean_freight"),
        )
    )


def same_state_delivery_share(spark: SparkSession, root: str) -> DataFrame:
    """Delivered units sold within the buyer's state or not, and their mean delivery days."""
    t = MarketTables(spark, root)
    per_order_seller = t.items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_units"))
    with_seller = per_order_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    orders = delivered(t.orders).select(
        "order_id",
        "customer_id",
        micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("_micros"),
    )
    rows = (
        with_seller.join(orders, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    )
    return rows.groupBy((F.col("seller_state") == F.col("customer_state")).alias("same_state")).agg(
        F.sum("_units").cast("long").alias("units"),
        (exact_sum(F.col("_micros") * F.col("_units")).cast("double") / F.sum("_units") / F.lit(MICROS_PER_DAY)).alias("mean_days"),
    )


def distance_band(km: F.Column) -> F.Column:
    """Label of the distance band a distance in km falls in."""
    expr = None
    for label, lo, hi in DISTANCE_BANDS:
        cond = km >= lo if hi is None else (km >= lo) & (km < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def freight_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Units and mean freight by great-circle distance between seller and customer zip centres."""
    t = MarketTables(spark, root)
    centres = zip_centres(t.geolocation)
    sellers = t.sellers.select("seller_id", "seller_zip_code_prefix").join(
        centres.select(F.col("zip_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "seller_zip_code_prefix",
    )
    customers = t.customers.select("customer_id", "customer_zip_code_prefix").join(
        centres.select(F.col("zip_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
        "customer_zip_code_prefix",
    )
    per_order_seller = t.items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_priced")
    )
    rows = (
        per_order_seller.join(sellers, "seller_id")
        .join(t.orders.select("order_id", "customer_id"), "order_id")
        .join(customers, "customer_id")
        .withColumn("_km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    )
    return rows.groupBy(distance_band(F.col("_km")).alias("band")).agg(
        F.sum("_units").cast("long").alias("units"),
        F.try_divide(F.sum("_freight").cast("double"), F.sum("_priced")).alias("mean_freight"),
    )


def late_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Late share of delivered orders per route (seller state to customer state).

    An order counts once on each route from a distinct state among its items'
    known sellers to its customer's state (each as stored, null a value).
    """
    t = MarketTables(spark, root)
    pairs = t.items.select("order_id", "seller_id").distinct()
    seller_states = (
        pairs.join(t.sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    )
    population = (
        delivered(t.orders)
        .select("order_id", "customer_id", is_late().alias("_late"))
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    return late_rate(seller_states.join(population, "order_id"), ["seller_state", "customer_state"], F.col("_late"))


UNDER_WAY_STATUSES = ("approved", "invoiced", "processing", "shipped", "delivered")


def daily_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders under way at the end of each day, and how many of them were past their estimate.

    An order is open from its purchase day to the day before its delivery, and overdue from its
    estimated day on.  Each order adds a few changes, summed per day before the running total,
    so only one row per day reaches the window.
    """
    ts = {c: F.col(f"order_{c}").cast("date") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date")}
    orders = MarketTables(spark, root).orders.where(F.col("order_status").isin(*UNDER_WAY_STATUSES)).where(
        (F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNotNull()
    )
    days = orders.select(
        ts["purchase_timestamp"].alias("bought"),
        ts["delivered_customer_date"].alias("closed"),
        F.greatest(ts["purchase_timestamp"], ts["estimated_delivery_date"]).alias("due"),
    )
    change = lambda day, opened, overdue: F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))
    bought, closed, due = F.col("bought"), F.col("closed"), F.col("due")
    changes = F.array(
        change(bought, 1, 0),
        change(F.greatest(bought, closed), -1, 0),
        change(due, 0, 1),
        change(F.greatest(due, closed), 0, -1),
    )
    # An order never delivered has no closing changes; greatest() would skip its null day.
    changes = F.when(closed.isNull(), F.array(change(bought, 1, 0), change(due, 0, 1))).otherwise(changes)
    moved = days.select(F.explode(changes).alias("c")).groupBy("c.day").agg(F.sum("c.opened").alias("opened"), F.sum("c.overdue").alias("overdue"))
    calendar = days.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).where("a is not null")
    calendar = calendar.select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(moved, "day", "left").select(
        "day",
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).alias("overdue_orders"),
    )
