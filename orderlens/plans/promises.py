"""How many days to promise for a delivery when the order is placed.

The promise is the time within which nine in ten earlier deliveries to the buyer's
state arrived.  States with few deliveries, and orders without a known buyer, get that
time over all states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import day_of, days_between
from orderlens.plans.reports import delivered
from orderlens.sources.tables import MarketTables

KEPT = 0.9             # share of orders that should arrive as promised
WINDOW_DAYS = 90       # orders of the last so many days get a promise; earlier ones are learned from
LEAST_DELIVERIES = 20  # a state with fewer has no time of its own


def promise_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Promised and real delivery days of the orders purchased in the last days, from what had arrived before these.

    `orders` are delivered ones.  Without any earlier delivery, the estimate given at purchase is the promise.
    """
    purchase, arrival = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    days = orders.join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left").select(
        "order_id",
        "state",
        day_of(purchase).alias("_bought"),
        arrival.alias("_arrived"),
        days_between(purchase, arrival).alias("delivery_days"),
        F.greatest(days_between(purchase, F.col("order_estimated_delivery_date")), F.lit(0.0)).alias("_estimate"),
    )
    # One row: the first day of the window.
    marked = days.crossJoin(days.agg(F.date_sub(F.max("_bought"), WINDOW_DAYS - 1).alias("_start")))
    known = marked.where(F.col("_arrived") < F.col("_start").cast("timestamp_ntz"))
    usual = F.percentile_approx(F.greatest("delivery_days", F.lit(0.0)), KEPT, 10_000)
    by_state = known.groupBy("state").agg(usual.alias("_usual"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= LEAST_DELIVERIES)
    anywhere = known.agg(usual.alias("_anywhere"))
    recent = marked.where(F.col("_bought") >= F.col("_start")).join(by_state, "state", "left").crossJoin(anywhere)
    return recent.select("order_id", "delivery_days", F.coalesce("_usual", "_anywhere", "_estimate", F.lit(0.0)).alias("promised_days"))


def delivery_promise_days(spark: SparkSession, root: str) -> DataFrame:
    """The promise for every delivered order of the last 90 days, beside the days it took."""
    t = MarketTables(spark, root)
    return promise_days(delivered(t.orders), t.customers)
