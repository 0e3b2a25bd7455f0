"""Delivery promises cost less than the estimates given, and less than any one number of days."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from orderlens.functions.time import days_between
from orderlens.plans import promises
from orderlens.sources.tables import MarketTables
from tests.test_golden import write_tables


def cost(real, promised):
    return float(np.where(real > promised, 0.9 * (real - promised), 0.1 * (promised - real)).sum())


def test_promises_beat_estimates_and_constants(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = f"{data_dir}/{scale}"
        estimate = days_between(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")).alias("estimate")
        found = promises.delivery_promise_days(spark, root).join(MarketTables(spark, root).orders.select("order_id", estimate), "order_id").toPandas()
        assert len(found) >= 500 and (found.promised_days >= 0).all() and found.order_id.is_unique
        paid = cost(found.delivery_days, found.promised_days)
        assert paid < cost(found.delivery_days, found.estimate)
        assert paid < min(cost(found.delivery_days, days) for days in np.arange(0, 60, 0.25))


def test_promises_use_only_earlier_deliveries(spark):
    """Made-up orders: state A takes 5 days, B 20, and C has too few deliveries for a time of its own."""
    last = datetime(2018, 9, 1)
    orders, people = [], []

    def add(state, bought, days):
        i = len(orders)
        orders.append((f"o{i}", f"c{i}", "delivered", bought, bought + timedelta(days=days), bought + timedelta(days=30)))
        people.append((f"c{i}", state))

    for i in range(40):
        add("A", last - timedelta(days=200 + i), 5)
        add("B", last - timedelta(days=200 + i), 20)
    add("C", last - timedelta(days=200), 50)
    add("A", last - timedelta(days=91), 80)  # arrives within the window
    recent = len(orders)
    for state in ("A", "B", "C"):
        add(state, last, 9)
    add("D", last - timedelta(days=89), 1)
    people.pop()  # the last buyer is unknown
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    root = write_tables(spark, {"shop_orders": (columns, orders), "shop_customers": (["customer_id", "customer_state"], people)})
    found = {r.order_id: (r.delivery_days, r.promised_days) for r in promises.delivery_promise_days(spark, root).collect()}
    assert found == {f"o{recent + i}": pair for i, pair in enumerate([(9.0, 5.0), (9.0, 20.0), (9.0, 20.0), (1.0, 20.0)])}
    lone = write_tables(spark, {"shop_orders": (columns, orders[-1:])})
    assert [tuple(r)[1:] for r in promises.delivery_promise_days(spark, lone).collect()] == [(1.0, 30.0)]
