"""Pairs, classes, settlement and forecasts on small tables made up for these tests."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cumulative import total_below
from orderlens.plans import baskets, customers, delivery, forecast, payments, segments, sellers
from tests.test_golden import D, rows, write_tables

DAY = datetime(2018, 3, 10, 12)


def test_totals_below_a_value_need_no_single_task(spark):
    rng = random.Random(2)
    made = [(rng.randint(1, 40), rng.randint(0, 9)) for _ in range(500)] + [(7, 1)] * 300 + [(None, 5)]
    df = spark.createDataFrame(made, "v int, n int").repartition(5)
    found = {r.v: r.below for r in total_below(df, "v", F.col("n"), "below").collect()}
    known = [(v, n) for v, n in made if v is not None]
    assert found == {v: sum(n for w, n in known if w < v) for v in {v for v, _ in known}}


@pytest.mark.parametrize("part", [1000, 3, 1])
def test_large_orders_are_split_without_losing_a_pair(spark, part):
    rng = random.Random(3)
    orders = {f"o{i}": rng.sample("abcdefghijklmnop", rng.randint(1, 12)) for i in range(20)}
    items = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps * 2], "order_id string, product_id string")
    expected = Counter((o, *sorted(pair)) for o, ps in orders.items() for pair in itertools.combinations(ps, 2))
    assert Counter(map(tuple, baskets.product_pairs(items, part).collect())) == expected


def test_lift_of_a_pair(spark):
    items = (["order_id", "order_item_id", "product_id"], [("o1", 1, "b"), ("o1", 2, "a"), ("o1", 3, "a"), ("o2", 1, "a"), ("o3", 1, "c"), ("o4", 1, "b"), (None, 1, "a")])
    root = write_tables(spark, {"shop_order_items": items})
    assert rows(baskets.products_bought_together(spark, root)) == [("a", "b", 1, 2, 2, 1.0)]


def test_buyers_are_scored_against_all_others(spark):
    # Five persons; p5 has two customer records, and the canceled order of p1 does not count.
    people = [("c1", "p1"), ("c2", "p2"), ("c3", "p3"), ("c4", "p4"), ("c5", "p5"), ("c6", "p5"), ("c7", "p1")]
    orders = [(f"o{i}", f"c{i}", "delivered", DAY - timedelta(days=days)) for i, days in enumerate([30, 30, 5, 4, 9, 0], 1)]
    orders += [("o7", "c7", "canceled", DAY + timedelta(days=50))]
    items = [("o1", 1, D("10.00"), D("1.00")), ("o2", 1, D("10.00"), D("1.00")), ("o3", 1, D("5.00"), None), ("o4", 1, D("99.00"), D("0.00")), ("o6", 1, D("11.00"), D("0.00"))]
    root = write_tables(
        spark,
        {
            "shop_customers": (["customer_id", "customer_unique_id"], people),
            "shop_orders": (["order_id", "customer_id", "order_status", "order_purchase_timestamp"], orders),
            "shop_order_items": (["order_id", "order_item_id", "price", "freight_value"], items),
        },
    )
    assert sorted(rows(segments.customer_rfm_segments(spark, root))) == [
        ("p1", 30, 1, D("11.00"), 1, 1, 2),
        ("p2", 30, 1, D("11.00"), 1, 1, 2),
        ("p3", 5, 1, D("0.00"), 3, 1, 1),
        ("p4", 4, 1, D("99.00"), 4, 1, 5),
        ("p5", 0, 2, D("11.00"), 5, 5, 2),
    ]


def test_products_fall_into_classes_by_value(spark):
    sold = {"a": "80.00", "b": "10.00", "c": "10.00", "d": None}
    root = write_tables(
        spark,
        {
            "shop_products": (["product_id"], [(p,) for p in "abcde"]),
            "shop_orders": (["order_id", "order_status"], [("o", "shipped"), ("x", "canceled")]),
            "shop_order_items": (["order_id", "order_item_id", "product_id", "price"], [("o", i, p, D(v)) for i, (p, v) in enumerate(sold.items())] + [("x", 1, "e", D("500.00")), ("o", 9, "unknown", D("70.00"))]),
        },
    )
    assert sorted(rows(segments.product_abc_classes(spark, root))) == [
        ("a", D("80.00"), D("0.00"), "A"),
        ("b", D("10.00"), D("80.00"), "B"),
        ("c", D("10.00"), D("80.00"), "B"),
        ("d", D("0.00"), D("100.00"), "C"),
        ("e", D("0.00"), D("100.00"), "C"),
    ]


def test_payments_are_divided_to_the_cent(spark):
    items = [("o1", i, f"s{i}", D("10.00"), D("0.00")) for i in (1, 2, 3)]  # a third of a cent is left to each
    items += [("o2", 1, "s1", D("0.00"), D("0.00")), ("o2", 2, "s2", None, D("5.00"))]
    items += [("o3", 1, "s1", D("1.00"), D("0.00")), ("o3", 2, "s2", D("2.00"), D("0.00")), ("o5", 1, "s1", D("1.00"), D("1.00"))]
    paid = [("o1", 1, D("10.00")), ("o1", 2, D("10.00")), ("o2", 1, D("0.03")), ("o3", 1, D("1.00")), ("o4", 1, D("7.77"))]
    root = write_tables(
        spark,
        {
            "shop_order_items": (["order_id", "order_item_id", "seller_id", "price", "freight_value"], items),
            "shop_order_payments": (["order_id", "payment_sequential", "payment_value"], paid),
        },
    )
    assert sorted(rows(payments.seller_payment_split(spark, root)), key=str) == [
        ("o1", "s1", D("10.00"), D("6.67")),
        ("o1", "s2", D("10.00"), D("6.67")),
        ("o1", "s3", D("10.00"), D("6.66")),
        ("o2", "s1", D("0.00"), D("0.02")),
        ("o2", "s2", D("0.00"), D("0.01")),
        ("o3", "s1", D("1.00"), D("0.33")),
        ("o3", "s2", D("2.00"), D("0.67")),
        ("o4", None, D("0.00"), D("7.77")),
    ]


def test_forecast_of_steady_sales_is_their_level(spark):
    last = date(2018, 6, 30)
    days = [("toys", last - timedelta(days=7 * week)) for week in range(40) for _ in range(3)] + [(None, last), ("new", last)]
    found = {(r.category, r.week_start): r for r in forecast.forecast_weeks(spark.createDataFrame(days, "category string, day date")).collect()}
    assert len(found) == 3 * 8
    starts = [last - timedelta(days=6 + 7 * week) for week in range(-4, 4)]
    for start in starts:
        toys = found["toys", start]
        assert toys.forecast == 3.0 and toys.units == (3 if start <= last else None)
        assert found[None, start].units == found["new", start].units
    assert found["new", starts[4]].units == 1 and found["new", starts[5]].units == 0
    assert found["new", starts[4]].forecast == 0.0  # nothing was known of it before


def test_forecast_never_looks_at_the_weeks_it_is_tested_on(spark):
    rng = random.Random(5)
    last = date(2018, 6, 30)
    old = [(rng.choice("ab"), last - timedelta(days=rng.randint(28, 300))) for _ in range(300)]
    edge = [("a", last)]
    tested = lambda extra: {
        (r.category, r.week_start): r.forecast
        for r in forecast.forecast_weeks(spark.createDataFrame(old + edge + extra, "category string, day date")).where("units is not null").collect()
    }
    assert tested([]) == tested([("a", last - timedelta(days=3))] * 500)


@pytest.fixture(scope="module")
def shop(spark):
    """Two sellers, three persons in two states, and orders in every stage."""
    orders = [
        ("o1", "c1", "delivered", DAY, DAY + timedelta(days=3), DAY + timedelta(days=2)),
        ("o2", "c2", "delivered", DAY, DAY + timedelta(days=1), DAY + timedelta(days=2)),
        ("o3", "c3", "shipped", DAY, None, DAY + timedelta(days=1)),
    ]
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    return write_tables(
        spark,
        {
            "shop_orders": (columns, orders),
            "shop_customers": (["customer_id", "customer_unique_id", "customer_state"], [("c1", "p1", "SP"), ("c2", "p1", "RJ"), ("c3", "p2", "SP")]),
            "shop_order_items": (["order_id", "order_item_id", "seller_id", "price"], [("o1", 1, "s1", D("5.00")), ("o1", 2, "s1", D("6.00")), ("o2", 1, "s1", None), ("o3", 1, "s2", D("1.00"))]),
            "shop_order_reviews": (["review_id", "order_id", "review_score"], [("r1", "o1", 1), ("r2", "o2", 4)]),
            "shop_sellers": (["seller_id", "seller_state"], [("s1", "SP"), ("s2", "SP")]),
        },
    )


def test_repeat_buyers_count_in_every_state_they_bought_from(spark, shop):
    assert sorted(rows(customers.repeat_customer_rate(spark, shop))) == [("RJ", 1, 1, D("100.00")), ("SP", 2, 1, D("50.00"))]


def test_seller_scorecard(spark, shop):
    found = {r.seller_id: r.asDict() for r in sellers.seller_scorecard(spark, shop).collect()}
    assert (found["s1"]["orders"], found["s1"]["units"], found["s2"]["orders"]) == (2, 3, 1)
    print(found)


def test_open_orders_by_day(spark, shop):
    print(rows(delivery.daily_open_orders(spark, shop)))
