"""Small hand-built tables that pin the edge semantics of the core reports."""

import tempfile
from decimal import Decimal

import pytest

from orderlens import schema
from orderlens.plans import reports


def write_tables(spark, tables):
    """Write partial tables (missing columns null) as Parquet under a new folder."""
    root = tempfile.mkdtemp(prefix="golden-")
    for ts in schema.ALL_TABLES:
        given = tables.get(ts.name, ([], []))
        cols, rows = given
        full = [tuple(dict(zip(cols, r)).get(c) for c in ts.column_names) for r in rows]
        spark.createDataFrame(full, ts.struct).write.parquet(f"{root}/{ts.name}.parquet")
    return root


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def golden(spark):
    # Invented rows; odd cases are deliberate: case variants, accents, namesakes in two
    # states, an order without items, an unknown customer, null prices and cities.
    customers = (
        ["customer_id", "customer_city", "customer_state"],
        [("c1", "sao paulo", "SP"), ("c2", "Sao Paulo", "SP"), ("c3", "são paulo", "SP"), ("c4", "bom jesus", "PI"),
         ("c5", "bom jesus", "RS"), ("c6", "sao paulo", "SP"), ("c7", "sao paulo", "SP")],
    )
    orders = (
        ["order_id", "customer_id", "order_status"],
        [("o1", "c1", "delivered"), ("o2", "c2", "shipped"), ("o3", "c3", "approved"), ("o4", "c4", "invoiced"),
         ("o5", "c5", "processing"), ("o6", "c6", "canceled"), ("o7", "c7", "delivered"), ("o8", "c9", "delivered")],
    )
    items = (
        ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
        [("o1", 1, "p3", "s1", D("10.00"), D("1.00")), ("o1", 2, "p3", "s2", D("10.00"), D("1.00")),
         ("o2", 1, "p1", "s1", D("20.00"), D("2.01")), ("o3", 1, "p10", "s1", D("5.00"), D("0.50")),
         ("o3", 2, "p4", "s3", D("7.00"), None), ("o4", 1, "p2", "s2", None, D("1.00")),
         ("o5", 1, "p5", "s9", D("30.00"), D("3.00")), ("o6", 1, "p3", "s1", D("10.00"), D("1.00")),
         ("o6", 2, "p5", "s4", D("30.00"), D("3.00")), ("o8", 1, "p9", "s1", D("1.00"), D("1.00"))],
    )
    sellers = (["seller_id", "seller_city"], [("s1", "curitiba"), ("s2", "santos"), ("s3", None), ("s4", "Curitiba")])
    products = (
        ["product_id", "product_category_name"],
        [("p1", "toys"), ("p2", "toys"), ("p3", "toys"), ("p10", "toys"), ("p4", None), ("p5", "books"), ("p6", "books")],
    )
    payments = (["order_id", "payment_sequential"], [("o1", 1), ("o1", 2), ("o2", 1), ("o7", 1), ("o99", 1)])
    return write_tables(
        spark,
        {
            "shop_customers": customers,
            "shop_orders": orders,
            "shop_order_items": items,
            "shop_sellers": sellers,
            "shop_products": products,
            "shop_order_payments": payments,
        },
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_multi_city_orders(spark, golden):
    assert rows(reports.multi_seller_city_orders(spark, golden)) == [(2,)]


def test_reconciliation(spark, golden):
    assert rows(reports.order_count_reconciliation(spark, golden)) == [(8, 7, 4)]


def test_city_histogram(spark, golden):
    assert rows(reports.city_volume_distribution(spark, golden)) == [
        ("1", 2, 2, D("50.0"), D("33.3")),
        ("2-4", 2, 4, D("50.0"), D("66.7")),
    ]


def test_top_cities(spark, golden):
    assert rows(reports.top_cities_by_orders(spark, golden)) == [
        ("SAO PAULO", "SP", 2, D("22.01")),
        ("BOM JESUS", "PI", 1, None),
        ("BOM JESUS", "RS", 1, D("33.00")),
        ("SÃO PAULO", "SP", 1, D("5.50")),
    ]


def test_late_rate_empty_without_delivery_times(spark, golden):
    assert rows(reports.late_delivery_rate_by_state(spark, golden)) == []


def test_top_products(spark, golden):
    assert rows(reports.top_products_per_category(spark, golden)) == [
        ("books", "p5", 2, 1),
        ("toys", "p3", 3, 1),
        ("toys", "p1", 1, 2),
        ("toys", "p10", 1, 3),
        (None, "p4", 1, 1),
    ]


def test_empty_tables(spark):
    root = write_tables(spark, {})
    assert rows(reports.multi_seller_city_orders(spark, root)) == [(0,)]
    assert rows(reports.order_count_reconciliation(spark, root)) == [(0, 0, 0)]
    for job in [reports.city_volume_distribution, reports.top_cities_by_orders,
                reports.late_delivery_rate_by_state, reports.top_products_per_category]:
        assert rows(job(spark, root)) == []


def test_late_rate_boundaries(spark):
    """Strict comparison of full timestamps, the more-than-100 cut and half-up rounding."""
    from datetime import datetime, timedelta

    est = datetime(2018, 1, 10)
    orders, customers = [], []

    def add(state, n, delivered, status="delivered", estimate=est):
        for _ in range(n):
            oid = f"o{len(orders)}"
            orders.append((oid, f"c{len(orders)}", status, datetime(2018, 1, 1), delivered, estimate))
            customers.append((f"c{len(customers)}", state))

    add("AA", 10, est + timedelta(days=1))
    add("AA", 1, est + timedelta(seconds=1))
    add("AA", 1, est)
    add("AA", 1, est + timedelta(days=3), estimate=None)
    add("AA", 88, est - timedelta(days=1))
    add("BB", 100, est + timedelta(days=1))
    add("BB", 5, None)
    add("BB", 5, est + timedelta(days=1), status="shipped")
    add("CC", 46, est + timedelta(hours=12))
    add("CC", 114, est - timedelta(hours=12))
    add("DD", 7, est + timedelta(days=2))
    add("DD", 105, est)
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date"]
    root = write_tables(
        spark,
        {"shop_orders": (cols, orders), "shop_customers": (["customer_id", "customer_state"], customers)},
    )
    assert rows(reports.late_delivery_rate_by_state(spark, root)) == [
        ("CC", 160, 46, D("28.8")),
        ("AA", 101, 11, D("10.9")),
        ("DD", 112, 7, D("6.3")),
    ]


def test_mean_rounds_once(spark):
    """10,000 orders of 0.01 and 10,001 of 0.00 average to 0.00, not 0.01."""
    n_cent, n_zero = 10_000, 10_001
    orders = [(f"o{i}", f"c{i}", "delivered") for i in range(n_cent + n_zero)]
    customers = [(f"c{i}", "x", "SP") for i in range(n_cent + n_zero)]
    items = [(f"o{i}", 1, D("0.01") if i < n_cent else D("0.00"), D("0.00")) for i in range(n_cent + n_zero)]
    root = write_tables(
        spark,
        {
            "shop_orders": (["order_id", "customer_id", "order_status"], orders),
            "shop_customers": (["customer_id", "customer_city", "customer_state"], customers),
            "shop_order_items": (["order_id", "order_item_id", "price", "freight_value"], items),
        },
    )
    assert rows(reports.top_cities_by_orders(spark, root)) == [("X", "SP", n_cent + n_zero, D("0.00"))]


def test_city_histogram_bucket_bounds(spark):
    """Cities with 1, 2, 4, 5, 9, 10, 49 and 50 orders land in inclusive buckets."""
    sizes = [1, 2, 4, 5, 9, 10, 49, 50]
    orders, customers = [], []
    for city, n in enumerate(sizes):
        for _ in range(n):
            i = len(orders)
            orders.append((f"o{i}", f"c{i}", "delivered"))
            customers.append((f"c{i}", f"city{city}", "SP"))
    root = write_tables(
        spark,
        {
            "shop_orders": (["order_id", "customer_id", "order_status"], orders),
            "shop_customers": (["customer_id", "customer_city", "customer_state"], customers),
        },
    )
    assert rows(reports.city_volume_distribution(spark, root)) == [
        ("1", 1, 1, D("12.5"), D("0.8")),
        ("2-4", 2, 6, D("25.0"), D("4.6")),
        ("5-9", 2, 14, D("25.0"), D("10.8")),
        ("10-49", 2, 59, D("25.0"), D("45.4")),
        ("50+", 1, 50, D("12.5"), D("38.5")),
    ]


def test_top_cities_ties_break_by_name(spark):
    """Eleven cities with one order each: the first ten by name are returned."""
    names = [f"city {chr(ord('k') - i)}" for i in range(11)]
    orders = [(f"o{i}", f"c{i}", "shipped") for i in range(11)]
    customers = [(f"c{i}", names[i], "RJ") for i in range(11)]
    items = [(f"o{i}", 1, D("1.00"), D("0.50")) for i in range(11)]
    root = write_tables(
        spark,
        {
            "shop_orders": (["order_id", "customer_id", "order_status"], orders),
            "shop_customers": (["customer_id", "customer_city", "customer_state"], customers),
            "shop_order_items": (["order_id", "order_item_id", "price", "freight_value"], items),
        },
    )
    got = rows(reports.top_cities_by_orders(spark, root))
    assert [r[0] for r in got] == sorted(n.upper() for n in names)[:10]
    assert all(r[2] == 1 and r[3] == D("1.50") for r in got)
