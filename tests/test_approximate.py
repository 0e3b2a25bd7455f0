"""Approximate jobs stay within their error bounds of exact brute-force answers."""

import math

from pyspark.sql import functions as F

from orderlens.functions.time import days_between
from orderlens.plans import approximate
from orderlens.sources.tables import MarketTables


def test_distinct_buyers_within_five_percent(spark, sf001):
    est = {r.state: r.persons_estimate for r in approximate.approx_distinct_buyers_by_state(spark, sf001).collect()}
    exact = {
        r.customer_state: r.n
        for r in MarketTables(spark, sf001)
        .raw("shop_customers")
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n, (state, est[state], n)


def test_order_count_estimates_within_two_percent(spark, sf001):
    t = MarketTables(spark, sf001)
    row = approximate.approx_order_count_reconciliation(spark, sf001).collect()[0]
    for name, col in [
        ("shop_orders", "orders_total"),
        ("shop_order_items", "orders_with_items"),
        ("shop_order_payments", "orders_with_payments"),
    ]:
        exact = t.raw(name).select("order_id").distinct().count()
        assert abs(row[col] - exact) <= 0.02 * exact


def test_heavy_hitters_cover_every_seller_over_one_percent(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        root = f"{data_dir}/{scale}"
        items = MarketTables(spark, root).raw("shop_order_items")
        total = items.count()
        exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
        found = {r.seller_id: r.units_estimate for r in approximate.approx_top_sellers(spark, root).collect()}
        for seller, n in exact.items():
            if n >= 0.01 * total:
                assert seller in found
            if n < 0.009 * total:
                assert seller not in found
        for seller, est in found.items():
            assert abs(est - exact[seller]) <= 0.001 * total


def _nearest_rank(sorted_values, q):
    q = min(max(q, 0.0), 1.0)
    k = max(1, math.ceil(q * len(sorted_values)))
    return sorted_values[k - 1]


def test_delivery_quantiles_within_rank_bounds(spark, sf001):
    got = {r.state: r for r in approximate.approx_delivery_day_quantiles(spark, sf001).collect()}
    t = MarketTables(spark, sf001)
    days = (
        t.orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .join(t.customers, "customer_id")
        .select(
            "customer_state",
            days_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("d"),
        )
        .collect()
    )
    by_state = {}
    for r in days:
        by_state.setdefault(r.customer_state, []).append(r.d)
    assert set(by_state) == set(got)
    for state, values in by_state.items():
        values.sort()
        assert got[state].delivered_orders == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo, hi = _nearest_rank(values, q - 0.01), _nearest_rank(values, q + 0.01)
            v = got[state][col]
            exact = _nearest_rank(values, q)
            assert lo <= v <= hi or abs(v - exact) <= 0.05 * abs(exact), (state, q, v, lo, hi)


def test_heavy_hitter_boundary_is_exact(spark):
    """A seller with exactly 1% of 52,000 rows is in; one row fewer is out."""
    import tempfile

    from orderlens import schema

    root = tempfile.mkdtemp(prefix="hitters-")
    rows = [(f"a{i}", 1, "p", "exact") for i in range(520)] + [(f"b{i}", 1, "p", "below") for i in range(519)]
    rows += [(f"c{i}", 1, "p", f"s{i % 200}") for i in range(52_000 - len(rows))]
    cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    full = [tuple(dict(zip(cols, r)).get(c) for c in schema.ORDER_ITEMS.column_names) for r in rows]
    spark.createDataFrame(full, schema.ORDER_ITEMS.struct).write.parquet(f"{root}/shop_order_items.parquet")
    found = {r.seller_id for r in approximate.approx_top_sellers(spark, root).collect()}
    assert "exact" in found and "below" not in found
