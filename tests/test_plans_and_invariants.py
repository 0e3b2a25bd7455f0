"""Plan shape checks and invariants that hold whatever the data."""

import pytest
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.plans import customers, reports, sales, sellers
from orderlens.sources.tables import MarketTables, read_table
from tests.support import assert_same_rows


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [reports.top_products_per_category, sales.top_cities_per_state, sales.top_categories_per_state,
     sellers.top_sellers_by_revenue_per_state],
)
def test_top_n_per_group_limits_before_the_shuffle(spark, sf001, capsys, job):
    assert "WindowGroupLimit" in physical_plan(job(spark, sf001), capsys)


def test_top_k_needs_no_full_sort(spark, sf001, capsys):
    assert "TakeOrderedAndProject" in physical_plan(reports.top_cities_by_orders(spark, sf001), capsys)


@pytest.mark.parametrize(
    "job",
    [reports.top_cities_by_orders, reports.late_delivery_rate_by_state, reports.top_products_per_category,
     reports.multi_seller_city_orders, reports.order_count_reconciliation, reports.city_volume_distribution],
)
def test_core_reports_run_without_python(spark, sf001, capsys, job):
    plan = physical_plan(job(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, sf001, capsys):
    plan = physical_plan(reports.late_delivery_rate_by_state(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_name_folding_runs_on_distinct_names_only(spark, sf001, capsys):
    plan = physical_plan(customers.city_name_normalization(spark, sf001), capsys)
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def tables_in(spark, root, partitions):
    frames = {ts.name: read_table(spark, root, ts.name).repartition(partitions) for ts in schema.ALL_TABLES}
    return MarketTables(spark, frames=frames)


def test_partitioning_does_not_change_results(spark, sf001):
    results = []
    for partitions in (1, 7):
        t = tables_in(spark, sf001, partitions)
        results.append(
            [
                reports.busiest_cities(t.customers, t.orders, t.items).collect(),
                reports.late_rate_by_customer_state(t.orders, t.customers).collect(),
                reports.best_sellers_per_category(t.items, t.products).collect(),
                reports.city_volume_histogram(t.orders, t.customers).collect(),
            ]
        )
    for a, b in zip(*results):
        assert_same_rows(a, b, ordered=True)


def test_invariants(spark, sf001):
    t = MarketTables(spark, sf001)
    late = reports.late_delivery_rate_by_state(spark, sf001).collect()
    assert all(r.late_orders <= r.delivered_orders for r in late)
    ranks = reports.top_products_per_category(spark, sf001).groupBy("category").agg(
        F.max("category_rank").alias("top"), F.count(F.lit(1)).alias("n"), F.min("category_rank").alias("first")
    )
    assert ranks.where((F.col("top") != F.col("n")) | (F.col("first") != 1)).count() == 0
    histogram = reports.city_volume_distribution(spark, sf001).collect()
    joined = reports.effective(t.orders).join(t.customers, "customer_id").count()
    assert sum(r.order_count for r in histogram) == joined


def test_validation_combines_rows_before_its_one_exchange(spark, sf001, capsys):
    plan = physical_plan(MarketTables(spark, sf001).items, capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "partial_min" in plan and "partial_max" in plan


def test_hot_keys_and_copies_validate_exactly(spark):
    """One order id held by a third of the rows as copies, one by two versions."""
    # Made-up rows for the test.
    rows = [("hot", 1, "p", "s")] * 3000 + [("clash", 1, "p", "s"), ("clash", 1, "q", "s")]
    rows += [(f"o{i}", 1, "p", "s") for i in range(6000)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string")
    from orderlens.operators.validity import valid_rows

    got = valid_rows(df.repartition(8), ["order_id", "order_item_id"])
    ids = {r.order_id for r in got.collect()}
    assert "hot" in ids and "clash" not in ids and len(ids) == 6001
