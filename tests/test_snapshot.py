"""Snapshot loading: stopped runs never show, reruns equal clean runs, the CSV dialect is lossless."""

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from orderlens import schema
from orderlens.plans.snapshot import latest_version, load_snapshot, split_table
from orderlens.sources.tables import MarketTables, read_table
from tests.support import assert_same_rows


class Stop(Exception):
    pass


def stop_at(step_name):
    def hook(step):
        if step == step_name:
            raise Stop(step)

    return hook


def snapshot_rows(spark, version):
    return {ts.name: sorted(map(tuple, read_table(spark, version, ts.name).collect()), key=repr) for ts in schema.ALL_TABLES}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stopped_load_keeps_previous_snapshot_and_rerun_matches(spark, small):
    target = tempfile.mkdtemp(prefix="snapshot-test-")
    clean = load_snapshot(spark, small, target).collect()
    first = latest_version(spark, target)
    clean_rows = snapshot_rows(spark, first)
    for step in ["read:shop_customers", "write:shop_orders", "write:shop_order_reviews", "publish"]:
        with pytest.raises(Stop):
            load_snapshot(spark, small, target, on_step=stop_at(step))
        assert latest_version(spark, target) == first
        rerun = load_snapshot(spark, small, target).collect()
        assert_same_rows(rerun, clean)
        newest = latest_version(spark, target)
        assert newest != first
        assert snapshot_rows(spark, newest) == clean_rows
        first = newest


def test_loaded_tables_are_valid_and_typed(spark, data_dir):
    target = tempfile.mkdtemp(prefix="snapshot-test-")
    load_snapshot(spark, os.path.join(data_dir, "odd"), target)
    version = latest_version(spark, target)
    for ts in schema.ALL_TABLES:
        df = read_table(spark, version, ts.name)
        assert df.schema == ts.struct
        if ts.key:
            assert df.count() == df.select(*ts.key).distinct().count()
            assert df.dropna(subset=list(ts.key)).count() == df.count()


def test_reports_on_snapshot_tables_skip_validation(spark, small, capsys):
    from orderlens.plans import reports
    from orderlens.plans.snapshot import snapshot_tables

    target = tempfile.mkdtemp(prefix="snapshot-test-")
    load_snapshot(spark, small, target)
    t = snapshot_tables(spark, target)
    df = reports.busiest_cities(t.customers, t.orders, t.items)
    assert len(df.collect()) == 10
    capsys.readouterr()
    df.explain()
    assert "min(struct" not in capsys.readouterr().out


def test_only_rows_with_repeated_keys_are_grouped(spark, tmp_path):
    ts = schema.PRODUCTS
    made = lambda key, category="toys": (key, category, *[1] * (len(ts.columns) - 2))
    rows = [made("a"), made("b"), made("b"), made("c"), made("c", "food"), made("d", "x" * 101), made(None)]
    accepted, rejected = split_table(spark.createDataFrame(rows, ts.struct), ts, str(tmp_path / "staging"))
    assert sorted(r.product_id for r in accepted.collect()) == ["a", "b"]
    assert sorted((r.product_id or "", r.reason) for r in rejected.collect()) == [
        ("", "null_key"), ("c", "key_conflict"), ("c", "key_conflict"), ("d", "too_long:product_category_name"),
    ]
    assert [r.product_id for r in spark.read.parquet(str(tmp_path / "staging" / "judged")).orderBy("product_id").collect()] == ["b", "c"]


def test_changed_tables_load_without_being_stored_first(spark, small, tmp_path):
    orders = read_table(spark, small, "shop_orders").where("order_status = 'delivered'")
    report = load_snapshot(spark, MarketTables(spark, small, {"shop_orders": orders}), str(tmp_path)).collect()
    assert {r.table_name: r.rows_read for r in report}["shop_orders"] == orders.count()


def test_rejected_rows_come_from_the_rows_set_aside(spark, tmp_path):
    ts = schema.ORDER_PAYMENTS
    made = lambda order, number, kind="voucher": (order, number, kind, 1, Decimal("5.00"))
    rows = [
        made("a", 1), made("a", 2), made("b", 1), made("b", 1), made("c", 1), made("c", 1, None), made("c", 1, None),
        made("d", 1, "x" * 21), made("e", 1, "x" * 21), made("e", 1, "x" * 21), made(None, 1), made("f", None), made("f", None), made("g", 1, ""),
    ]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, ts.struct).write.parquet(source)
    accepted, rejected = split_table(spark.read.schema(ts.struct).parquet(source), ts, str(tmp_path / "staging"))
    assert sorted(tuple(r)[:2] for r in accepted.collect()) == [("a", 1), ("a", 2), ("b", 1), ("g", 1)]
    assert Counter((r.order_id, r.reason) for r in rejected.collect()) == {
        ("c", "key_conflict"): 3, ("d", "too_long:payment_type"): 1, ("e", "too_long:payment_type"): 2, (None, "null_key"): 1, ("f", "null_key"): 2,
    }
    assert not [file for file in rejected.inputFiles() if "/source/" in file]


def test_empty_keyed_table_loads_empty(spark, tmp_path):
    accepted, rejected = split_table(spark.createDataFrame([], schema.ORDERS.struct), schema.ORDERS, str(tmp_path))
    assert accepted.count() == rejected.count() == 0


@pytest.mark.parametrize("copies", [1, 3])
def test_rows_read_are_known_without_counting_the_source(spark, small, tmp_path, monkeypatch, copies):
    made = lambda key, state="SP": (key, "buyer", "01000", "campinas", state)
    rows = [made("a"), *[made("b")] * copies, made("c"), made("c", "RJ"), *[made("d", "too long")] * copies, made(None), made(None)]
    customers = spark.createDataFrame(rows, schema.CUSTOMERS.struct)
    monkeypatch.setattr(customers, "count", lambda: pytest.fail("the source was counted"))
    report = load_snapshot(spark, MarketTables(spark, small, {"shop_customers": customers}), str(tmp_path)).collect()
    assert {tuple(r)[1:] for r in report if r.table_name == "shop_customers"} == {(len(rows), 2, 4 + copies)}
