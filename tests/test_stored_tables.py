"""Table changes, the stored sales table, snapshot clean-up and erasure, on small tables made up for these tests."""

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.operators.changes import changed_groups, changed_rows
from orderlens.plans import retention, sales_table, snapshot
from orderlens.plans.snapshot_diff import compare_snapshots
from orderlens.sources import storage
from orderlens.sources.tables import MarketTables, read_table
from tests.test_golden import D, rows, write_tables


class Stop(Exception):
    pass


def stop_at(wanted):
    def check(step):
        if step == wanted:
            raise Stop(step)

    return check


def test_changes_of_keyed_and_keyless_tables(spark):
    table = lambda made: spark.createDataFrame(made, "k string, v int, w string")
    before = table([("a", 1, None), ("b", 2, "x"), ("c", None, None), ("d", 4, "y")])
    after = table([("a", 1, None), ("b", 2, None), ("c", 3, None), ("e", 4, "y")])
    assert sorted(rows(changed_rows(before, after, ["k"])), key=str) == [
        ("b", 2, None, "changed"), ("c", 3, None, "changed"), ("d", 4, "y", "removed"), ("e", 4, "y", "added"),
    ]
    before, after = table([("a", 1, None)] * 5 + [("b", 1, None)]), table([("a", 1, None)] * 2 + [(None, None, None)] * 2 + [("b", 1, None)])
    changes = Counter(rows(changed_rows(before, after)))
    assert changes == {("a", 1, None, "removed"): 3, (None, None, None, "added"): 2}


def test_groups_differ_by_value_place_or_repeats(spark):
    table = lambda made: spark.createDataFrame(made, "k string, v string, w string")
    before = table([("same", "1", None), ("same", "2", "x"), ("moved", "a", None), ("cut", "ab", "c"), ("twice", "a", "b"), ("gone", "a", "b"), (None, "a", None), ("text", "-", None)])
    after = table([("same", "2", "x"), ("same", "1", None), ("moved", None, "a"), ("cut", "a", "bc"), *[("twice", "a", "b")] * 2, ("new", "a", "b"), (None, "b", None), ("text", None, "-")])
    assert {r.k for r in changed_groups(before, after, "k").collect()} == {"moved", "cut", "twice", "gone", "new", None, "text"}
    assert changed_groups(after, after, "k").count() == 0


def test_a_refresh_joins_the_new_rows_once(spark, monkeypatch):
    may = datetime(2018, 5, 5)
    tables = [sales(spark, [("o", "c", "shipped", may, None, may)], [("o", 1, "p", "s", D(price))]) for price in ("1.00", "2.00")]
    target = tempfile.mkdtemp(prefix="sales-")
    sales_table.store_sales(spark, tables[0], target)
    seen = []
    publish = sales_table._publish

    def seen_publish(session, folder, new_rows, kept):
        seen.append(new_rows._jdf.queryExecution().optimizedPlan().toString())
        return publish(session, folder, new_rows, kept)

    monkeypatch.setattr(sales_table, "_publish", seen_publish)
    assert rows(sales_table.refresh_sales(spark, tables[1], target)) == [("2018-05", 1, 1, True)]
    assert len(seen) == 1 and "Join" not in seen[0]
    assert storage.matching(spark, f"{target}/staging/*") == []


def sales(spark, orders, items, **others):
    root = write_tables(
        spark,
        {
            "shop_orders": (["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"], orders),
            "shop_order_items": (["order_id", "order_item_id", "product_id", "seller_id", "price"], items),
            **others,
        },
    )
    return MarketTables(spark, root)


def test_refresh_writes_only_changed_months(spark):
    january, march, may = datetime(2018, 1, 5), datetime(2018, 3, 5), datetime(2018, 5, 5)
    item = lambda order, price: (order, 1, "p", "s", D(price))
    first = sales(spark, [("o1", "c", "delivered", january, march, january), ("o2", "c", "shipped", march, None, may), ("o3", "c", "shipped", may, None, may)],
                  [item("o1", "1.00"), item("o2", "2.00"), item("o3", "3.00")])
    # o2 moves to another month, o3 is gone and o4 is new.
    second = sales(spark, [("o1", "c", "delivered", january, march, january), ("o2", "c", "shipped", datetime(2018, 2, 1), None, may), ("o4", "c", "created", march, None, may)],
                   [item("o1", "1.00"), item("o2", "2.00"), item("o4", "4.00")])
    target = tempfile.mkdtemp(prefix="sales-")
    assert sales_table.read_sales(spark, target).count() == 0
    sales_table.store_sales(spark, first, target)
    files = lambda month: storage.matching(spark, f"{target}/rows/*/purchase_month={month}/*")
    january_files = files("2018-01")
    assert sorted(rows(sales_table.refresh_sales(spark, second, target))) == [
        ("2018-01", 1, 1, False), ("2018-02", 0, 1, True), ("2018-03", 1, 1, True), ("2018-05", 1, 0, True),
    ]
    assert files("2018-01") == january_files
    stored = sales_table.read_sales(spark, target)
    assert sorted(rows(stored.select("order_id", "purchase_month", "late", "category"))) == [
        ("o1", "2018-01", True, None), ("o2", "2018-02", None, None), ("o4", "2018-03", None, None),
    ]
    assert not any(r.rewritten for r in sales_table.refresh_sales(spark, second, target).collect())
    nothing = sales(spark, [], [])
    assert {r.units_after for r in sales_table.refresh_sales(spark, nothing, target).collect()} == {0}
    assert sales_table.read_sales(spark, target).count() == 0


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_clean_up_keeps_only_the_newest_published_version(spark, small, monkeypatch):
    target = tempfile.mkdtemp(prefix="store-")
    other = tempfile.mkdtemp(prefix="other-", dir=target)
    store = snapshot.SnapshotStore(spark, target)
    with pytest.raises(Stop):
        store.load(small, on_step=stop_at("write:shop_orders"))
    store.remove_superseded()
    assert storage.matching(spark, f"{target}/v-*") == [] and os.path.isdir(other)

    store.load(small)
    first = snapshot.latest_version(spark, target)
    loaded = {r.table_name: r.rows_loaded for r in store.load(small).collect()}
    newest = snapshot.latest_version(spark, target)
    with pytest.raises(Stop):
        store.load(small, on_step=stop_at("publish"))

    # The clean-up is stopped after it removed the first folder, and run again.
    remove, removed = snapshot.remove_tree, []

    def remove_one(session, path):
        if removed:
            raise Stop(path)
        removed.append(path)
        remove(session, path)

    monkeypatch.setattr(snapshot, "remove_tree", remove_one)
    with pytest.raises(Stop):
        store.remove_superseded()
    assert snapshot.latest_version(spark, target) == newest != first
    monkeypatch.setattr(snapshot, "remove_tree", remove)
    for _ in range(2):
        store.remove_superseded()
        left = snapshot.stored_versions(spark, target).collect()
        assert all(r.versions_left == 1 and r.rows_kept == loaded[r.table_name] for r in left)
    assert storage.matching(spark, f"{newest}/{snapshot.QUARANTINE}/*")


def test_expired_buyers_leave_no_trace(spark, small):
    old, new = datetime(2017, 6, 30, 23, 59, 59), datetime(2017, 7, 1)
    orders = [("o1", "c1", old), ("o2", "c2", old), ("o3", "c3", new), ("o4", "c4", new), ("o5", "unknown", old)]
    people = [("c1", "gone"), ("c2", "back"), ("c3", "back"), ("c4", "new"), ("c5", "no orders"), ("c6", "gone")]
    root = write_tables(
        spark,
        {
            "shop_orders": (["order_id", "customer_id", "order_purchase_timestamp"], orders),
            "shop_customers": (["customer_id", "customer_unique_id"], people),
            "shop_order_items": (["order_id", "order_item_id"], [("o1", 1), ("o1", 2), ("o2", 1), ("o9", 1)]),
            "shop_order_payments": (["order_id", "payment_sequential"], [("o1", 1), ("o5", 1)]),
            "shop_order_reviews": (["review_id", "order_id"], [("r", "o1"), ("r", "o1"), ("r", "o2"), ("s", None)]),
        },
    )
    store = snapshot.SnapshotStore(spark, tempfile.mkdtemp(prefix="erase-"))
    store.load(root)
    counts = {r.table_name: tuple(r)[1:] for r in retention.erase_expired(store).collect()}
    assert counts["shop_customers"] == (6, 2, 4) and counts["shop_orders"] == (5, 1, 4)
    assert counts["shop_order_items"] == (4, 2, 2) and counts["shop_order_payments"] == (2, 1, 1) and counts["shop_order_reviews"] == (4, 2, 2)
    assert len(storage.matching(spark, f"{store.target}/v-*")) == 1
    version = snapshot.latest_version(spark, store.target)
    assert {r.customer_unique_id for r in read_table(spark, version, "shop_customers").collect()} == {"back", "new", "no orders"}
    assert all(r.rows_erased == 0 for r in retention.erase_expired(store).collect())


def test_expired_buyers_are_found_once_for_all_tables(spark, small, monkeypatch):
    store, read, publish = snapshot.SnapshotStore(spark, tempfile.mkdtemp(prefix="erase-")), {}, snapshot.SnapshotStore.publish

    def watched(self, tables):
        read.update({name: {part for path in df.inputFiles() for part in path.split("/") if part.startswith("shop_")} for name, df in tables.items()})
        return publish(self, tables)

    monkeypatch.setattr(snapshot.SnapshotStore, "publish", watched)
    store.load(small)
    retention.erase_expired(store)
    assert len(read) == 9 and all(files <= {f"{name}.parquet"} for name, files in read.items())


def test_a_snapshot_compared_with_itself_and_with_a_later_one(spark, small):
    store = snapshot.SnapshotStore(spark, tempfile.mkdtemp(prefix="diff-"))
    store.load(small)
    version = snapshot.latest_version(spark, store.target)
    t = MarketTables(spark, version, validated=True)
    tables = {ts.name: t.raw(ts.name) for ts in schema.ALL_TABLES}
    tables["shop_sellers"] = tables["shop_sellers"].withColumn("seller_city", F.lit("x"))
    tables["shop_geolocation"] = tables["shop_geolocation"].where("false")
    later = store.publish(tables)
    out = tempfile.mkdtemp(prefix="changes-")
    found = {r.table_name: tuple(r)[1:] for r in compare_snapshots(spark, version, later, f"{out}/forward").collect()}
    sellers, places = t.sellers.count(), t.geolocation.count()
    assert found["shop_sellers"] == (0, 0, sellers, 0) and found["shop_geolocation"] == (0, places, 0, 0)
    assert found["shop_orders"] == (0, 0, 0, t.orders.count())
    back = {r.table_name: tuple(r)[1:] for r in compare_snapshots(spark, later, version, f"{out}/back").collect()}
    assert back["shop_geolocation"] == (places, 0, 0, 0)


def test_paths_with_a_scheme_do_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    names = [storage.location_key(p) for p in ("hdfs://host/data", "s3a://bucket/data/")]
    monkeypatch.chdir(tmp_path)
    assert names == [storage.location_key(p) for p in ("hdfs://host/data/", "s3a://bucket/data")]
    assert storage.location_key("data") == storage.location_key(str(tmp_path / "data"))
