"""Streaming jobs survive stops: resumed runs end equal to the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.operators.validity import valid_rows
from orderlens.sources.tables import read_table
from orderlens.streaming import boards, ingest, release
from tests.support import assert_same_rows


class Crash(Exception):
    pass


def crash_at(target):
    def hook(batch_id):
        if batch_id == target:
            raise Crash(batch_id)

    return hook


@pytest.fixture(scope="module")
def order_files(spark, data_dir):
    """The odd orders split into six files; the copies of each id are spread over files."""
    orders = read_table(spark, os.path.join(data_dir, "odd"), "shop_orders")
    folder = tempfile.mkdtemp(prefix="order-files-")
    ranked = orders.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(6)))
    for part in range(6):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    return orders, folder


def test_ingest_resumes_after_crash(spark, order_files):
    orders, folder = order_files
    work = tempfile.mkdtemp(prefix="ingest-")
    out, ckpt = f"{work}/table", f"{work}/checkpoint"
    source = f"{folder}/part*"
    with pytest.raises(Exception):
        ingest.ingest_orders(spark, source, out, ckpt, files_per_batch=1, on_batch=crash_at(2))
    ingest.ingest_orders(spark, source, out, ckpt, files_per_batch=1)
    expected = valid_rows(orders, ["order_id"]).collect()
    assert_same_rows(ingest.keyed_orders(spark, out).collect(), expected)
    conflicts = ingest.quarantined_orders(spark, out).where(F.col("status") == "conflict")
    assert conflicts.select("order_id").distinct().count() > 0
    # A second run with nothing new changes nothing.
    ingest.ingest_orders(spark, source, out, ckpt, files_per_batch=1)
    assert_same_rows(ingest.keyed_orders(spark, out).collect(), expected)


def test_status_board_resumes_after_crash(spark, order_files):
    orders, folder = order_files
    work = tempfile.mkdtemp(prefix="board-")
    stream = boards.table_stream(spark, f"{folder}/part*", schema.ORDERS, files_per_batch=2)
    with pytest.raises(Exception):
        boards.run_board(boards.status_board(stream), f"{work}/table", f"{work}/ckpt", on_batch=crash_at(1))
    stream = boards.table_stream(spark, f"{folder}/part*", schema.ORDERS, files_per_batch=2)
    boards.run_board(boards.status_board(stream), f"{work}/table", f"{work}/ckpt")
    expected = orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders")).collect()
    assert_same_rows(spark.read.parquet(f"{work}/table").collect(), expected)


def test_orders_are_released_once_paid(spark, data_dir):
    """Items and payments arrive in several files each, and the job stops between them."""
    root = os.path.join(data_dir, "odd")
    items, payments = (read_table(spark, root, name) for name in ("shop_order_items", "shop_order_payments"))
    work = tempfile.mkdtemp(prefix="release-")
    for name, table in (("items", items), ("payments", payments)):
        table.union(table.limit(50)).repartition(3).write.parquet(f"{work}/{name}")
    stream = lambda name, spec: boards.table_stream(spark, f"{work}/{name}", spec, files_per_batch=1)
    sums = lambda: release.order_sums(stream("items", schema.ORDER_ITEMS), stream("payments", schema.ORDER_PAYMENTS))
    with pytest.raises(Exception):
        release.run_release(sums(), f"{work}/table", f"{work}/ckpt", on_batch=crash_at(1))
    release.run_release(sums(), f"{work}/table", f"{work}/ckpt")
    expected = release.order_sums(items, payments).collect()
    assert_same_rows(release.release_table(spark, f"{work}/table").collect(), expected)
    assert {r.released for r in expected} == {True, False}
