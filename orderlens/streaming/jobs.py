"""Streaming jobs over a folder of tables, each a function of (spark, root).

Each run streams the table's files with saved progress (a checkpoint) in
the shared work folder and returns the result table read back.  A run without
``folder`` starts afresh in a folder of its own.  With ``folder``, output and progress
are kept there, and a later run with the same folder takes up only what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.session import work_root
from orderlens.sources.tables import read_table
from orderlens.streaming import boards, ingest, release


def _run_folder(spark: SparkSession, job: str) -> str:
    return "/".join([work_root(spark), "orderlens", "streams", job, uuid.uuid4().hex])


def _board(spark: SparkSession, job: str, board: DataFrame, folder: str | None) -> DataFrame:
    folder = folder or _run_folder(spark, job)
    boards.run_board(board, f"{folder}/table", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table")


def streaming_status_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Live count of distinct orders per status over the order stream."""
    orders = boards.table_stream(spark, boards.table_files(root, "shop_orders"), schema.ORDERS)
    return _board(spark, "status_counts", boards.status_board(orders), folder)


def streaming_hourly_gmv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly units and goods value from the item stream, by the order's purchase hour."""
    items = boards.table_stream(spark, boards.table_files(root, "shop_order_items"), schema.ORDER_ITEMS)
    folder = folder or _run_folder(spark, "hourly_gmv")
    # Every micro-batch joins the purchase times, so they are worked out once per run.
    times = f"{folder}/purchase_times/{uuid.uuid4().hex}"
    boards.earliest_purchase_times(read_table(spark, root, "shop_orders")).write.parquet(times)
    return _board(spark, "hourly_gmv", boards.hourly_value_board(items, spark.read.parquet(times)), folder)


def streaming_late_deliveries_by_day(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily deliveries and late deliveries from the order stream."""
    orders = boards.table_stream(spark, boards.table_files(root, "shop_orders"), schema.ORDERS)
    return _board(spark, "late_deliveries_by_day", boards.late_delivery_board(orders), folder)


def streaming_review_scores_daily(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily review volume and mean score from the review stream."""
    reviews = boards.table_stream(spark, boards.table_files(root, "shop_order_reviews"), schema.ORDER_REVIEWS)
    return _board(spark, "review_scores_daily", boards.review_score_board(reviews), folder)


def incremental_order_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest the order files as a stream into a keyed orders table and return its rows."""
    folder = folder or _run_folder(spark, "order_ingest")
    ingest.ingest_orders(spark, boards.table_files(root, "shop_orders"), f"{folder}/table", f"{folder}/checkpoint")
    return ingest.keyed_orders(spark, f"{folder}/table")


def streaming_paid_orders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Match the item and payment streams, and release every order that is paid in full."""
    folder = folder or _run_folder(spark, "paid_orders")
    items = boards.table_stream(spark, boards.table_files(root, "shop_order_items"), schema.ORDER_ITEMS)
    payments = boards.table_stream(spark, boards.table_files(root, "shop_order_payments"), schema.ORDER_PAYMENTS)
    release.run_release(release.order_sums(items, payments), f"{folder}/table", f"{folder}/checkpoint")
    return release.release_table(spark, f"{folder}/table")
