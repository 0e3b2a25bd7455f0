"""Erasure of buyers who have stopped buying, with all that belongs to them."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.plans.snapshot import SnapshotStore, published_tables
from orderlens.session import work_root
from orderlens.sources.tables import MarketTables, read_table

LAST_PURCHASE_FROM = datetime(2017, 7, 1)


def expired_buyers(t: MarketTables, since: datetime) -> tuple[DataFrame, DataFrame]:
    """(persons whose orders were all purchased before `since`, the orders of these), by their ids.

    Both are cached, as every table is compared with them; no file keeps the ids of erased persons.
    """
    owners = t.customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    bought = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(owners, "customer_id")
    # Dealt by person once, for the last purchases and for the orders alike.
    bought = bought.select("order_id", "customer_unique_id", "order_purchase_timestamp").repartition("customer_unique_id").persist()
    last = bought.groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("_last"))
    persons = last.where(F.col("_last") < F.lit(since).cast("timestamp_ntz")).select("customer_unique_id").persist()
    orders = bought.join(persons, "customer_unique_id", "left_semi").select("order_id").persist()
    orders.count()  # fills both before several tables ask for them at once
    bought.unpersist()
    return persons, orders


def without_expired(t: MarketTables, persons: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """All nine tables without the expired persons and their orders.

    Their customer records go, with their orders and the items, payments and reviews of
    those orders.  Persons without orders stay, and so do rows that name an unknown customer or order.
    """
    kept = {ts.name: t.raw(ts.name) for ts in schema.ALL_TABLES}
    kept["shop_customers"] = t.customers.join(persons, "customer_unique_id", "left_anti").select(*schema.CUSTOMERS.column_names)
    for name in ("shop_orders", "shop_order_items", "shop_order_payments", "shop_order_reviews"):
        kept[name] = kept[name].join(orders, "order_id", "left_anti").select(*schema.spec(name).column_names)
    return kept


def erase_expired(store: SnapshotStore, since: datetime = LAST_PURCHASE_FROM) -> DataFrame:
    """Publish the newest snapshot anew without expired buyers, then remove the store's earlier versions.

    No erased row stays in a snapshot or quarantine of the store.  If the job is stopped, running it again
    ends in the same state.
    """
    spark = store.spark
    before = published_tables(spark, store.target)
    rows_before = {ts.name: read_table(spark, before, ts.name).count() for ts in schema.ALL_TABLES}
    tables = MarketTables(spark, before, validated=True)
    persons, orders = expired_buyers(tables, since)
    try:
        after = store.publish(without_expired(tables, persons, orders))
    finally:
        orders.unpersist()
        persons.unpersist()
    store.remove_superseded()
    left = {name: read_table(spark, after, name).count() for name in rows_before}
    counts = [(name, n, n - left[name], left[name]) for name, n in rows_before.items()]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_left long")


def erase_expired_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Load a snapshot of the tables and erase buyers without a purchase since July 2017."""
    store = SnapshotStore(spark, "/".join([work_root(spark), "orderlens", "retention", uuid.uuid4().hex]))
    store.load(root)
    return erase_expired(store)
