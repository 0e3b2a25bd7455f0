"""The stored sales table: one wide row per unit sold, kept by purchase month.

Months are written into folders of their own, and a short list says which folder
holds each month.  A new list is written last, as one file, so readers see either the
earlier table or the new one.  A refresh compares the new rows with the stored ones, writes
the months that differ and lists the old folders for all others.

Months are compared by digests of their rows, which are summed where the rows are read, so
no row is sent anywhere to find out what changed.  The new rows are joined once and kept in
a folder of the refresh until the changed months are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.functions.time import month_text
from orderlens.operators.changes import changed_groups
from orderlens.plans.reports import is_late
from orderlens.plans.snapshot import new_version_name
from orderlens.schema import MONEY, TS
from orderlens.session import work_root
from orderlens.sources.storage import location_key, remove_tree
from orderlens.sources.tables import MarketTables

SCHEMA = T.StructType(
    [
        T.StructField(name, kind)
        for names, kind in (
            (("order_id",), T.StringType()),
            (("order_item_id",), T.IntegerType()),
            (("purchase_month",), T.StringType()),
            (("order_purchase_timestamp",), TS),
            (("order_status",), T.StringType()),
            (("late",), T.BooleanType()),
            (("customer_unique_id", "customer_city", "customer_state", "product_id", "category", "category_english"), T.StringType()),
            (("seller_id", "seller_city", "seller_state"), T.StringType()),
            (("price", "freight_value"), MONEY),
        )
        for name in names
    ]
)
MONTHS = "version string, purchase_month string, folder string, units long"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the name that Spark gives a null partition


def sales_rows(t: MarketTables) -> DataFrame:
    """Every valid item of a valid order with its buyer, product and seller; what is missing stays null."""
    late = F.when(F.col("order_status") == "delivered", is_late())
    orders = t.orders.select(
        "order_id", "customer_id", month_text(F.col("order_purchase_timestamp")).alias("purchase_month"), "order_purchase_timestamp", "order_status", late.alias("late")
    )
    buyers = t.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    products = t.products.select("product_id", F.col("product_category_name").alias("category"))
    labels = t.translation.select(F.col("product_category_name").alias("category"), F.col("product_category_name_english").alias("category_english"))
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state")
    # One row per order meets its buyer before items multiply it.
    sold = t.items.join(orders.join(buyers, "customer_id", "left"), "order_id")
    return sold.join(products.join(labels, "category", "left"), "product_id", "left").join(sellers, "seller_id", "left").select(*SCHEMA.names)


def _months(spark: SparkSession, target: str) -> list:
    """The stored months with their folders, from the newest list; at most one row per month."""
    try:
        lists = spark.read.schema(MONTHS).json(f"{target}/months/*")
        newest = lists.agg(F.max("version").alias("version"))
        return lists.join(newest, "version").where("folder is not null").collect()
    except AnalysisException:  # nothing is stored yet
        return []


def read_sales(spark: SparkSession, target: str) -> DataFrame:
    """The stored sales table."""
    folders = [f"{target}/rows/run={m.folder}/purchase_month={NO_MONTH if m.purchase_month is None else m.purchase_month}" for m in _months(spark, target)]
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    stored = T.StructType([*SCHEMA.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(stored).option("basePath", f"{target}/rows").parquet(*folders).select(*SCHEMA.names)


def _publish(spark: SparkSession, target: str, rows: DataFrame, kept: list) -> list:
    """Write rows into folders by month, and list them beside the months that are kept."""
    run = new_version_name()
    # Rows of a month come together, so that a month has few files; a large one is split by order.
    parts = F.pmod(F.xxhash64("order_id"), F.lit(8))
    rows.repartition("purchase_month", parts).write.partitionBy("purchase_month").parquet(f"{target}/rows/run={run}")
    written = spark.read.schema(SCHEMA).parquet(f"{target}/rows/run={run}").groupBy("purchase_month").agg(F.count(F.lit(1)).alias("units")).collect()
    months = [(run, m.purchase_month, m.folder, m.units) for m in kept] + [(run, m.purchase_month, run, m.units) for m in written]
    # An empty table still has a list, with no folder in it.
    spark.createDataFrame(months or [(run, None, None, 0)], MONTHS).coalesce(1).write.json(f"{target}/months/{run}")
    return months


def store_sales(spark: SparkSession, t: MarketTables, target: str) -> None:
    """Write the whole sales table; it replaces the one stored under `target` once it is complete."""
    _publish(spark, target, sales_rows(t), [])


def refresh_sales(spark: SparkSession, t: MarketTables, target: str) -> DataFrame:
    """Bring the stored table up to date, writing only months with an added, removed or changed row.

    Returns each month's units before and after, and whether it was written.
    """
    before, staging = _months(spark, target), f"{target}/staging/{new_version_name()}"
    sales_rows(t).write.mode("errorifexists").parquet(staging)
    rows = spark.read.schema(SCHEMA).parquet(staging)
    touched = changed_groups(read_sales(spark, target), rows, "purchase_month")
    months = {r.purchase_month for r in touched.collect()}  # months are few
    after = before
    if months:
        named = sorted(m for m in months if m is not None)
        wanted = F.col("purchase_month").isin(named) | (F.col("purchase_month").isNull() if None in months else F.lit(False))
        kept = [m for m in before if m.purchase_month not in months]
        after = _publish(spark, target, rows.where(wanted), kept)
    remove_tree(spark, staging)
    counts = {m.purchase_month: [m.units, 0] for m in before}
    for month, units in ((m[1], m[3]) for m in after):
        counts.setdefault(month, [0, 0])[1] = units
    result = [(month, old, new, month in months) for month, (old, new) in counts.items()]
    return spark.createDataFrame(result, "purchase_month string, units_before long, units_after long, rewritten boolean")


def sales_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales table by purchase month, replacing an earlier one, and return it."""
    target = "/".join([work_root(spark), "orderlens", "sales", location_key(root)])
    store_sales(spark, MarketTables(spark, root), target)
    return read_sales(spark, target)
