"""The report suite: the six core reports over the newest published snapshot.

Each report is written to its own folder with overwrite, so a rerun replaces
earlier results.  The snapshot's tables are already validated, so the
reports read them directly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import reports
from orderlens.plans.snapshot import latest_version, load_snapshot, snapshot_location
from orderlens.session import work_root
from orderlens.sources.storage import location_key
from orderlens.sources.tables import MarketTables

REPORTS = (
    "top_cities_by_orders",
    "late_delivery_rate_by_state",
    "top_products_per_category",
    "multi_seller_city_orders",
    "order_count_reconciliation",
    "city_volume_distribution",
)


def build_reports(t: MarketTables) -> dict[str, DataFrame]:
    """The six reports with their default parameters."""
    return {
        "top_cities_by_orders": reports.busiest_cities(t.customers, t.orders, t.items, 10),
        "late_delivery_rate_by_state": reports.late_rate_by_customer_state(t.orders, t.customers, 100),
        "top_products_per_category": reports.best_sellers_per_category(t.items, t.products, 3),
        "multi_seller_city_orders": reports.count_multi_city_orders(t.items, t.sellers),
        "order_count_reconciliation": reports.reconcile_order_counts(t.orders, t.items, t.payments),
        "city_volume_distribution": reports.city_volume_histogram(t.orders, t.customers),
    }


def run_report_suite(spark: SparkSession, snapshot: str, out: str, parallel_reports: int = 3) -> DataFrame:
    """Write each report over `snapshot` to `out/<report>`, replacing earlier results.

    The reports are independent, so a few run at once.
    """
    built = build_reports(MarketTables(spark, snapshot, validated=True))

    def write(name: str) -> tuple[str, int]:
        built[name].write.mode("overwrite").parquet(f"{out}/{name}")
        return name, spark.read.parquet(f"{out}/{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        counts = list(pool.map(write, REPORTS))
    return spark.createDataFrame(counts, "report_name string, row_count long")


def report_suite_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the six reports on the newest published snapshot of `root` (loading one if none)."""
    target = snapshot_location(spark, root)
    version = latest_version(spark, target)
    if version is None:
        load_snapshot(spark, root, target)
        version = latest_version(spark, target)
    return run_report_suite(spark, version, "/".join([work_root(spark), "orderlens", "reports", location_key(root)]))
