"""What a reload changed: two published snapshots compared table by table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.operators.changes import ADDED, CHANGED, REMOVED, changed_rows
from orderlens.sources.tables import read_table, table_path


def compare_snapshots(spark: SparkSession, earlier: str, later: str, out: str) -> DataFrame:
    """Write the added, removed and changed rows of each table under `out`, and count them.

    Both snapshots are folders of valid tables.  Rows of keyed tables are matched by their key;
    in tables without one, equal rows are matched one to one.
    """

    def compare(ts: schema.TableSpec) -> tuple[str, int, int, int, int]:
        before, after = read_table(spark, earlier, ts.name), read_table(spark, later, ts.name)
        path = table_path(out, ts.name)
        changed_rows(before, after, ts.key).write.mode("errorifexists").parquet(path)
        kinds = {r.change: r.n for r in spark.read.parquet(path).groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
        added, removed, changed = (kinds.get(kind, 0) for kind in (ADDED, REMOVED, CHANGED))
        return ts.name, added, removed, changed, after.count() - added - changed

    with ThreadPoolExecutor(max_workers=3) as pool:  # small tables do not leave the cluster idle
        counts = list(pool.map(compare, schema.ALL_TABLES))
    return spark.createDataFrame(counts, "table_name string, added long, removed long, changed long, unchanged long")
