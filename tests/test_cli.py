"""The command line lists and runs jobs."""

import os
import tempfile

from orderlens.__main__ import jobs, main


def test_lists_every_job():
    names = set(jobs())
    assert {"top_cities_by_orders", "load_marketplace_snapshot", "incremental_order_ingest"} <= names


def test_runs_a_job_to_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["run", "order_count_reconciliation", "--root", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 1
