"""Command line: load snapshots and run jobs.

    python -m orderlens list
    python -m orderlens load --source DIR --target DIR [--format csv --csv-pattern '{stem}.csv']
    python -m orderlens run JOB --root DIR [--out DIR] [--state DIR] [--show N]

Under ``spark-submit`` the cluster's session and settings are used; run
directly, a local session is started.  ``run`` writes the job's result as
Parquet to ``--out`` (replacing an earlier result) or shows its first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark import SparkConf
from pyspark.sql import SparkSession

import orderlens.plans
import orderlens.streaming
from orderlens.session import local_session


def jobs() -> dict[str, object]:
    """Every job of the package: public functions taking (spark, root)."""
    found = {}
    for package in (orderlens.plans, orderlens.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ == module.__name__ and not name.startswith("_"):
                    if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                        found[name] = fn
    return found


def session() -> SparkSession:
    """The session spark-submit configured, or a local one when run directly."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("orderlens").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description="Marketplace order analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    load = sub.add_parser("load", help="load a validated snapshot and publish it")
    load.add_argument("--source", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load.add_argument("--csv-pattern", default="{stem}.csv")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True)
    run.add_argument("--out")
    run.add_argument("--state", help="folder in which a streaming job keeps its table and progress between runs")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = session()
    if args.command == "load":
        from orderlens.plans.snapshot import load_snapshot

        load_snapshot(spark, args.source, args.target, source_format=args.format, csv_pattern=args.csv_pattern).show(
            truncate=False
        )
        return
    job = jobs()[args.job]
    result = job(spark, args.root, folder=args.state) if args.state else job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
