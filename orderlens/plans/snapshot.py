"""Validated, versioned snapshots of the nine tables, published as one unit.

A load reads every table with its declared schema and sorts each input row
into loaded or rejected:

* keyed tables reject rows whose key is null, whose key is held by more than
  one distinct row, or that carry a text value longer than its column limit
  after trailing blanks are cut; of the accepted rows, exact copies load once;
* reviews and geolocation have no key; only the length rule applies and
  repeats are kept.

Rejected rows go, every copy, with their reason to a quarantine folder.

Publishing: each run writes into a new version folder ``v-<utc time>-<id>``
under the snapshot location and, only after all nine tables and the
quarantine are written, adds a one-row ``_published`` marker.  Readers take
the newest version that has a marker.  A run that stops half-way leaves an
unmarked folder that no reader ever looks at, so the previous snapshot keeps
being served and a rerun simply publishes a fresh, complete version.

``SnapshotStore`` remembers the versions that it wrote and removes those that a
newer one has replaced, and what its stopped loads left behind.  Versions of other
programs stay: an unmarked one may be a load that is still running.

Few keys occur more than once.  They are found by counting key hashes.  Their rows,
and those with a null key or a value that is too long, are set aside once; they are
grouped, compared and rejected from there.  All other rows are written as they are
read, without a shuffle.  Keys that merely share a hash are told apart by the grouping.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens import schema
from orderlens.operators.validity import key_not_null
from orderlens.session import work_root
from orderlens.sources.coercion import first_invalid, typed_columns
from orderlens.sources.csv_dialect import read_csv_text
from orderlens.sources.storage import location_key, matching, remove_tree
from orderlens.sources.tables import MarketTables, read_table, table_path

MARKER = "_published"
QUARANTINE = "_quarantine"
REPORT_COLUMNS = ["table_name", "rows_read", "rows_loaded", "rows_rejected"]


def too_long(ts: schema.TableSpec) -> Column | None:
    """Name of the first text column over its limit, or null."""
    expr = None
    for col, limit in ts.limits.items():
        cond = F.char_length(F.rtrim(F.col(col))) > limit
        expr = F.when(cond, F.lit(f"too_long:{col}")) if expr is None else expr.when(cond, F.lit(f"too_long:{col}"))
    return expr


def judge_keys(raw: DataFrame, ts: schema.TableSpec) -> DataFrame:
    """One row per non-null key: the key's row (if unique), how often it occurs and the reason it is rejected, if any."""
    key = list(ts.key)
    cols = ts.column_names
    rest = [c for c in cols if c not in key]
    whole = F.struct(*[F.col(c) for c in rest])
    per_key = (
        raw.where(key_not_null(key))
        .groupBy(*key)
        .agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"), F.count(F.lit(1)).alias("_copies"))
        .select(*key, F.col("_lo").eqNullSafe(F.col("_hi")).alias("_unique"), "_copies", *[F.col("_lo")[c].alias(c) for c in rest])
    )
    length = too_long(ts)
    reason = F.when(~F.col("_unique"), F.lit("key_conflict"))
    if length is not None:
        reason = reason.otherwise(length)
    return per_key.withColumn("_reason", reason).drop("_unique")


def split_keyed(raw: DataFrame, ts: schema.TableSpec, staging: str) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct rows, rejected input rows with a reason) of a keyed table."""
    key, cols = list(ts.key), ts.column_names
    length = too_long(ts)
    if length is None:
        length = F.lit(None).cast("string")
    hashed = raw.withColumn("_hash", F.when(key_not_null(key), F.xxhash64(*key)))
    repeated = hashed.where("_hash is not null").groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = _stored(repeated.select("_hash", F.lit(True).alias("_repeated")), _join(staging, "repeated"))
    marked = hashed.join(repeated, "_hash", "left")
    in_doubt = F.col("_hash").isNull() | F.col("_repeated").isNotNull() | length.isNotNull()
    doubtful = _stored(marked.where(in_doubt).select(*cols, "_repeated"), _join(staging, "doubtful"))
    judged = _stored(judge_keys(doubtful.where("_repeated").select(*cols), ts), _join(staging, "judged"))
    accepted = marked.where(~in_doubt).select(*cols).unionByName(judged.where(F.col("_reason").isNull()).select(*cols))
    bad_keys = judged.where(F.col("_reason").isNotNull()).select(*key, "_reason")
    # A key that occurs once can only break the length rule.
    reason = F.when(~key_not_null(key), F.lit("null_key")).otherwise(F.coalesce(F.col("_reason"), length))
    rejected = doubtful.join(bad_keys, key, "left").select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
    return accepted, rejected


def split_keyless(raw: DataFrame, ts: schema.TableSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a reason) of a table without a key."""
    length = too_long(ts)
    if length is None:
        return raw, raw.where(F.lit(False)).withColumn("reason", F.lit(None).cast("string"))
    judged = raw.withColumn("reason", length)
    return judged.where(F.col("reason").isNull()).drop("reason"), judged.where(F.col("reason").isNotNull())


def split_table(raw: DataFrame, ts: schema.TableSpec, staging: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a reason).

    For a keyed table the rows in doubt and the verdicts on repeated keys are written
    once to `staging`; what is rejected is read from there alone.
    """
    return split_keyed(raw, ts, staging) if ts.key else split_keyless(raw, ts)


def repeats_left_out(spark: SparkSession, ts: schema.TableSpec, staging: str) -> int:
    """How many copies of accepted rows ``split_table`` left out of a table; without a key, none."""
    if not ts.key:
        return 0
    accepted = spark.read.parquet(_join(staging, "judged")).where("_reason is null")
    return accepted.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).collect()[0][0]


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v-{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back; Spark then knows how many there are, and sends few to where they are joined."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_source(
    spark: SparkSession, source: str | MarketTables, ts: schema.TableSpec, source_format: str, csv_pattern: str, staging: str
) -> tuple[DataFrame, DataFrame | None]:
    """(typed rows, rows whose text failed to convert with a reason) of one source table.

    A CSV file is parsed once, into `staging`.
    """
    if isinstance(source, MarketTables):
        return source.raw(ts.name), None
    if source_format == "parquet":
        return read_table(spark, source, ts.name), None
    if source_format != "csv":
        raise ValueError(f"unknown source format {source_format}")
    text = read_csv_text(spark, _join(source, schema.csv_file_name(ts, csv_pattern)), ts)
    text.withColumn("_bad_value", first_invalid(ts)).write.mode("errorifexists").parquet(staging)
    judged = spark.read.parquet(staging)
    good = judged.where(F.col("_bad_value").isNull()).select(*typed_columns(ts))
    # Rows with an unconvertible value are quarantined as the text they came as.
    rejected = judged.where(F.col("_bad_value").isNotNull()).select(
        *ts.column_names, F.concat(F.lit("bad_value:"), F.col("_bad_value")).alias("reason")
    )
    if ts.key:
        # A good row conflicts with a bad one of the same key, so neither is loaded.
        bad_keys = _stored(judged.where(F.col("_bad_value").isNotNull()).select(*typed_columns(ts)).select(*ts.key).distinct(), f"{staging}-bad-keys")
        conflicting = good.join(bad_keys, list(ts.key), "left_semi")
        good = good.join(bad_keys, list(ts.key), "left_anti").select(*ts.column_names)
        rejected = rejected.unionByName(
            conflicting.select(*[F.col(c).cast("string").alias(c) for c in ts.column_names], F.lit("key_conflict").alias("reason"))
        )
    return good, rejected


def load_snapshot(
    spark: SparkSession,
    source: str | MarketTables,
    target: str,
    on_step: Callable[[str], None] | None = None,
    source_format: str = "parquet",
    csv_pattern: str = "{stem}.csv",
    parallel_tables: int = 3,
    version_name: str | None = None,
) -> DataFrame:
    """Load the tables under `source` into a new published version under `target`.

    `source_format` is ``parquet`` (one ``<table>.parquet`` per table) or
    ``csv`` (one file per table named by `csv_pattern`, read as text and
    converted strictly; rows with unconvertible values are quarantined).
    Tables that are DataFrames already are given as ``MarketTables``.
    Returns one row per table: rows_read, rows_loaded, rows_rejected.
    `on_step` is called with the name of each step before it runs (for
    progress reporting; up to `parallel_tables` tables load at once, so it may
    be called from several threads); an exception raised there stops the
    load, as any failure would, and leaves the published snapshot unchanged.
    `version_name`, from ``new_version_name``, names the new version's folder.
    """
    step = on_step or (lambda _name: None)
    version = _join(target, version_name or new_version_name())

    def load_table(ts: schema.TableSpec) -> tuple[str, int, int, int]:
        step(f"read:{ts.name}")
        parsed = _join(version, "_staging", "parsed", ts.name)
        raw, unconvertible = read_source(spark, source, ts, source_format, csv_pattern, parsed)
        staging = _join(version, "_staging", ts.name)
        accepted, rejected = split_table(raw, ts, staging)
        if unconvertible is not None:
            rejected = rejected.select(*[F.col(c).cast("string").alias(c) for c in ts.column_names], "reason").unionByName(
                unconvertible
            )
        step(f"write:{ts.name}")
        accepted.write.mode("errorifexists").parquet(table_path(version, ts.name))
        rejected.write.mode("errorifexists").parquet(_join(version, QUARANTINE, ts.name))
        left_out = repeats_left_out(spark, ts, staging)
        if ts.key:
            # The per-key verdicts were made by this run; the table and quarantine now hold them.
            remove_tree(spark, staging)
        # Counts of written Parquet come from file footers, without rereading rows.
        loaded = spark.read.parquet(table_path(version, ts.name)).count()
        quarantined = spark.read.parquet(_join(version, QUARANTINE, ts.name)).count()
        # Every row read was loaded, quarantined or left out as a copy, so the source is not read again to count it.
        return ts.name, loaded + quarantined + left_out, loaded, quarantined

    # The tables are independent; a few load at once so that small tables do
    # not leave the cluster idle.  Any failure surfaces here, before publishing.
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        counts = list(pool.map(load_table, schema.ALL_TABLES))
    remove_tree(spark, _join(version, "_staging"))
    step("publish")
    report = spark.createDataFrame(counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long")
    report.coalesce(1).write.mode("errorifexists").parquet(_join(version, "_load_report"))
    _mark_published(spark, version)
    step("done")
    return spark.read.parquet(_join(version, "_load_report"))


def _mark_published(spark: SparkSession, version: str) -> None:
    """Show a complete version to readers."""
    spark.createDataFrame(
        [(version.rsplit("/", 1)[1], datetime.now(timezone.utc).replace(tzinfo=None))],
        "version string, published_at timestamp_ntz",
    ).coalesce(1).write.mode("errorifexists").json(_join(version, MARKER))


class SnapshotStore:
    """Writes snapshots under one folder, and clears away those of its own that nobody needs."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark, self.target = spark, target
        self._written: list[str] = []

    def _new_version(self) -> str:
        self._written.append(new_version_name())
        return self._written[-1]

    def load(self, source: str | MarketTables, **options) -> DataFrame:
        """``load_snapshot`` into this store."""
        return load_snapshot(self.spark, source, self.target, version_name=self._new_version(), **options)

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Publish tables that are valid already as a new version, and return its folder."""
        version = _join(self.target, self._new_version())
        with ThreadPoolExecutor(max_workers=3) as pool:
            list(pool.map(lambda name: tables[name].write.mode("errorifexists").parquet(table_path(version, name)), tables))
        _mark_published(self.spark, version)
        return version

    def remove_superseded(self) -> None:
        """Remove every version that this store wrote, quarantined rows included, but for the newest published one.

        If nothing was published, only unfinished versions go.  A clean-up that was stopped can be run again.
        """
        newest = latest_version(self.spark, self.target)
        for name in list(self._written):
            version = _join(self.target, name)
            if version != newest:
                # Without its marker, a half-removed version is one that no reader looks at.
                remove_tree(self.spark, _join(version, MARKER))
                remove_tree(self.spark, version)
                self._written.remove(name)


def stored_versions(spark: SparkSession, target: str) -> DataFrame:
    """Per table: how many versions still hold files of it, and the rows of the newest published one."""
    newest = published_tables(spark, target)
    counts = [
        (ts.name, len(matching(spark, table_path(_join(target, "v-*"), ts.name))), read_table(spark, newest, ts.name).count())
        for ts in schema.ALL_TABLES
    ]
    return spark.createDataFrame(counts, "table_name string, versions_left long, rows_kept long")


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest published version under `target`, or None."""
    try:
        markers = spark.read.schema("version string, published_at timestamp_ntz").json(_join(target, "v-*", MARKER))
        row = markers.agg(F.max("version").alias("v")).collect()[0]
    except AnalysisException:
        return None
    return None if row.v is None else _join(target, row.v)


def snapshot_location(spark: SparkSession, source: str) -> str:
    """Default snapshot location for a source folder, in the shared work folder."""
    return _join(work_root(spark), "orderlens", "snapshots", location_key(source))


def load_marketplace_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine raw tables into a typed, validated snapshot published as one unit."""
    return load_snapshot(spark, root, snapshot_location(spark, root)).select(*REPORT_COLUMNS)


def published_tables(spark: SparkSession, target: str) -> str:
    """Folder of the newest published snapshot; raises when there is none."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published snapshot under {target}")
    return version


def union_rejections(spark: SparkSession, version: str) -> DataFrame:
    """All quarantined rows of a version as (table_name, reason) counts."""
    frames = [
        spark.read.parquet(_join(version, QUARANTINE, ts.name)).groupBy("reason").count().withColumn("table_name", F.lit(ts.name))
        for ts in schema.ALL_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def snapshot_tables(spark: SparkSession, target: str) -> MarketTables:
    """The newest published snapshot under `target` as already-validated tables.

    Reports built on these skip key validation: the loader has done it once
    for every reader of the snapshot.
    """
    return MarketTables(spark, published_tables(spark, target), validated=True)
