"""Data-quality checks over the raw extract.

Every check returns its findings as a DataFrame; nothing is collected to the
driver.  Checks that cover several tables build one small aggregate per
table and union them, so each table is scanned once per check.  Counts per
key first group on the whole row (copies combine map-side) and then on the
key, which keeps a hot key or a large group of copies from landing in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.sources.coercion import type_violations
from orderlens.sources.csv_dialect import read_csv_text
from orderlens.sources.tables import MarketTables

SINGLE_KEY_TABLES = ("shop_orders", "shop_customers", "shop_products", "shop_sellers", "shop_category_translation")
COMPOSITE_KEY_TABLES = ("shop_order_items", "shop_order_payments")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key value: row_count and distinct_rows (distinct whole rows)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*key).agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )


def single_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, and the null key if present."""
    g = key_groups(df, [key])
    return g.where((F.col("row_count") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or null values of the one-column keys of five tables."""
    t = MarketTables(spark, root)
    return union_all(
        [single_key_violations(t.raw(name), name, schema.spec(name).key[0]) for name in SINGLE_KEY_TABLES]
    )


def composite_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Two-column keys of items and payments that are partly null or shared by several rows."""
    t = MarketTables(spark, root)
    frames = []
    for name in COMPOSITE_KEY_TABLES:
        first, second = schema.spec(name).key
        g = key_groups(t.raw(name), [first, second])
        frames.append(
            g.where((F.col("row_count") > 1) | F.col(first).isNull() | F.col(second).isNull()).select(
                F.lit(name).alias("table_name"),
                F.col(first).alias("order_id"),
                F.col(second).cast("int").alias("seq"),
                "row_count",
                "distinct_rows",
            )
        )
    return union_all(frames)


def _unpivot(df: DataFrame, table: str, rows: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one wide row of per-column measures into one row per column."""
    entries = [F.struct(F.lit(col).alias("column_name"), *[v.alias(n) for v, n in zip(vals, names)]) for col, vals in rows]
    return df.select(F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table).alias("table_name"), "_e.column_name", *[f"_e.{n}" for n in names]
    )


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their column limit after trailing blanks are cut."""
    t = MarketTables(spark, root)
    frames = []
    for ts in schema.ALL_TABLES:
        limits = ts.limits
        if not limits:
            continue
        aggs, rows = [], []
        for i, (col, limit) in enumerate(limits.items()):
            n = F.char_length(F.rtrim(F.col(col)))
            bad = n > limit
            aggs += [F.count_if(bad).alias(f"v{i}"), F.max(F.when(bad, n)).alias(f"m{i}")]
            rows.append((col, [F.lit(limit), F.col(f"v{i}").cast("long"), F.col(f"m{i}").cast("int")]))
        wide = t.raw(ts.name).agg(*aggs)
        frames.append(_unpivot(wide, ts.name, rows, ["limit", "violating_rows", "max_length"]))
    return union_all(frames).where(F.col("violating_rows") > 0)


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls of every column of every table."""
    t = MarketTables(spark, root)
    frames = []
    for ts in schema.ALL_TABLES:
        cols = ts.column_names
        wide = t.raw(ts.name).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
        )
        rows = [(c, [F.col("_rows"), F.col(f"n{i}").cast("long")]) for i, c in enumerate(cols)]
        frames.append(_unpivot(wide, ts.name, rows, ["row_count", "null_count"]))
    return union_all(frames)


# Reference relations: name, referencing table and column, referenced table and column.
RELATIONS: tuple[tuple[str, str, str, str, str], ...] = (
    ("orders_customer", "shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("items_order", "shop_order_items", "order_id", "shop_orders", "order_id"),
    ("items_product", "shop_order_items", "product_id", "shop_products", "product_id"),
    ("items_seller", "shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("payments_order", "shop_order_payments", "order_id", "shop_orders", "order_id"),
    ("reviews_order", "shop_order_reviews", "order_id", "shop_orders", "order_id"),
)


def orphans(referencing: DataFrame, col: str, referenced: DataFrame, ref_col: str) -> DataFrame:
    """One row: orphan_rows and orphan_ids of a reference."""
    per_id = referencing.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    targets = referenced.select(F.col(ref_col).alias("_id")).distinct()
    missing = per_id.join(targets, "_id", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids")
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose order, customer, product or seller reference finds no row."""
    t = MarketTables(spark, root)
    return union_all(
        [
            orphans(t.raw(src), col, t.raw(dst), ref).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_ids")
            for name, src, col, dst, ref in RELATIONS
        ]
    )


# Lifecycle rules: name, the later timestamp and the one it must not precede.
SEQUENCE_RULES: tuple[tuple[str, str, str], ...] = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("estimate_before_purchase", "order_estimated_delivery_date", "order_purchase_timestamp"),
)


def timestamp_sequence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders whose lifecycle timestamps run backwards, per rule."""
    orders = MarketTables(spark, root).orders
    wide = orders.agg(*[F.count_if(F.col(a) < F.col(b)).alias(name) for name, a, b in SEQUENCE_RULES])
    entries = [F.struct(F.lit(name).alias("rule_name"), F.col(name).alias("violating_orders")) for name, _, _ in SEQUENCE_RULES]
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.rule_name", "_e.violating_orders")


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct rows and rows that repeat an earlier one."""
    t = MarketTables(spark, root)
    frames = []
    for ts in schema.ALL_TABLES:
        per_row = t.raw(ts.name).groupBy(*ts.column_names).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_row.agg(
                F.lit(ts.name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    return union_all(frames)


def review_id_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    reviews = MarketTables(spark, root).reviews
    per_pair = reviews.groupBy("review_id", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.groupBy("review_id")
        .agg(F.count("order_id").alias("order_count"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("order_count") >= 2)
    )


def category_translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Categories without an English label, and labels no product uses."""
    t = MarketTables(spark, root)
    used = (
        t.raw("shop_products")
        .where(F.col("product_category_name").isNotNull())
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.count(F.lit(1)).alias("products"))
    )
    labelled = t.raw("shop_category_translation").select(F.col("product_category_name").alias("category"))
    untranslated = used.join(labelled.distinct(), "category", "left_anti").select(
        "category", F.lit("untranslated").alias("kind"), "products"
    )
    unused = labelled.where(F.col("category").isNotNull()).join(used, "category", "left_anti").select(
        "category", F.lit("unused").alias("kind"), F.lit(0).cast("long").alias("products")
    )
    return untranslated.unionByName(unused)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the nine tables as delivered."""
    t = MarketTables(spark, root)
    return union_all(
        [t.raw(ts.name).agg(F.lit(ts.name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for ts in schema.ALL_TABLES]
    )


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Per status: valid orders, and those with no valid item row."""
    t = MarketTables(spark, root)
    with_items = t.items.select("order_id").distinct().withColumn("_has", F.lit(True))
    return (
        t.orders.join(with_items, "order_id", "left")
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_has").isNull()).alias("orders_without_items"))
        .where(F.col("orders_without_items") > 0)
    )


def product_catalog_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per category: products lacking descriptive fields, dimensions or weight."""
    products = MarketTables(spark, root).raw("shop_products")

    def any_null(cols: Sequence[str]) -> Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])

    return products.groupBy(F.col("product_category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(any_null(["product_name_lenght", "product_description_lenght", "product_photos_qty"])).alias("missing_info"),
        F.count_if(
            any_null(["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"])
        ).alias("missing_dimensions"),
        F.count_if(F.col("product_weight_g") == 0).alias("zero_weight"),
    )


def extract_type_violations(spark: SparkSession, extract: str, csv_pattern: str = "{stem}.csv") -> DataFrame:
    """Values of a CSV extract that do not fit their column's declared type, before it is loaded."""
    read = lambda ts: read_csv_text(spark, f"{extract.rstrip('/')}/{schema.csv_file_name(ts, csv_pattern)}", ts)
    return union_all([type_violations(read(ts), ts) for ts in schema.ALL_TABLES])
