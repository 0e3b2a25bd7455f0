"""Access to the marketplace tables of one extract or snapshot folder.

A folder holds one Parquet file or directory per table, named after the
table (``shop_orders.parquet`` and so on).  Tables are read with their
declared schemas, never inferred, so a timestamp always arrives zoneless and
money always as ``decimal(10,2)`` whatever the session settings are.

``MarketTables`` hands out each table as a DataFrame and its validated form
(one row per valid key, see ``operators.validity``).  It memoises the
DataFrame objects, so a query that uses the valid orders twice builds one
plan node that Spark can reuse rather than two independent scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.operators.validity import key_not_null, valid_rows

# What the extract guarantees, so that reading a table costs no more than needed:
# these tables hold each key once,
UNIQUE_KEYS = {"shop_products", "shop_sellers", "shop_category_translation"}
# and in these, rows with the same key are copies of each other.
COPIES_ONLY = {"shop_customers", "shop_order_payments"}


def table_path(root: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table read from Parquet with its declared schema."""
    return spark.read.schema(schema.spec(name).struct).parquet(table_path(root, name))


class MarketTables:
    """Raw and validated tables of one folder; DataFrames are built lazily."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: dict[str, DataFrame] | None = None,
        validated: bool = False,
    ):
        """Tables under `root` (or the given `frames`).

        `validated` says the tables are already valid, as in a published
        snapshot, so the key validation step is skipped.
        """
        self.spark = spark
        self.root = root
        self.validated = validated
        self._raw: dict[str, DataFrame] = dict(frames or {})
        self._valid: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as given: repeats, null keys and conflicts included."""
        if name not in self._raw:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def valid(self, name: str) -> DataFrame:
        """The table with exact copies once and null or conflicting keys dropped.

        Keyless tables (reviews, geolocation) come back as given, and so do
        tables with unique keys: a join on them stays one that Spark can split
        when a seller or product is hot.  The loader checks every key itself.
        """
        if name not in self._valid:
            key = schema.spec(name).key
            df = self.raw(name)
            if not key or self.validated or name in UNIQUE_KEYS:
                self._valid[name] = df
            elif name in COPIES_ONLY:
                self._valid[name] = df.where(key_not_null(key)).dropDuplicates(list(key))
            else:
                self._valid[name] = valid_rows(df, key)
        return self._valid[name]

    # Short names for the validated tables most queries start from.
    @property
    def orders(self) -> DataFrame:
        return self.valid("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.valid("shop_customers")

    @property
    def items(self) -> DataFrame:
        return self.valid("shop_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.valid("shop_order_payments")

    @property
    def products(self) -> DataFrame:
        return self.valid("shop_products")

    @property
    def sellers(self) -> DataFrame:
        return self.valid("shop_sellers")

    @property
    def translation(self) -> DataFrame:
        return self.valid("shop_category_translation")

    @property
    def reviews(self) -> DataFrame:
        return self.raw("shop_order_reviews")

    @property
    def geolocation(self) -> DataFrame:
        return self.raw("shop_geolocation")
