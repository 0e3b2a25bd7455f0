"""Declared schemas of the nine marketplace tables.

Every table is described once here: its column names in file order, their
Spark types, the length limit of each text column and the table's key.
Readers, validators, the snapshot loader, the CSV dialect and the database
sink all work from these specs, so a type or limit is never restated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = 50          # every id column
ZIP = 10         # zip code prefixes
CITY = 100       # cities and category names
CODE = 20        # order_status and payment_type
STATE = 2        # two-letter state codes

TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 6)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    limit: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """One table: name, columns in file order, key (empty when keyless)."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)
    csv_stem: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.limit is not None}

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, T.StringType)]


def _s(name: str, limit: int | None = None) -> Column:
    return Column(name, T.StringType(), limit)


CUSTOMERS = TableSpec(
    "shop_customers",
    (
        _s("customer_id", ID),
        _s("customer_unique_id", ID),
        _s("customer_zip_code_prefix", ZIP),
        _s("customer_city", CITY),
        _s("customer_state", STATE),
    ),
    ("customer_id",),
    "customers",
)

GEOLOCATION = TableSpec(
    "shop_geolocation",
    (
        _s("geolocation_zip_code_prefix", ZIP),
        Column("geolocation_lat", COORD),
        Column("geolocation_lng", COORD),
        _s("geolocation_city", CITY),
        _s("geolocation_state", STATE),
    ),
    (),
    "geolocation",
)

PRODUCTS = TableSpec(
    "shop_products",
    (
        _s("product_id", ID),
        _s("product_category_name", CITY),
        Column("product_name_lenght", T.IntegerType()),
        Column("product_description_lenght", T.IntegerType()),
        Column("product_photos_qty", T.IntegerType()),
        Column("product_weight_g", T.IntegerType()),
        Column("product_length_cm", T.IntegerType()),
        Column("product_height_cm", T.IntegerType()),
        Column("product_width_cm", T.IntegerType()),
    ),
    ("product_id",),
    "products",
)

SELLERS = TableSpec(
    "shop_sellers",
    (
        _s("seller_id", ID),
        _s("seller_zip_code_prefix", ZIP),
        _s("seller_city", CITY),
        _s("seller_state", STATE),
    ),
    ("seller_id",),
    "sellers",
)

CATEGORY_TRANSLATION = TableSpec(
    "shop_category_translation",
    (
        _s("product_category_name", CITY),
        _s("product_category_name_english", CITY),
    ),
    ("product_category_name",),
    "product_category_name_translation",
)

ORDERS = TableSpec(
    "shop_orders",
    (
        _s("order_id", ID),
        _s("customer_id", ID),
        _s("order_status", CODE),
        Column("order_purchase_timestamp", TS),
        Column("order_approved_at", TS),
        Column("order_delivered_carrier_date", TS),
        Column("order_delivered_customer_date", TS),
        Column("order_estimated_delivery_date", TS),
    ),
    ("order_id",),
    "orders",
)

ORDER_ITEMS = TableSpec(
    "shop_order_items",
    (
        _s("order_id", ID),
        Column("order_item_id", T.IntegerType()),
        _s("product_id", ID),
        _s("seller_id", ID),
        Column("shipping_limit_date", TS),
        Column("price", MONEY),
        Column("freight_value", MONEY),
    ),
    ("order_id", "order_item_id"),
    "order_items",
)

ORDER_PAYMENTS = TableSpec(
    "shop_order_payments",
    (
        _s("order_id", ID),
        Column("payment_sequential", T.IntegerType()),
        _s("payment_type", CODE),
        Column("payment_installments", T.IntegerType()),
        Column("payment_value", MONEY),
    ),
    ("order_id", "payment_sequential"),
    "order_payments",
)

ORDER_REVIEWS = TableSpec(
    "shop_order_reviews",
    (
        _s("review_id", ID),
        _s("order_id", ID),
        Column("review_score", T.ShortType()),
        _s("review_comment_title"),
        _s("review_comment_message"),
        Column("review_creation_date", TS),
        Column("review_answer_timestamp", TS),
    ),
    (),
    "order_reviews",
)

# All nine tables, in the order the extract lists them.
ALL_TABLES: tuple[TableSpec, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)

BY_NAME: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}

# Statuses of an order that went through: the order was not canceled, left
# unavailable or merely created.
EFFECTIVE_STATUSES: tuple[str, ...] = ("approved", "invoiced", "processing", "shipped", "delivered")


def spec(name: str) -> TableSpec:
    """Look a table spec up by table name."""
    return BY_NAME[name]


# The translation table's CSV file carries no prefix or suffix in extracts.
UNPATTERNED_STEMS = ("product_category_name_translation",)


def csv_file_name(ts: TableSpec, pattern: str = "{stem}.csv") -> str:
    """File name of a table in a CSV extract; `pattern` holds `{stem}`."""
    if ts.csv_stem in UNPATTERNED_STEMS:
        return f"{ts.csv_stem}.csv"
    return pattern.format(stem=ts.csv_stem)
