"""Loading from CSV text: strict conversion, quarantine of bad values, parity with Parquet."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens import schema
from orderlens.plans.snapshot import QUARANTINE, latest_version, load_snapshot
from orderlens.sources.coercion import type_violations
from orderlens.sources.csv_dialect import read_csv_text, write_csv
from orderlens.sources.tables import read_table
from tests.support import assert_same_rows


def test_csv_load_equals_parquet_load(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    csv_dir = tempfile.mkdtemp(prefix="csv-extract-")
    for ts in schema.ALL_TABLES:
        write_csv(read_table(spark, source, ts.name).repartition(3), f"{csv_dir}/{schema.csv_file_name(ts)}")
    from_parquet = tempfile.mkdtemp(prefix="snap-parquet-")
    from_csv = tempfile.mkdtemp(prefix="snap-csv-")
    a = load_snapshot(spark, source, from_parquet).collect()
    b = load_snapshot(spark, csv_dir, from_csv, source_format="csv").collect()
    assert_same_rows(a, b)
    va, vb = latest_version(spark, from_parquet), latest_version(spark, from_csv)
    for ts in schema.ALL_TABLES:
        assert_same_rows(read_table(spark, vb, ts.name).collect(), read_table(spark, va, ts.name).collect())


def test_bad_values_are_quarantined_not_nulled(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    items = (
        # Made-up rows: a comma decimal, an overflowing price, a non-integer item
        # number, an impossible date, a padded integer and a rounding case.
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        'a,1,p,s,2018-01-01 10:00:00,"1,50",1.00\n'
        "b,1,p,s,2018-01-01 10:00:00,100000000.00,1.00\n"
        "c,1.0,p,s,2018-01-01 10:00:00,1.00,1.00\n"
        "d,1,p,s,2018-02-30 10:00:00,1.00,1.00\n"
        "e, 7 ,p,s,2017-10-15 00:30:00,1.005,0.00\n"
        'f,2,p,s,,"",1.00\n'
        "g,1,p,s,2018-01-01 10:00:00,1.00,1.00\n"
        "g,1,q,s,2018-01-01 10:00:00,x,1.00\n"
    )
    os.makedirs(f"{folder}/order_items.csv")
    with open(f"{folder}/order_items.csv/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(items)
    text = read_csv_text(spark, f"{folder}/order_items.csv", schema.ORDER_ITEMS)
    bad = {r.column_name: r.violations for r in type_violations(text, schema.ORDER_ITEMS).collect()}
    assert bad["price"] == 4 and bad["order_item_id"] == 1 and bad["shipping_limit_date"] == 1
    for ts in schema.ALL_TABLES:
        if ts.name != "shop_order_items":
            os.makedirs(f"{folder}/{schema.csv_file_name(ts)}")
            header = ",".join(ts.column_names) + "\n"
            with open(f"{folder}/{schema.csv_file_name(ts)}/part-0.csv", "w", encoding="utf-8") as fh:
                fh.write(header)
    target = tempfile.mkdtemp(prefix="snap-bad-")
    zone = spark.conf.get("spark.sql.session.timeZone")
    # 00:30 on 2017-10-15 does not exist in this zone (clocks jumped); a zoneless load keeps it.
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        counts = {r.table_name: r for r in load_snapshot(spark, folder, target, source_format="csv").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(counts["shop_order_items"])[1:] == (8, 1, 7)
    version = latest_version(spark, target)
    loaded = read_table(spark, version, "shop_order_items").collect()
    assert [(r.order_id, r.order_item_id, r.price, r.shipping_limit_date) for r in loaded] == [
        ("e", 7, Decimal("1.01"), datetime(2017, 10, 15, 0, 30))
    ]
    reasons = {
        r.order_id + r.product_id: r.reason for r in spark.read.parquet(f"{version}/{QUARANTINE}/shop_order_items").collect()
    }
    assert reasons == {
        "gp": "key_conflict",
        "gq": "bad_value:price",
        "ap": "bad_value:price",
        "bp": "bad_value:price",
        "cp": "bad_value:order_item_id",
        "dp": "bad_value:shipping_limit_date",
        "fp": "bad_value:price",
    }
    quarantined_text = spark.read.parquet(f"{version}/{QUARANTINE}/shop_order_items").where(F.col("order_id") == "a")
    assert quarantined_text.collect()[0].price == "1,50"
