"""Hand-worked cases: long sums, missing months, negative values, hot keys and resumed streams."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from orderlens.functions.time import exact_sum, month_text
from orderlens.operators.rates import with_shares
from orderlens.plans import sales
from orderlens.sources.tables import MarketTables
from orderlens.streaming import jobs


def test_duration_sums_exceed_64_bits(spark):
    most = 2**63 - 1
    row = spark.range(4).select(exact_sum(F.lit(most)).alias("total")).first()
    assert int(row.total) == 4 * most


def test_month_of_missing_time_is_null(spark):
    rows = spark.createDataFrame([(datetime(2018, 3, 1),), (None,)], "ts timestamp_ntz").select(month_text(F.col("ts")).alias("m"))
    assert {r.m for r in rows.collect()} == {"2018-03", None}


def test_value_bands_cover_every_value(spark):
    values = spark.createDataFrame([(-5,), (0,), (49,), (50,), (500,), (None,)], "v int")
    found = [r[0] for r in values.select(sales.value_band(F.col("v"))).collect()]
    assert found == ["<50", "<50", "<50", "50-100", "500+", None]


def test_shares_aggregate_their_input_once(spark, sf001):
    groups = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    rows = with_shares(groups, {"n": "pct"}, 1, 4).collect()
    assert {(r.k, float(r.pct)) for r in rows} == {("a", 25.0), ("b", 75.0)}
    plan = sales.revenue_by_category(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("shop_order_items") <= 1 and plan.count("Join") <= 2


def test_hot_seller_can_be_split(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = MarketTables(spark, sf001)
        joined = t.raw("shop_order_items").repartition(8).join(t.sellers, "seller_id")  # split between map outputs
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_registered_stream_takes_up_only_new_files(spark, tmp_path):
    old, new = tmp_path / "old", tmp_path / "new"
    source = tmp_path / "tables" / "shop_orders.parquet"
    from orderlens import schema

    spec = schema.ORDERS

    def orders(path, rows):
        frame = spark.createDataFrame(rows, "order_id string, order_status string")
        columns = [F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.struct.fields]
        frame.select(columns).coalesce(1).write.parquet(str(path))
        os.makedirs(source, exist_ok=True)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copy(path / name, source / name)

    folder = str(tmp_path / "state")
    counts = lambda: {r[0]: r[1] for r in jobs.streaming_status_counts(spark, str(tmp_path / "tables"), folder).select("order_status", "orders").collect()}
    orders(old, [("o1", "shipped"), ("o2", "delivered")])
    assert counts() == {"shipped": 1, "delivered": 1}
    assert counts() == {"shipped": 1, "delivered": 1}
    orders(new, [("o3", "shipped"), ("o1", "shipped")])
    assert counts() == {"shipped": 2, "delivered": 1}
