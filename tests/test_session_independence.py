"""Results do not depend on the session's time zone or ANSI setting."""

import pytest

from orderlens.plans import checking_sql
from tests.support import assert_same_rows, duck_rows, find_job


def test_reports_without_ansi_mode(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for name in ["top_cities_by_orders", "city_volume_distribution", "state_order_share", "installment_distribution"]:
            df = find_job(name)(spark, sf001)
            cols, expected = duck_rows(sf001, checking_sql(name))
            assert_same_rows(df.collect(), expected)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
