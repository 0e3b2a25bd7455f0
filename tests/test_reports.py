"""The six core reports against their plain-SQL formulation and golden rows."""

import pytest

from orderlens.plans import checking_sql, reports
from tests.support import assert_same_rows, duck_rows

REPORTS = [
    "top_cities_by_orders",
    "late_delivery_rate_by_state",
    "top_products_per_category",
    "multi_seller_city_orders",
    "order_count_reconciliation",
    "city_volume_distribution",
]
ORDERED = {"top_cities_by_orders", "late_delivery_rate_by_state", "top_products_per_category", "city_volume_distribution"}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    cols, expected = duck_rows(sf001, checking_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
