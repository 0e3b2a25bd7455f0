"""Every job that has a plain-SQL formulation returns exactly its rows."""

import pytest

from orderlens.plans import checked_jobs, checking_sql
from tests.support import assert_same_rows, duck_rows, find_job


@pytest.mark.parametrize("name", checked_jobs())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = find_job(name)(spark, root)
    cols, expected = duck_rows(root, checking_sql(name))
    assert df.columns == cols
    assert [f.dataType.simpleString() for f in df.schema.fields]
    assert_same_rows(df.collect(), expected)
