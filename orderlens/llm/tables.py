"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderlens.session import work_root


def staged(df: DataFrame) -> DataFrame:
    """Write the rows to shared storage once and read them back.

    This cuts the lineage, survives lost executors, and lets later joins on the
    table be split when a key is hot.  Each call has its own folder.
    """
    path = f"{work_root(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
