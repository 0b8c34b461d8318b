"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from basketflow.sources.locations import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    This cuts the lineage, survives the loss of executors, and gives Spark the
    true size of the data, so that it broadcasts a side of a join only when
    that side is under the session's broadcast threshold.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
