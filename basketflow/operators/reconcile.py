"""Reconciliation of computed KPIs with an independently kept summary.

The expected summary is typed by hand, so it may repeat rows, miss metrics,
carry unknown ones or spell a name in another case. Names are matched
exactly; a metric found on only one side, or NULL on either side, is
reported as not ok rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 0.01


def reconcile_kpis(actual: DataFrame, expected: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows (metric, actual, expected, diff, ok) over a full outer join on metric."""
    a = actual.select("metric", F.col("value").cast("double").alias("actual"))
    e = expected.select("metric", F.col("value").cast("double").alias("expected")).distinct()
    joined = a.join(e, on="metric", how="full")
    diff = F.abs(F.col("actual") - F.col("expected"))
    return joined.select(
        "metric",
        "actual",
        "expected",
        diff.alias("diff"),
        F.coalesce(diff <= F.lit(tolerance), F.lit(False)).alias("ok"),
    )
