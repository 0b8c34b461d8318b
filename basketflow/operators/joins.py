"""Joins to lookup tables.

The lookup sides are plain joins: Spark broadcasts a side when its size
statistics are under the session's threshold, and adaptive query execution can
still change the strategy or split skewed partitions at run time. Building a
query starts no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_joins(left: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Join ``left`` to several (lookup, key, how) sides in turn."""
    for lookup, key, how in lookups:
        left = left.join(lookup, on=key, how=how)
    return left


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``left`` to the lookup ``right``."""
    return left.join(right, on=on, how=how)
