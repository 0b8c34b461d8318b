"""Exact ratio and mean expressions.

KPIs are rounded half up to two decimals. Rounding a double that was
already divided can land on the wrong side of a half (1.005 is stored as
1.00499...), so these helpers round the exact fraction ``num / den`` of two
integer aggregates with integer arithmetic and only then convert to double.
Sums of integer columns are exact longs in Spark, so the result does not
depend on partitioning or on the order in which partial sums are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column | str, den: Column | str, scale: int = 1, digits: int = 2) -> Column:
    """``round(scale * num / den, digits)`` half away from zero, as a double.

    NULL when ``den`` is zero or NULL. ``num`` and ``den`` must be integral.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    factor = scale * (10**digits)
    magnitude = _floor_div(F.abs(n) * F.lit(2 * factor) + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**digits)))


def mean_of(col: Column | str) -> Column:
    """Unrounded mean of an integral column: exact sum over count, as double."""
    c = _col(col)
    cnt = F.count(c)
    return F.when(cnt > 0, F.sum(c).cast("double") / cnt.cast("double"))


def rounded_mean(col: Column | str, scale: int = 1, digits: int = 2) -> Column:
    """Mean of non-null integral values times ``scale``, rounded half up."""
    c = _col(col)
    return round_ratio(F.sum(c), F.count(c), scale=scale, digits=digits)
