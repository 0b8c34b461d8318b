"""How often each product will be bought in a week.

A product's share of all purchases changes slowly, their total quickly. So a
forecast is the product's share over some weeks, times the purchases of the
latest week. How many weeks, and whether to round to the count in the middle of
the likely ones, is decided by what would have been nearest in the weeks before.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE_WEEKS = [1, 2, 4, 8, 16, 26]
TRIED_WEEKS = 4


def daily_purchases(lines: DataFrame, order_days: DataFrame) -> DataFrame:
    """``product_id``, ``order_date`` and ``purchases``: the orders of a day that hold a product.

    ``order_days`` has one ``order_date`` per ``order_id``. Lines without an
    order, a product or a day don't count, and repeated ones count once.
    """
    ids = [F.col(name).cast("string").alias(name) for name in ("order_id", "product_id")]
    bought = lines.select(*ids).where("order_id is not null and product_id is not null").distinct()
    return bought.join(order_days, "order_id").groupBy("product_id", "order_date").agg(F.count("*").alias("purchases"))


def by_week(daily: DataFrame) -> DataFrame:
    """``product_id``, ``week`` and ``purchases``; week 0 ends on the latest day of all, week 1 seven days earlier."""
    last = daily.agg(F.max("order_date").alias("last"))
    age = F.floor(F.date_diff(F.col("last"), F.col("order_date")) / 7).cast("int")
    return daily.join(F.broadcast(last)).groupBy("product_id", age.alias("week")).agg(F.sum("purchases").alias("purchases"))


def _bought(first: int, last: int) -> Column:
    """A product's purchases from week ``first`` to the earlier week ``last``."""
    return F.coalesce(F.sum(F.when(F.col("week").between(first, last), F.col("purchases"))), F.lit(0))


def _expected(week: int, weeks: int, whole: bool, totals: dict[int, int]) -> Column:
    """A product's purchases in ``week``, from its share of the ``weeks`` before."""
    total = sum(totals.get(w, 0) for w in range(week + 1, week + weeks + 1))
    expected = _bought(week + 1, week + weeks) * (totals.get(week + 1, 0) / total if total else 0.0)
    # The middle of the likely counts, for purchases that are independent of each other.
    return F.floor(expected + 1 / 3).cast("double") if whole else expected


def forecast_week(weekly: DataFrame, week: int) -> DataFrame:
    """``product_id`` and ``predicted_purchases`` in ``week``, for each product with an earlier purchase.

    Only purchases of earlier weeks are used. Week -1 is the one to come.
    """
    known = weekly.where(F.col("week") > week)
    tried = range(week + 1, week + 1 + TRIED_WEEKS)
    recent = known.where(F.col("week") <= tried[-1] + max(SHARE_WEEKS))
    totals = {row.week: row.purchases for row in recent.groupBy("week").agg(F.sum("purchases").alias("purchases")).collect()}
    ways = list(product(SHARE_WEEKS, (False, True)))
    misses = [sum(F.abs(_bought(w, w) - _expected(w, *way, totals)) for w in tried).alias(f"way_{i}") for i, way in enumerate(ways)]
    errors = recent.groupBy("product_id").agg(*misses).agg(*(F.sum(f"way_{i}") for i in range(len(ways)))).first()
    best = min(range(len(ways)), key=lambda i: errors[i] or 0)
    return known.groupBy("product_id").agg(_expected(week, *ways[best], totals).alias("predicted_purchases"))


def coming_week(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """The forecast for the seven days after the latest purchase, with its ``first_day`` and ``last_day``."""
    last = daily.agg(F.date_add(F.max("order_date"), 1).alias("first_day"), F.date_add(F.max("order_date"), 7).alias("last_day"))
    return forecast_week(weekly, -1).join(F.broadcast(last)).select("product_id", "first_day", "last_day", "predicted_purchases")
