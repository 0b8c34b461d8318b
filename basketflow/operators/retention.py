"""Whether new customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(order_days: DataFrame) -> DataFrame:
    """Share of each month's new customers who order in each later month.

    ``order_days`` has ``user_id`` and ``order_date`` of each order. Customers
    are reduced to their months first, so neither repeated orders nor a very
    busy customer reach the counts.
    """
    months = order_days.select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = months.join(cohorts, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("size"))
    shares = counts.join(sizes, "cohort_month")
    return shares.select("cohort_month", "months_since", "customers", (F.col("customers") / F.col("size")).alias("retention"))
