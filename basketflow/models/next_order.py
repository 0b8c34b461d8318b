"""After how many days a customer orders next.

A customer's usual gap is the mean of the gaps so far, with the mean of all
customers counted as one more gap, so that a short history isn't taken at its
word. Customers whose next order is known then tell how far off the usual gap
is: they are split into groups of similar usual gaps, and each group's median
error corrects the prediction, since the median has the smallest absolute error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.silver import clean_orders
from basketflow.sources.locations import checkpointed

LONGEST = 30
GROUPS = 30
MIN_CUSTOMERS = 50


def _with_gap(orders: DataFrame) -> DataFrame:
    """``user_id`` and ``gap`` of the orders with a believable gap."""
    return orders.select("user_id", F.col("days_since_prior_order").alias("gap")).where(F.col("gap").between(0, LONGEST))


def _group(edges: list[float]) -> Column:
    """How many edges the usual gap has reached."""
    return sum((F.when(F.col("usual") >= edge, 1).otherwise(0) for edge in edges), F.lit(0))


def predict_days_to_next_order(orders: DataFrame) -> DataFrame:
    """``order_id``, ``user_id`` and ``predicted_days`` of each order with ``eval_set`` 'test'.

    ``orders`` are raw orders. 'prior' ones are the history, 'train' ones the
    known next orders. Customers without a history get the median gap of all
    customers, and half of ``LONGEST`` if nobody has one. Rows without an order
    or a customer are left out, and repeated rows give one.
    """
    gaps = _with_gap(clean_orders(orders))
    mean, median = gaps.agg(F.avg("gap"), F.median("gap")).first()
    wanted = orders.where("eval_set = 'test' and order_id is not null and user_id is not null").select("order_id", "user_id").distinct()
    if mean is None:
        return wanted.withColumn("predicted_days", F.lit(LONGEST / 2))
    usual = checkpointed(gaps.groupBy("user_id").agg(((F.sum("gap") + mean) / (F.count("*") + 1)).alias("usual")))
    known = _with_gap(clean_orders(orders, "train")).join(usual, "user_id").select("usual", (F.col("gap") - F.col("usual")).alias("error"))
    groups = max(min(GROUPS, known.count() // MIN_CUSTOMERS), 1)
    edges = known.approxQuantile("usual", [i / groups for i in range(1, groups)], 0.001) if groups > 1 else []
    errors = known.groupBy(_group(edges).alias("group")).agg(F.percentile_approx("error", 0.5).alias("error"))
    predicted = wanted.join(usual, "user_id", "left").withColumn("group", _group(edges)).join(errors, "group", "left")
    days = F.greatest(F.least(F.col("usual") + F.coalesce("error", F.lit(0.0)), F.lit(float(LONGEST))), F.lit(0.0))
    days = F.when(F.col("usual").isNull(), float(median)).otherwise(days)
    return predicted.select("order_id", "user_id", days.alias("predicted_days"))
