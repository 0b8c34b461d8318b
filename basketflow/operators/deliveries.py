"""Later deliveries of the order log, and the history they leave in the customer dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.silver import clean_orders
from basketflow.operators.star import DIM_CUSTOMER_COLUMNS, dim_customers


def apply_delivery(log: DataFrame, delivery: DataFrame) -> DataFrame:
    """The order log after ``delivery``: its rows replace all earlier rows of the same order ids.

    Rows without an order id are added and replace nothing.
    """
    sent = delivery.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return log.join(sent, "order_id", "left_anti").select(log.columns).unionByName(delivery.select(log.columns))


def update_customers(customers: DataFrame, before: DataFrame, after: DataFrame, delivery: DataFrame) -> DataFrame:
    """The customer dimension after ``delivery``, from the dimension and the order log before it and the log after it.

    Only customers that the delivery names, or whose orders it replaces, are
    counted again. Those left without a clean order leave the dimension.
    """
    sent = delivery.where("order_id is not null").select("order_id").distinct()
    replaced = before.join(sent, "order_id", "left_semi").select("user_id")
    touched = replaced.unionByName(delivery.select("user_id")).where("user_id is not null").distinct()
    again = dim_customers(clean_orders(after.join(touched, "user_id", "left_semi")))
    return customers.join(touched, "user_id", "left_anti").select(*DIM_CUSTOMER_COLUMNS).unionByName(again)


def first_history(customers: DataFrame) -> DataFrame:
    """The customer dimension as a history that no delivery has changed yet."""
    dates = [F.lit(None).cast("date").alias(name) for name in ("valid_from", "valid_to")]
    return customers.select(*DIM_CUSTOMER_COLUMNS, *dates, F.lit(True).alias("is_current"))


def next_history(history: DataFrame, customers: DataFrame, day: date) -> DataFrame:
    """``history`` brought up to the dimension ``customers`` of ``day``.

    Current rows that changed or disappeared are closed on that day, and new
    values start on it. All other rows stay as they are.
    """
    old = history.where("is_current").select("user_id", F.struct(*DIM_CUSTOMER_COLUMNS).alias("old"), "valid_from")
    new = customers.select("user_id", F.struct(*DIM_CUSTOMER_COLUMNS).alias("new"))
    both = old.join(new, "user_id", "full").withColumn("same", F.col("old").eqNullSafe(F.col("new")))
    today = F.lit(day)
    closed = both.where("old is not null and not same").select("old.*", "valid_from", today.alias("valid_to"), F.lit(False).alias("is_current"))
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(today).alias("valid_from")
    current = both.where("new is not null").select("new.*", since, F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return history.where("not is_current").unionByName(closed).unionByName(current)
