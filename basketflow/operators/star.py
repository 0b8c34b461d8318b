"""Gold star schema: the order-line fact and the product and customer dimensions.

The fact joins clean lines to clean prior orders on the order id text. Both
sides grow with the data, so it is a shuffle join on ``order_id``; an order
holds a bounded basket, so no key dominates. The product dimension looks up
two small catalogues, broadcast behind a size check. The customer dimension
is one aggregate per user over orders, never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.labels import UNKNOWN, segment_description, segment_label, segment_sort
from basketflow.operators.joins import lookup_join, lookup_joins

FACT_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_day",
    "order_hour_of_day",
    "order_hour_am_pm",
    "days_since_prior_order",
    "reorder_cycle",
    "reorder_tooltip",
    "product_id",
    "add_to_cart_order",
    "reordered",
]

DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_name", "department_name"]

DIM_CUSTOMER_COLUMNS = [
    "user_id",
    "first_order_id",
    "last_order_id",
    "total_orders",
    "customer_segment",
    "segment_sort",
    "segment_description",
]


def fact_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each clean line with the attributes of every clean order of equal id (inner)."""
    order_attrs = orders.select(
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_day",
        "order_hour_of_day",
        "order_hour_am_pm",
        "days_since_prior_order",
        "reorder_cycle",
        "reorder_tooltip",
    )
    return lines.join(order_attrs, on="order_id", how="inner").select(*FACT_COLUMNS)


def dim_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Every clean product with its aisle and department names, 'Unknown' when missing."""
    aisle_names = aisles.select("aisle_id", F.col("aisle").alias("aisle_name"))
    dept_names = departments.select("department_id", F.col("department").alias("department_name"))
    with_dept = lookup_joins(products, [(aisle_names, "aisle_id", "left"), (dept_names, "department_id", "left")])
    return with_dept.select(
        "product_id",
        "product_name",
        F.coalesce("aisle_name", F.lit(UNKNOWN)).alias("aisle_name"),
        F.coalesce("department_name", F.lit(UNKNOWN)).alias("department_name"),
    )


def with_segment(df: DataFrame, count_col: str = "total_orders") -> DataFrame:
    """Add customer_segment, segment_sort and segment_description from an order count."""
    return df.withColumns(
        {
            "customer_segment": segment_label(count_col),
            "segment_sort": segment_sort(count_col),
            "segment_description": segment_description(count_col),
        }
    )


def customer_order_stats(orders: DataFrame, chronological: bool = False) -> DataFrame:
    """Per user: order rows and the first and last order id.

    By default first and last are the smallest and largest id *as text*
    (``'10'`` sorts before ``'9'``). With ``chronological=True`` they are the
    ids of the rows with the smallest and largest non-null order number,
    ties broken by the smaller (first) or larger (last) id text.
    """
    if chronological:
        numbered = F.when(
            F.col("order_number").isNotNull(), F.struct(F.col("order_number"), F.col("order_id"))
        )
        first = F.min(numbered).getField("order_id")
        last = F.max(numbered).getField("order_id")
    else:
        first = F.min("order_id")
        last = F.max("order_id")
    return orders.groupBy("user_id").agg(
        first.alias("first_order_id"),
        last.alias("last_order_id"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def dim_customers(orders: DataFrame, chronological: bool = False) -> DataFrame:
    """One row per user with order count, first and last order id and segment."""
    stats = customer_order_stats(orders, chronological=chronological)
    return with_segment(stats).select(*DIM_CUSTOMER_COLUMNS)


def customer_order_stats_chronological(orders: DataFrame) -> DataFrame:
    """Per user: order rows and the truly first and last order ids by order number."""
    return customer_order_stats(orders, chronological=True).select(
        "user_id", "first_order_id", "last_order_id", "total_orders"
    )


def attach_dimension(
    fact_like: DataFrame, dim: DataFrame, key: str, cols: list[str] | None = None, how: str = "inner"
) -> DataFrame:
    """Pair rows with dimension rows of equal ``key`` (inner by default).

    Unmatched rows drop out of an inner pairing, and a key repeated in the
    dimension multiplies its rows. The dimension is broadcast only when a
    bounded count proves it small.
    """
    if cols is not None:
        dim = dim.select(key, *cols)
    return lookup_join(fact_like, dim, on=key, how=how)


def attach_products(fact_like: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Pair rows keyed by ``product_id`` with product dimension rows of equal id."""
    return attach_dimension(fact_like, products, "product_id", how=how)
