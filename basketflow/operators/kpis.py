"""The thirteen gold KPIs, plus distinct-order and aisle variants.

Scalar KPIs are single global aggregates (partial aggregation on every task,
one tiny final merge). Counts are longs; averages and percentages are
rounded half up to two decimals from exact integer sums. Grouped KPIs are
sorted largest first with ties broken by the group key.

Rankings by product name, department or aisle aggregate the fact per
``product_id`` *before* joining the product dimension. Line counts add up
across the join, so the join sees one row per product instead of one per
line, and a hot product (one in most baskets) is collapsed by map-side
partial aggregation rather than sent to a single join task.

``order_totals`` holds the fact with one row per order. It has the columns that
the KPIs on orders, customers, weekdays and hours count, and line totals for
those that count lines, so that all of them can be had from one read of the fact.
``totals_by_order`` has the same columns straight from lines and orders: lines are
added up per order before they meet the orders, so no task holds single lines.

Several KPIs name a column ``total_orders`` but count lines; ``grain``
selects between lines (``'line'``) and distinct orders (``'order'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import round_ratio, rounded_mean
from basketflow.operators.ranking import sort_by_measure, top_k
from basketflow.operators.star import attach_products
from basketflow.sources.locations import checkpointed


ORDER_ATTRIBUTES = ["order_id", "user_id", "order_day", "order_hour_of_day", "order_hour_am_pm", "days_since_prior_order", "reorder_cycle"]


def line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: lines, reorder flag sum, flag count and lines flagged as reordered."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_cnt"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order and its attributes, with ``line_totals``."""
    return line_totals(fact, *ORDER_ATTRIBUTES)


def totals_by_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each clean order that has a clean line, with its attributes, number and ``line_totals``.

    An order that is listed several times has as many rows, each with all its
    lines, as in the fact.
    """
    return orders.select(*ORDER_ATTRIBUTES, "order_number").join(line_totals(lines, "order_id"), "order_id")


def total_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders that have a line."""
    return fact.agg(F.count_distinct("order_id").alias("total_orders"))


def total_customers(fact: DataFrame) -> DataFrame:
    """Distinct users that have a line."""
    return fact.agg(F.count_distinct("user_id").alias("total_customers"))


def avg_orders_per_customer(customers: DataFrame) -> DataFrame:
    """Mean order count over the customer dimension, customers without lines included."""
    return customers.agg(rounded_mean("total_orders").alias("avg_orders_per_customer"))


def pct_repeat_customers(customers: DataFrame) -> DataFrame:
    """Percentage of customers with more than one prior order."""
    repeat = F.count_if(F.col("total_orders") > 1)
    return customers.agg(round_ratio(repeat, F.count(F.lit(1)), scale=100).alias("pct_repeat_customers"))


def reorder_rate(fact: DataFrame) -> DataFrame:
    """100 x mean reorder flag over lines with a flag."""
    return fact.agg(rounded_mean("reordered", scale=100).alias("reorder_rate"))


def reorder_rate_of_totals(totals: DataFrame) -> DataFrame:
    """``reorder_rate`` from the rows of ``order_totals``."""
    return totals.agg(round_ratio(F.sum("reordered_sum"), F.sum("reordered_cnt"), scale=100).alias("reorder_rate"))


def avg_days_between_orders(orders: DataFrame) -> DataFrame:
    """Mean non-null gap pooled over all clean prior orders."""
    return orders.agg(rounded_mean("days_since_prior_order").alias("avg_days_between_orders"))


def avg_days_reorder_cycle(fact: DataFrame) -> DataFrame:
    """Mean order gap over lines flagged as reordered (weighted by lines)."""
    return fact.where(F.col("reordered") == 1).agg(
        rounded_mean("days_since_prior_order").alias("avg_reorder_cycle")
    )


def avg_days_reorder_cycle_of_totals(totals: DataFrame) -> DataFrame:
    """``avg_days_reorder_cycle`` from the rows of ``order_totals``."""
    days = F.col("days_since_prior_order")
    return totals.where(days.isNotNull()).agg(
        round_ratio(F.sum(days * F.col("reordered_lines")), F.sum("reordered_lines")).alias("avg_reorder_cycle")
    )


def orders_by_day_of_week(fact: DataFrame) -> DataFrame:
    """Distinct orders per weekday label, largest first."""
    counted = fact.groupBy("order_day").agg(F.count_distinct("order_id").alias("total_orders"))
    return sort_by_measure(counted, "total_orders", ["order_day"])


def orders_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """Distinct orders per hour and hour label, largest first."""
    counted = fact.groupBy(
        F.col("order_hour_of_day").alias("24hr_clock"), F.col("order_hour_am_pm").alias("am_pm")
    ).agg(F.count_distinct("order_id").alias("total_orders"))
    return sort_by_measure(counted, "total_orders", ["24hr_clock", "am_pm"])


def active_users(fact: DataFrame) -> DataFrame:
    """Distinct users with a fact line (map-side deduplicated)."""
    return fact.select("user_id").distinct()


def customers_by_order_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Users with a line, per customer segment, largest first."""
    active = customers.join(active_users(fact), on="user_id", how="left_semi")
    counted = active.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("total_customers"))
    return sort_by_measure(counted, "total_customers", ["customer_segment"])


def orders_by_reorder_cycle(fact: DataFrame, grain: str = "line") -> DataFrame:
    """Lines (or distinct orders) per reorder-cycle bucket, NULL its own bucket."""
    measure = F.count(F.lit(1)) if grain == "line" else F.count_distinct("order_id")
    counted = fact.groupBy(F.col("reorder_cycle").alias("reorder_cycle_label")).agg(measure.alias("total_orders"))
    return sort_by_measure(counted, "total_orders", ["reorder_cycle_label"])


def lines_by_reorder_cycle_of_totals(totals: DataFrame) -> DataFrame:
    """``orders_by_reorder_cycle`` with lines counted, from the rows of ``order_totals``."""
    counted = totals.groupBy(F.col("reorder_cycle").alias("reorder_cycle_label")).agg(F.sum("lines").alias("total_orders"))
    return sort_by_measure(counted, "total_orders", ["reorder_cycle_label"])


def product_line_stats(fact: DataFrame, *keys: str) -> DataFrame:
    """Per ``product_id`` (and ``keys``): lines, reorder flag sum and flag count."""
    return fact.groupBy("product_id", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_cnt"),
    )


def lines_by_product_attribute(fact: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Fact x product-dimension pairs counted per product attribute."""
    return lines_by_attribute_of_stats(product_line_stats(fact), products, attribute)


def lines_by_attribute_of_stats(stats: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """``lines_by_product_attribute`` from the rows of ``product_line_stats``."""
    paired = attach_products(stats, products)
    return paired.groupBy(attribute).agg(F.sum("lines").alias("total_orders"))


def distinct_orders_by_product_attribute(fact: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Distinct orders among fact x product-dimension pairs, per product attribute."""
    order_products = fact.select("order_id", "product_id").distinct()
    paired = attach_products(order_products, products).select(attribute, "order_id")
    return paired.groupBy(attribute).agg(F.count_distinct("order_id").alias("total_orders"))


def top_names_by_distinct_orders(lines: DataFrame, orders: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names in the most distinct orders, from clean lines and orders.

    A name can't be in more orders than it has lines, and lines are added up
    per product before any shuffle. So orders are counted for the ``2k`` names
    with the most lines first. If other names have as many lines as the
    ``k``-th of these has orders, they are counted too.
    """
    most = checkpointed(lines_by_product_attribute(lines, products, "product_name").withColumnRenamed("total_orders", "most"))
    likely = top_k(most, "most", 2 * k, ["product_name"])

    def counted(names: DataFrame) -> DataFrame:
        ids = products.select("product_id", "product_name").join(F.broadcast(names.select("product_name")), "product_name", "left_semi").distinct()
        named = lines.select("order_id", "product_id").join(F.broadcast(ids), "product_id").repartition("order_id")
        held = named.join(orders.select("order_id"), "order_id", "left_semi").select("order_id", "product_name").distinct()
        return held.groupBy("product_name").agg(F.count("*").alias("total_orders"))

    first = checkpointed(top_k(counted(likely), "total_orders", k, ["product_name"]))
    found, least = first.agg(F.count("*"), F.min("total_orders")).first()
    possible = most.where(F.col("most") >= (least if found == k else 1))
    if possible.join(F.broadcast(likely), "product_name", "left_anti").isEmpty():
        return sort_by_measure(first, "total_orders", ["product_name"])
    return top_k(counted(possible), "total_orders", k, ["product_name"])


def _top_by_attribute(fact, products, attribute, k, grain):
    if grain == "line":
        counted = lines_by_product_attribute(fact, products, attribute)
    else:
        counted = distinct_orders_by_product_attribute(fact, products, attribute)
    return top_k(counted, "total_orders", k, [attribute])


def top_products_by_orders(fact: DataFrame, products: DataFrame, k: int = 20, grain: str = "line") -> DataFrame:
    """The ``k`` product names with the most lines (or distinct orders)."""
    return _top_by_attribute(fact, products, "product_name", k, grain)


def top_departments_by_orders(fact: DataFrame, products: DataFrame, k: int = 20, grain: str = "line") -> DataFrame:
    """The ``k`` departments with the most lines; 'Unknown' competes like any name."""
    return _top_by_attribute(fact, products, "department_name", k, grain)


def top_aisles_by_orders(fact: DataFrame, products: DataFrame, k: int = 20, grain: str = "line") -> DataFrame:
    """The ``k`` aisles with the most lines."""
    return _top_by_attribute(fact, products, "aisle_name", k, grain)


def scalar_kpi_summary(fact: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The seven scalar KPIs as (metric, value) rows.

    Three passes in all: one over the fact, one over the customer dimension
    and one over orders. Each pass is one global aggregate, unpivoted to
    rows; the three are unioned, never cross-joined.
    """
    fact_kpis = fact.agg(
        F.count_distinct("order_id").cast("double").alias("total_orders"),
        F.count_distinct("user_id").cast("double").alias("total_customers"),
        rounded_mean("reordered", scale=100).alias("reorder_rate"),
        rounded_mean(F.when(F.col("reordered") == 1, F.col("days_since_prior_order"))).alias("avg_reorder_cycle"),
    )
    customer_kpis = customers.agg(
        rounded_mean("total_orders").alias("avg_orders_per_customer"),
        round_ratio(F.count_if(F.col("total_orders") > 1), F.count(F.lit(1)), scale=100).alias(
            "pct_repeat_customers"
        ),
    )
    order_kpis = orders.agg(rounded_mean("days_since_prior_order").alias("avg_days_between_orders"))

    def rows(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "metric", "value")

    order = [
        "total_orders",
        "avg_orders_per_customer",
        "total_customers",
        "pct_repeat_customers",
        "reorder_rate",
        "avg_days_between_orders",
        "avg_reorder_cycle",
    ]
    unioned = rows(fact_kpis).unionByName(rows(customer_kpis)).unionByName(rows(order_kpis))
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    return unioned.orderBy(position).select("metric", F.col("value").cast("double").alias("value"))
