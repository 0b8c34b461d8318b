"""Customer-behaviour analytics over the star schema.

The pattern throughout is aggregate first, join second. Measures that add
up (lines, reorder-flag sums and counts) are computed per ``product_id`` or
per ``user_id`` with map-side partial aggregation, so a hot product or a
customer with a third of all lines is collapsed on every task before any
shuffle, and joins then see one row per key instead of one per line. Only
distinct counts go through Spark's distinct aggregation, which shuffles on
the (group, value) pair and so spreads hot groups as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import mean_of, round_ratio, rounded_mean
from basketflow.operators.kpis import line_totals, product_line_stats
from basketflow.operators.ranking import top_k, top_n_per_group
from basketflow.operators.star import attach_products


def _rate(sum_col: str = "reordered_sum", cnt_col: str = "reordered_cnt"):
    return round_ratio(F.col(sum_col), F.col(cnt_col), scale=100)


def reorder_rates_by_product_attribute(fact: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Per product attribute: fact x dimension pairs and their reorder rate."""
    paired = attach_products(product_line_stats(fact), products)
    grouped = paired.groupBy(attribute).agg(
        F.sum("lines").alias("lines"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.sum("reordered_cnt").alias("reordered_cnt"),
    )
    return grouped.select(attribute, F.col("lines").cast("long").alias("lines"), _rate().alias("reorder_rate"))


def product_reorder_stats(fact: DataFrame) -> DataFrame:
    """Per product id: lines, distinct orders and customers, reorder rate, mean cart position."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        rounded_mean("reordered", scale=100).alias("reorder_rate"),
        mean_of("add_to_cart_order").alias("mean_cart_position"),
    )


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Per order id: its number of fact rows."""
    return fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def basket_sizes_of_totals(totals: DataFrame) -> DataFrame:
    """``basket_sizes`` from order totals."""
    return totals.groupBy("order_id").agg(F.sum("lines").alias("basket_size"))


def basket_size_distribution(totals: DataFrame) -> DataFrame:
    """How many orders have each basket size, from order totals."""
    return basket_sizes_of_totals(totals).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def day_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Distinct orders per (weekday label, hour)."""
    return fact.groupBy("order_day", F.col("order_hour_of_day").alias("24hr_clock")).agg(
        F.count_distinct("order_id").alias("total_orders")
    )


def user_line_stats(fact: DataFrame) -> DataFrame:
    """Per user: fact lines and reorder-flag sum and count."""
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("reordered_sum"),
        F.count("reordered").alias("reordered_cnt"),
    )


def segment_behaviour(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: customers, active customers, lines and reorder rate."""
    per_user = user_line_stats(fact)
    joined = customers.select("user_id", "customer_segment", "segment_sort").join(per_user, "user_id", "left")
    grouped = joined.groupBy("customer_segment", "segment_sort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("lines").alias("active_customers"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.coalesce(F.sum("reordered_cnt"), F.lit(0)).alias("reordered_cnt"),
    )
    return grouped.select(
        "customer_segment", "segment_sort", "customers", "active_customers", "lines", _rate().alias("reorder_rate")
    )


def first_in_cart(fact: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names most often first in the basket."""
    firsts = fact.where(F.col("add_to_cart_order") == 1).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    by_name = attach_products(firsts, products).groupBy("product_name").agg(F.sum("n").alias("first_in_cart"))
    return top_k(by_name, "first_in_cart", k, ["product_name"])


def customer_reorder_profile(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per active customer: orders, lines, basket size, reorder rate and mean gap."""
    return customer_profile_of_totals(line_totals(fact, "user_id", "order_id"), orders)


def customer_profile_of_totals(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_reorder_profile`` from order totals.

    They are first aggregated per (user, order), then per user, which
    counts distinct orders without a distinct aggregation.
    """
    per_order = totals.groupBy("user_id", "order_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.sum("reordered_cnt").alias("reordered_cnt"),
    )
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.sum("reordered_cnt").alias("reordered_cnt"),
    )
    gaps = orders.groupBy("user_id").agg(
        F.sum("days_since_prior_order").alias("gap_sum"), F.count("days_since_prior_order").alias("gap_cnt")
    )
    joined = per_user.join(gaps, "user_id", "left")
    return joined.select(
        "user_id",
        "orders",
        F.col("lines").cast("long").alias("lines"),
        round_ratio(F.col("lines"), F.col("orders")).alias("avg_basket_size"),
        _rate().alias("reorder_rate"),
        round_ratio(F.col("gap_sum"), F.col("gap_cnt")).alias("avg_days_between_orders"),
    )


def customer_tenure(orders: DataFrame) -> DataFrame:
    """Per customer: distinct clean prior orders and the sum of their gaps."""
    return (
        orders.distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("days_since_prior_order").cast("long").alias("tenure_days"))
    )


def department_aisle_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per (department, aisle), per department, and in total (levels 0, 1, 2)."""
    paired = attach_products(product_line_stats(fact), products)
    rolled = paired.rollup("department_name", "aisle_name").agg(
        F.sum("lines").cast("long").alias("lines"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("department_name", "aisle_name", level.alias("level"), "lines")


def department_share_by_hour(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each department's share of the fact x dimension pairs of each hour."""
    per_product_hour = product_line_stats(fact, "order_hour_of_day")
    paired = attach_products(per_product_hour, products)
    per_dept = paired.groupBy(F.col("order_hour_of_day").alias("24hr_clock"), "department_name").agg(
        F.sum("lines").cast("long").alias("lines")
    )
    hour_lines = F.sum("lines").over(Window.partitionBy("24hr_clock"))
    return per_dept.select(
        "24hr_clock",
        "department_name",
        "lines",
        (F.col("lines").cast("double") / hour_lines.cast("double")).alias("share"),
    )


def reorder_cycle_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per (customer segment, reorder-cycle bucket)."""
    orders = fact.select("user_id", "order_id", "reorder_cycle").distinct()
    joined = orders.join(customers.select("user_id", "customer_segment"), "user_id", "inner")
    return joined.groupBy("customer_segment", F.col("reorder_cycle").alias("reorder_cycle_label")).agg(
        F.count_distinct("order_id").alias("total_orders")
    )


def products_never_ordered(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean products whose id text matches no clean line's product id."""
    ordered = lines.select(F.col("product_id").alias("_pid")).distinct()
    never = products.join(ordered, products["product_id"] == ordered["_pid"], "left_anti")
    return never.select("product_id", "product_name")


def user_favourites(fact: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` most bought product ids, ties by product id text."""
    counted = fact.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    # One row per product at most, so a customer needs no spreading.
    ranked = top_n_per_group(counted, ["user_id"], [("lines", True), ("product_id", False)], n, spread=1)
    return ranked.select("user_id", "rank", "product_id", "lines")


def retention_curve(customers: DataFrame) -> DataFrame:
    """Share of customers with at least k orders, for k = 1 .. the largest count.

    The histogram of order counts has one row per distinct count, far fewer
    than customers (k distinct counts need at least k(k+1)/2 orders), so its
    running totals come from one small window. Each run of k values between
    two present counts is then expanded in parallel.
    """
    hist = customers.groupBy("total_orders").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(1))
    by_count_desc = everything.orderBy(F.col("total_orders").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_count_asc = everything.orderBy(F.col("total_orders").asc())
    steps = hist.select(
        "total_orders",
        F.sum("n").over(by_count_desc).alias("at_least"),
        F.sum("n").over(everything).alias("all_customers"),
        F.coalesce(F.lag("total_orders").over(by_count_asc), F.lit(0)).alias("previous"),
    )
    expanded = steps.select(
        F.explode(F.sequence(F.col("previous") + 1, F.col("total_orders"))).alias("order_k"),
        "at_least",
        "all_customers",
    )
    return expanded.select(
        F.col("order_k").cast("int").alias("order_k"),
        F.col("at_least").cast("long").alias("customers"),
        (F.col("at_least").cast("double") / F.col("all_customers").cast("double")).alias("share"),
    )


def reorder_rate_by(fact: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL its own group): lines and reorder rate."""
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), rounded_mean("reordered", scale=100).alias("reorder_rate"))


def reorder_rate_of_totals_by(totals: DataFrame, key: str, with_orders: bool = False) -> DataFrame:
    """``reorder_rate_by`` an attribute of orders, from order totals; ``with_orders`` adds the distinct orders."""
    rate = round_ratio(F.sum("reordered_sum"), F.sum("reordered_cnt"), scale=100)
    aggs = [F.sum("lines").alias("lines"), rate.alias("reorder_rate")]
    if with_orders:
        aggs.insert(0, F.count_distinct("order_id").alias("orders"))
    return totals.groupBy(key).agg(*aggs)


def top_products_per_department(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most lines within each department."""
    paired = attach_products(product_line_stats(fact), products)
    by_name = paired.groupBy("department_name", "product_name").agg(F.sum("lines").cast("long").alias("lines"))
    ranked = top_n_per_group(by_name, ["department_name"], [("lines", True), ("product_name", False)], n)
    return ranked.select("department_name", "rank", "product_name", "lines")


def order_reorder_share_distribution(totals: DataFrame) -> DataFrame:
    """How many orders have each share of reordered lines, in tenths, from order totals.

    An order's share is its lines flagged 1 over its lines with a flag;
    ``bucket`` is ``floor(10 x share)`` (10 only when every flagged line is a
    reorder). Orders without any flag have no share and are left out.
    """
    per_order = totals.groupBy("order_id").agg(
        F.sum("reordered_lines").alias("reordered_lines"),
        F.sum("reordered_cnt").alias("flagged_lines"),
    )
    bucket = F.floor(F.col("reordered_lines") * 10 / F.col("flagged_lines")).cast("int")
    flagged = per_order.where(F.col("flagged_lines") > 0)
    return flagged.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("orders"))


def product_repurchase_gap(fact: DataFrame) -> DataFrame:
    """Per product: repeat customers, repurchases and mean orders between purchases.

    For one customer and product, the distinct order numbers with the product
    sorted as n1 < n2 < ... < nk have successive gaps summing to nk - n1, so
    the pooled mean gap is sum(max - min) / sum(k - 1) over customers with
    k >= 2. That needs two aggregates and no window, so a customer with a
    very long history is reduced by partial aggregation like any other.
    Lines without an order number are left out.
    """
    per_pair = (
        fact.where(F.col("order_number").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.count_distinct("order_number").alias("purchases"),
            F.min("order_number").alias("first_number"),
            F.max("order_number").alias("last_number"),
        )
        .where(F.col("purchases") >= 2)
    )
    per_product = per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.sum(F.col("purchases") - 1).alias("repurchases"),
        F.sum(F.col("last_number") - F.col("first_number")).alias("span"),
    )
    return per_product.select(
        "product_id",
        "repeat_customers",
        F.col("repurchases").cast("long").alias("repurchases"),
        round_ratio(F.col("span"), F.col("repurchases")).alias("mean_orders_between"),
    )


def first_order_products(fact: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names with the most lines in customers' first orders.

    A first order is one with order number 1. Lines are counted per product
    first and the product dimension is joined to those counts.
    """
    firsts = fact.where(F.col("order_number") == 1).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    by_name = attach_products(firsts, products).groupBy("product_name").agg(F.sum("n").alias("first_order_lines"))
    return top_k(by_name, "first_order_lines", k, ["product_name"])


def basket_size_by_hour(totals: DataFrame) -> DataFrame:
    """Per hour of day (NULL its own group): orders, lines and mean basket size, from order totals.

    Lines are added up per (hour, order) first, so distinct orders are a plain
    count of those rows and no distinct aggregation is needed.
    """
    per_order = totals.groupBy("order_hour_of_day", "order_id").agg(F.sum("lines").alias("lines"))
    per_hour = per_order.groupBy(F.col("order_hour_of_day").alias("24hr_clock")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("long").alias("lines")
    )
    return per_hour.select(
        "24hr_clock", "orders", "lines", round_ratio(F.col("lines"), F.col("orders")).alias("avg_basket_size")
    )


def reorder_intervals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: the days between customers' successive purchases, as their number and exact median.

    A customer's calendar is the running sum of the gaps between numbered
    orders. Orders and lines that repeat count once. Purchases are dealt out by
    customer and product once, both to drop repeats and to find the one before.
    """
    numbered = orders.where(F.col("order_number").isNotNull())
    numbered = numbered.select("user_id", "order_id", "order_number", "days_since_prior_order").distinct()
    up_to_order = Window.partitionBy("user_id").orderBy("order_number")
    dated = numbered.withColumn("day", F.sum(F.coalesce("days_since_prior_order", F.lit(0))).over(up_to_order))
    bought = lines.select("order_id", "product_id").join(dated, "order_id").select("user_id", "product_id", "order_number", "day")
    bought = bought.repartition("user_id", "product_id").distinct()
    before = F.lag("day").over(Window.partitionBy("user_id", "product_id").orderBy("order_number"))
    gaps = bought.select("product_id", (F.col("day") - before).alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy("product_id").agg(F.count("*").alias("intervals"), F.median("gap").alias("median_days"))
