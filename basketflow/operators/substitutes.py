"""What customers take in place of a product.

A switch is a customer who takes one product of an aisle in one order and
another one instead in the next. Orders with several products of the aisle are
left out: they don't tell which one stands for which. Popular products are
switched to from everywhere, so a substitute is judged by how many more
switches it gets than its popularity explains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.ranking import top_n_per_group

MIN_SWITCHES = 2


def switches(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``aisle_id``, ``product_id``, ``substitute_id`` and the number of ``switches`` from one to the other.

    What a customer takes is dealt out by customer and aisle once, both to find
    the orders with a single product and to compare each with the next one.
    """
    aisles = products.groupBy("product_id").agg(F.min("aisle_id").alias("aisle_id"))
    taken = fact.select("user_id", "order_number", "product_id").join(aisles, "product_id")
    visits = taken.repartition("user_id", "aisle_id").groupBy("user_id", "aisle_id", "order_number")
    single = visits.agg(F.min("product_id").alias("product_id"), F.max("product_id").alias("other")).where("product_id = other")
    in_order = Window.partitionBy("user_id", "aisle_id").orderBy("order_number")
    following = single.withColumns({"next_number": F.lead("order_number").over(in_order), "substitute_id": F.lead("product_id").over(in_order)})
    switched = following.where("next_number = order_number + 1 and product_id <> substitute_id and aisle_id is not null")
    return switched.groupBy("aisle_id", "product_id", "substitute_id").agg(F.count("*").alias("switches"))


def product_substitutes(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` substitutes per product, best first.

    ``expected_switches`` is what the popularity of both products alone would
    give. Only pairs with more switches than that, and at least
    ``MIN_SWITCHES``, are listed. A product id with several names or aisles
    counts with the first of each in text order.
    """
    counted = switches(fact, products)
    left = counted.groupBy("product_id").agg(F.sum("switches").alias("away"))
    reached = counted.groupBy("substitute_id").agg(F.sum("switches").alias("towards"))
    aisles = counted.groupBy("aisle_id").agg(F.sum("switches").alias("all"))
    often = counted.where(F.col("switches") >= MIN_SWITCHES)
    judged = often.join(left, "product_id").join(reached, "substitute_id").join(aisles, "aisle_id")
    judged = judged.withColumn("expected_switches", F.col("away").cast("double") * F.col("towards") / F.col("all"))
    judged = judged.withColumn("surplus", F.col("switches") - F.col("expected_switches")).where("surplus > 0")
    best = top_n_per_group(judged, ["product_id"], [("surplus", True), ("substitute_id", False)], k)
    names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    named = best.join(names, "product_id").join(names.toDF("substitute_id", "substitute_name"), "substitute_id")
    return named.select("product_id", "product_name", "rank", "substitute_id", "substitute_name", "switches", "expected_switches")
