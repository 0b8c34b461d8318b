"""Distinct counts, approximate quantiles and heavy hitters.

Distinct customers are counted exactly: repeated (product, customer) pairs
collapse on each task before the shuffle, and the pairs of a hot product are
spread over all tasks, so an exact count costs no more than a sketch.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose rank
error is at most ``N / accuracy``. Heavy hitters are exact per-product
counts: the per-product state is bounded by the catalogue, so partial
aggregation already summarises each task in bounded memory and an exact
count costs no more than a sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ranking import top_k
from basketflow.operators.star import attach_products

QUANTILE_ACCURACY = 10_000


def distinct_per_product(fact: DataFrame, value: str = "user_id") -> DataFrame:
    """Per product id: its number of distinct ``value``s, as ``approx_customers``."""
    pairs = fact.select("product_id", value).distinct()
    return pairs.groupBy("product_id").agg(F.count(value).alias("approx_customers"))


def distinct_by_product_attribute(fact: DataFrame, products: DataFrame, attribute: str, value: str = "user_id") -> DataFrame:
    """Per product attribute: the number of distinct ``value``s over its products, as ``approx_customers``."""
    pairs = attach_products(fact.select("product_id", value).distinct(), products.select("product_id", attribute).distinct())
    return pairs.select(attribute, value).distinct().groupBy(attribute).agg(F.count(value).alias("approx_customers"))


def approx_quantiles(
    values: DataFrame, column: str, quantiles: Sequence[float], out: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Rows (quantile, value) with values from ``percentile_approx``; none when empty."""
    qs = [float(q) for q in quantiles]
    approx = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    exploded = approx.select(F.posexplode("v").alias("i", "value"))
    return exploded.select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), F.col("value").alias(out)
    )


def approx_top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product ids with the most lines, with their counts."""
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return top_k(counts, "approx_lines", k, ["product_id"])
