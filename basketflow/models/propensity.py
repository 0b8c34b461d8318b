"""Reorder propensity: the chance that an order line is a reorder.

A logistic regression (Spark ML) is trained on fact lines whose reorder
flag is 0 or 1. Features describe the line's timing and position and the
product's track record:

* cart position, the order's sequence number and days since the previous
  order (with a flag for first orders, whose gap is unknown);
* hour of day and weekday as cyclic pairs;
* the product's reorder share and customer reach, computed from training
  lines only, so held-out lines never inform their own features.

Customers are split into training and held-out groups by a hash of the
customer id, so the split is repeatable and no customer's lines straddle
it. Product statistics are one row per product; every line is scored, with its
split named. While the model is fitted and the lines scored, the line features
and the product statistics stand in Parquet files, so the fact is computed once.
Most features have few values, so the files are small, and Spark knows the size
of the statistics and sends them to the lines where they are small enough,
instead of shuffling the lines.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import lenient_int
from basketflow.operators.joins import lookup_join
from basketflow.sources.files import stored_copy
from basketflow.sources.locations import checkpointed

FEATURES = [
    "log_cart_position",
    "log_order_number",
    "gap_days",
    "first_order",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "product_reorder_share",
    "log_product_customers",
]
HOLDOUT_BUCKETS = 5


def split_of(user_id: F.Column, buckets: int = HOLDOUT_BUCKETS) -> F.Column:
    """'test' for about one customer in ``buckets``, else 'train'."""
    return F.when(F.pmod(F.xxhash64(user_id), F.lit(buckets)) == 0, F.lit("test")).otherwise(F.lit("train"))


def line_features(fact: DataFrame) -> DataFrame:
    """Fact lines with a 0/1 flag, their split and the line-level features."""
    hour = F.col("order_hour_of_day").cast("double")
    dow = lenient_int("order_dow").cast("double")
    labelled = fact.where(F.col("reordered").isin(0, 1))
    return labelled.select(
        "order_id",
        "user_id",
        "product_id",
        F.col("reordered").cast("double").alias("label"),
        split_of(F.col("user_id")).alias("split"),
        F.log1p(F.coalesce(F.col("add_to_cart_order"), F.lit(1)).cast("double")).alias("log_cart_position"),
        F.log1p(F.coalesce(F.col("order_number"), F.lit(1)).cast("double")).alias("log_order_number"),
        F.coalesce(F.col("days_since_prior_order"), F.lit(0)).cast("double").alias("gap_days"),
        F.col("days_since_prior_order").isNull().cast("double").alias("first_order"),
        F.coalesce(F.sin(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(hour * (2 * math.pi / 24)), F.lit(0.0)).alias("hour_cos"),
        F.coalesce(F.sin(dow * (2 * math.pi / 7)), F.lit(0.0)).alias("dow_sin"),
        F.coalesce(F.cos(dow * (2 * math.pi / 7)), F.lit(0.0)).alias("dow_cos"),
    )


def product_track_record(lines: DataFrame) -> DataFrame:
    """Per product, from training lines: smoothed reorder share and customer reach."""
    train = lines.where(F.col("split") == "train")
    return train.groupBy("product_id").agg(
        ((F.sum("label") + F.lit(1.0)) / (F.count(F.lit(1)) + F.lit(2.0))).alias("product_reorder_share"),
        F.log1p(F.count_distinct("user_id").cast("double")).alias("log_product_customers"),
    )


def reorder_propensity(fact: DataFrame, max_iter: int = 50, reg_param: float = 0.01) -> DataFrame:
    """Every labelled line with its split, flag and predicted reorder probability."""
    with stored_copy(line_features(fact), "line-features") as lines, stored_copy(product_track_record(lines), "track-record") as record:
        return _fit_and_score(lines, record, max_iter, reg_param)


def _fit_and_score(lines: DataFrame, record: DataFrame, max_iter: int, reg_param: float) -> DataFrame:
    featured = lookup_join(lines, record, on="product_id", how="left").fillna(
        {"product_reorder_share": 0.5, "log_product_customers": 0.0}
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )
    model = pipeline.fit(featured.where(F.col("split") == "train"))
    scored = model.transform(featured)
    return checkpointed(scored.select(
        "order_id",
        "user_id",
        "product_id",
        "split",
        F.col("label").cast("int").alias("reordered"),
        vector_to_array("probability")[1].alias("probability"),
    ))
