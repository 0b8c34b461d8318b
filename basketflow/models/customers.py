"""Data-driven customer segments with k-means.

The fixed segments band customers by order count alone. Here each customer
is described by four behaviour features, standardised, and clustered with
Spark ML's distributed k-means (k-means|| initialisation, fixed seed). The
features come from one aggregate per customer over the fact and one over
orders, so a customer with a huge history costs no more than any other
after map-side partial aggregation.

Clusters are renumbered by the mean order count of their members, so
cluster 0 is always the least active group and the numbering is stable
across runs with the same seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["log_orders", "lines_per_order", "reorder_share", "avg_gap_days"]
# Gap assumed for a customer with no repeat order: the longest recorded gap.
NO_REPEAT_GAP = 30.0


def customer_features(fact: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer in the dimension with the clustering features."""
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        F.count("reordered").alias("flagged_lines"),
    )
    gaps = orders.groupBy("user_id").agg(F.avg("days_since_prior_order").alias("avg_gap"))
    base = customers.select("user_id", "customer_segment", "segment_sort", "total_orders")
    joined = base.join(per_user, "user_id", "left").join(gaps, "user_id", "left")
    return joined.select(
        "user_id",
        "customer_segment",
        "segment_sort",
        "total_orders",
        F.log1p(F.col("total_orders").cast("double")).alias("log_orders"),
        (F.coalesce(F.col("lines"), F.lit(0)).cast("double") / F.col("total_orders")).alias("lines_per_order"),
        F.coalesce(F.try_divide("reordered_lines", "flagged_lines"), F.lit(0.0)).alias("reorder_share"),
        F.coalesce(F.col("avg_gap"), F.lit(NO_REPEAT_GAP)).alias("avg_gap_days"),
    )


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster customers; returns features plus ``cluster`` ordered by activity."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="raw_cluster"),
        ]
    )
    model = pipeline.fit(features)
    assigned = model.transform(features).drop("raw_features", "features")
    # Renumber clusters by mean order count; the per-cluster means are k rows.
    means = assigned.groupBy("raw_cluster").agg(F.avg("total_orders").alias("_mean_orders"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("_mean_orders").asc(), F.col("raw_cluster").asc())
    renumbered = means.select("raw_cluster", (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    out = assigned.join(F.broadcast(renumbered), "raw_cluster", "inner")
    return out.select("user_id", "customer_segment", "segment_sort", "cluster", "total_orders", *FEATURES)
