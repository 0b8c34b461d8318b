"""Model queries: well-formed output, held-out checks and repeatability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketflow.models import customers as customer_models
from basketflow.models import propensity
from basketflow.plans import queries as q


def test_kmeans_segments(spark, small_dir):
    first = q.customer_kmeans_segments(spark, small_dir)
    rows = first.collect()
    assert len(rows) == len({r.user_id for r in rows})
    assert {r.cluster for r in rows} <= set(range(5))
    means = first.groupBy("cluster").agg(F.avg("total_orders").alias("m")).orderBy("cluster").collect()
    assert [r.m for r in means] == sorted(r.m for r in means)
    again = {r.user_id: r.cluster for r in q.customer_kmeans_segments(spark, small_dir).collect()}
    assert again == {r.user_id: r.cluster for r in rows}


def test_customer_without_a_reorder_flag_has_features(spark):
    # Made-up customers: no line of "a" has a flag, one of two of "b" is a reorder.
    fact = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", 0)], "user_id string, reordered int")
    dimension = spark.createDataFrame([("a", "New", 1, 2), ("b", "New", 1, 2)], "user_id string, customer_segment string, segment_sort int, total_orders long")
    orders = spark.createDataFrame([("a", 3), ("b", None)], "user_id string, days_since_prior_order int")
    found = customer_models.customer_features(fact, dimension, orders).select("user_id", "reorder_share", "avg_gap_days").collect()
    assert sorted(map(tuple, found)) == [("a", 0.0, 3.0), ("b", 0.5, 30.0)]


def _auc(labels, scores):
    labels = np.asarray(labels)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_beats_chance_on_held_out_customers(spark, small_dir):
    scored = q.reorder_propensity_model(spark, small_dir)
    test = scored.where(F.col("split") == "test").select("reordered", "probability").collect()
    train_users = {r.user_id for r in scored.where(F.col("split") == "train").select("user_id").distinct().collect()}
    test_users = {r.user_id for r in scored.where(F.col("split") == "test").select("user_id").distinct().collect()}
    assert not train_users & test_users
    auc = _auc([r.reordered for r in test], [r.probability for r in test])
    assert auc > 0.65
    assert propensity.HOLDOUT_BUCKETS == 5


def _mean_f1(wanted, predicted):
    return sum(2 * len(wanted[o] & predicted.get(o, set())) / (len(wanted[o]) + len(predicted.get(o, ()))) for o in wanted) / len(wanted)


def _sets(pairs):
    found = {}
    for key, value in pairs:
        found.setdefault(key, set()).add(value)
    return found


def test_lines_are_not_shuffled_to_meet_small_product_statistics(spark, small_dir, monkeypatch):
    def plan(lines, record, *_):
        return lines.join(record, "product_id", "left")._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(propensity, "_fit_and_score", plan)
    found = propensity.reorder_propensity(q.fact_order_lines(spark, small_dir))
    assert "BroadcastHashJoin" in found and "hashpartitioning" not in found
