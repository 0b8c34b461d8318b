"""Approximate summaries checked against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.operators import behaviour, sketches
from basketflow.plans import queries as q
from basketflow.plans.layers import Medallion


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return Medallion.from_dir(spark, odd_dir)


def _check_distinct(approx_rows, exact_rows):
    assert set(approx_rows) == set(exact_rows)
    for key, exact in exact_rows.items():
        est = approx_rows[key]
        if exact < 100:
            assert est == exact, (key, est, exact)
        else:
            assert abs(est - exact) <= 0.05 * exact, (key, est, exact)


def test_distinct_users_per_product(spark, odd_dir, layers):
    approx = {r.product_id: r.approx_customers for r in q.approx_distinct_users_per_product(spark, odd_dir).collect()}
    exact = {
        r.product_id: r.n
        for r in layers.fact.groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    _check_distinct(approx, exact)


def test_distinct_customers_by_department(spark, odd_dir, layers):
    approx = {
        r.department_name: r.approx_customers
        for r in q.approx_distinct_customers_by_department(spark, odd_dir).collect()
    }
    pairs = layers.fact.join(layers.dim_products, "product_id")
    exact = {
        r.department_name: r.n
        for r in pairs.groupBy("department_name").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    _check_distinct(approx, exact)


def test_distinct_counts_large_groups(spark):
    # Made-up ids: one group far above the exact-count cut-off.
    df = spark.range(0, 60000).select(
        (F.col("id") % 3).cast("string").alias("product_id"), (F.col("id") % 25000).cast("string").alias("user_id")
    )
    rows = {r.product_id: r.approx_customers for r in sketches.distinct_per_product(df).collect()}
    for est in rows.values():
        assert abs(est - 20000) <= 0.05 * 20000


def _rank_ok(values, q_, v, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    target = q_ * n
    return lo - tol * n <= target <= hi + tol * n


def test_basket_size_quantiles(spark, odd_dir, layers):
    sizes = [r.basket_size for r in behaviour.basket_sizes(layers.fact).collect()]
    rows = q.approx_basket_size_quantiles(spark, odd_dir).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(sizes, r.quantile, r.basket_size)


def test_days_between_quantiles(spark, odd_dir, layers):
    gaps = [r.d for r in layers.silver_orders.select(F.col("days_since_prior_order").alias("d")).collect() if r.d is not None]
    rows = q.approx_days_between_quantiles(spark, odd_dir).collect()
    assert [r.quantile for r in rows] == [0.25, 0.5, 0.75, 0.9]
    for r in rows:
        assert _rank_ok(gaps, r.quantile, r.days)


def test_quantiles_empty_input(spark):
    empty = spark.createDataFrame([], "days_since_prior_order int")
    assert sketches.approx_quantiles(empty, "days_since_prior_order", [0.5], "days").count() == 0


def test_top_products_bounds(spark, odd_dir, layers):
    counts = {r.product_id: r.n for r in layers.fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    rows = q.approx_top_products(spark, odd_dir).collect()
    assert len(rows) <= 20
    listed = {r.product_id for r in rows}
    for r in rows:
        assert abs(r.approx_lines - counts[r.product_id]) <= 0.001 * total
        assert counts[r.product_id] >= twentieth - 0.002 * total
    for pid, c in counts.items():
        if c >= twentieth + 0.002 * total:
            assert pid in listed
