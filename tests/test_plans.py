"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from basketflow.plans import queries as q

#: Queries that need the totals of each order and no single lines.
BY_ORDER = [
    "order_reorder_share_distribution",
    "reorder_rate_by_order_number",
    "reorder_rate_by_days_since_prior",
    "customer_reorder_profile",
    "basket_size_by_hour",
    "basket_size_distribution",
    "day_hour_order_heatmap",
    "kpi_orders_by_hour_of_day",
    "kpi_orders_by_day_of_week",
    "kpi_orders_by_reorder_cycle_distinct",
    "kpi_lines_by_reorder_cycle",
    "reorder_cycle_by_segment",
    "kpi_total_orders",
    "kpi_total_customers",
    "kpi_reorder_rate",
    "kpi_avg_days_reorder_cycle",
    "kpi_customers_by_segment",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_k_without_full_sort(spark, small_dir):
    from basketflow.operators import kpis
    from basketflow.plans.layers import Medallion

    m = Medallion.from_dir(spark, small_dir)
    assert "TakeOrderedAndProject" in plan_of(kpis.top_products_by_orders(m.fact, m.dim_products))


def test_orphan_checks_are_anti_joins(spark, small_dir):
    assert "LeftAnti" in optimized_of(q.order_lines_without_order(spark, small_dir))
    assert "LeftAnti" in optimized_of(q.products_never_ordered(spark, small_dir))


def test_no_python_in_core_queries(spark, small_dir):
    for name in ["silver_orders", "kpi_scalar_summary", "customer_reorder_profile", "user_favourite_products"]:
        plan = plan_of(getattr(q, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(q.silver_orders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(eval_set), EqualTo(eval_set,prior), IsNotNull(order_id), IsNotNull(user_id)]" in plan
    from basketflow.operators import kpis
    from basketflow.plans.layers import Medallion

    m = Medallion.from_dir(spark, small_dir)
    total = plan_of(kpis.total_orders(m.fact))
    assert "days_since_prior_order" not in total.split("ReadSchema")[1] if "ReadSchema" in total else True
    assert "order_dow" not in total


def test_lookup_joins_keep_unmatched_rows(spark):
    from basketflow.operators.joins import lookup_join, lookup_joins

    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    names = spark.createDataFrame([(1, "one")], "k int, name string")
    marks = spark.createDataFrame([(2, "two")], "k int, mark string")
    assert [tuple(r) for r in lookup_join(left, names, "k").collect()] == [(1, "a", "one")]
    joined = lookup_joins(left, [(names, "k", "left"), (marks, "k", "left")])
    assert {(r.v, r.name, r.mark) for r in joined.collect()} == {("a", "one", None), ("b", None, "two"), ("c", None, None)}


def test_replaced_table_stays_readable(spark):
    from basketflow.sources.catalog import replace_table, scan_table

    held = replace_table(spark.range(3).toDF("id"), "versions")
    replace_table(spark.range(5).toDF("id"), "versions")
    assert held.count() == 3 and scan_table(spark, "versions").count() == 5


def nearest_step(plan: str, column: str) -> str:
    """The join or aggregate nearest to the table with ``column`` in a plan."""
    rows = [(re.search("[A-Z]", row).start(), row) for row in plan.splitlines() if re.search("[A-Z]", row)]
    at = next(i for i, (_, row) in enumerate(rows) if "Relation" in row and column in row)
    depth = rows[at][0]
    for left, row in reversed(rows[:at]):
        if left < depth:
            depth = left
            if row[left:].startswith(("Join", "Aggregate")):
                return row[left:].split()[0]
    return ""


@pytest.mark.parametrize("name", BY_ORDER)
def test_lines_are_added_up_before_they_meet_orders(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(q, "_publish", lambda df, *_: df)
    assert nearest_step(optimized_of(getattr(q, name)(spark, small_dir)), "add_to_cart_order") == "Aggregate"
