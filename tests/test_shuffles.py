"""How often queries deal out order lines anew, where no table is small enough to be sent to all tasks."""

from __future__ import annotations

import pytest

from basketflow.operators import behaviour, substitutes


@pytest.fixture
def large_tables(spark):
    """A session that takes every table for a large one."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_purchases_are_dealt_out_once_for_intervals(large_tables):
    orders = large_tables.createDataFrame([("1", "u", 1, None), ("2", "u", 2, 4), ("3", "u", 3, 6)], "order_id string, user_id string, order_number int, days_since_prior_order int")
    lines = large_tables.createDataFrame([("1", "p"), ("1", "p"), ("3", "p")], "order_id string, product_id string")
    found = behaviour.reorder_intervals(orders, lines)
    assert [tuple(r) for r in found.collect()] == [("p", 1, 10.0)]
    # Repeated orders, customers, both sides of the join, purchases, products.
    assert _shuffles(found) == 6


def test_visits_are_dealt_out_once_for_switches(large_tables):
    rows = [("u", 1, "a"), ("u", 1, "a"), ("u", 2, "b"), ("u", 4, "a"), ("u", None, "a"), ("v", 1, "a"), ("v", 1, "b"), ("v", 2, "a")]
    fact = large_tables.createDataFrame(rows, "user_id string, order_number int, product_id string")
    products = large_tables.createDataFrame([("a", "1"), ("b", "1")], "product_id string, aisle_id string")
    found = substitutes.switches(fact, products)
    assert [tuple(r) for r in found.collect()] == [("1", "a", "b", 1)]
    # Lines and products by product, visits by customer and aisle, pairs of products.
    assert _shuffles(found) == 4
