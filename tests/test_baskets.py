"""Pair counts, itemsets and rules against brute force on small made-up baskets."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from basketflow.operators import kpis

# Made-up baskets: a staple in most orders, a few pairs, odd repeats.
BASKETS = {
    "o1": ["a", "b", "c"],
    "o2": ["a", "b"],
    "o3": ["a", "c", "d"],
    "o4": ["a", "b", "c", "d"],
    "o5": ["b", "c"],
    "o6": ["a"],
    "o7": ["e"],
    "o8": ["a", "b", "b"],
    "o9": ["c", "d", "e"],
    "o10": ["a", "b", "c"],
}


def fact_of(spark, data=BASKETS):
    rows = [(o, p) for o, items in data.items() for p in items]
    return spark.createDataFrame(rows, "order_id string, product_id string")


def brute_supports():
    sets = Counter()
    for items in BASKETS.values():
        items = sorted(set(items))
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                sets[combo] += 1
    return sets


def test_names_with_many_repeated_lines_do_not_hide_others(spark):
    # Made-up lines: "often" has 14 lines in two orders, "a" and "b" one in each of three and two orders.
    lines = [("1", "1")] * 5 + [("2", "1")] * 4 + [(o, "3") for o in "123"] + [(o, "4") for o in "12"] + [("9", "4"), ("9", "5")]
    lines = [(*line, 1) for line in [*lines, *[("1", "2")] * 5]]
    lines = spark.createDataFrame(lines, "order_id string, product_id string, reordered int")
    orders = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "order_id string")
    products = spark.createDataFrame([("1", "often"), ("2", "often"), ("3", "a"), ("4", "b"), ("5", "c")], "product_id string, product_name string")
    found = [[tuple(r) for r in kpis.top_names_by_distinct_orders(lines, orders, products, k).collect()] for k in (1, 2, 9)]
    assert found == [[("a", 3)], [("a", 3), ("b", 2)], [("a", 3), ("b", 2), ("often", 2)]]
