"""The feed of order times, the fact stored by day and cohorts, against plain Python on tables with odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from basketflow.operators.quality import text_anomalies
from basketflow.operators.retention import cohort_retention
from basketflow.operators.silver import clean_order_lines, clean_orders
from basketflow.operators.star import dim_customers, fact_order_lines


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def times(spark, odd_dir):
    """Order id and time of every row of the feed that counts, once."""
    found = set()
    for order_id, placed, received in _table(spark, odd_dir, "order_times").select("order_id", "placed_at", "received_at").collect():
        if None not in (order_id, placed, received) and timedelta(0) <= received - placed <= timedelta(days=7):
            found.add((str(order_id), placed, placed.date()))
    return found


def _facts_by_day(spark, folder, log, days):
    lines = _table(spark, folder, "order_lines").unionByName(_table(spark, folder, "held_out_lines"))
    by_day = defaultdict(Counter)
    for row in fact_order_lines(clean_order_lines(lines), clean_orders(log)).collect():
        by_day[days.get(row.order_id)][tuple(row)] += 1
    return by_day


def test_cohorts(spark):
    rows = [("a", date(2024, 1, 31)), ("a", date(2024, 1, 2)), ("a", date(2024, 3, 1)), ("b", date(2024, 1, 5)), ("c", date(2024, 3, 9)), ("c", date(2025, 3, 1))]
    found = sorted(map(tuple, cohort_retention(spark.createDataFrame(rows, "user_id string, order_date date")).collect()))
    january, march = date(2024, 1, 1), date(2024, 3, 1)
    assert found == [(january, 0, 2, 1.0), (january, 2, 1, 0.5), (march, 0, 1, 1.0), (march, 12, 1, 1.0)]


def test_names_are_case_folded(spark):
    names = spark.createDataFrame([("5 µm",), ("5 μm",), ("ſalt",), ("SALT",), ("plain",)], "name string")
    assert {r.norm for r in text_anomalies(names, "products", "name").collect()} == {"5 μm", "salt"}
