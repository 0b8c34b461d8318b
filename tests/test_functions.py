"""Boundary tests for number parsing, labels and exact rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from basketflow.functions.labels import day_label, hour_label, reorder_cycle, reorder_tooltip, segment_description, segment_label, segment_sort
from basketflow.functions.measures import round_ratio
from basketflow.functions.parsing import lenient_int

PARSE_CASES = [
    ("7.0", 7),
    ("7.9", 7),
    ("-0.5", 0),
    ("-7.9", -7),
    ("1e1", 10),
    (" 7.0", 7),
    ("03", 3),
    ("3.", 3),
    (".5", 0),
    ("+4", 4),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("-2147483649", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e10", None),
    ("abc", None),
    ("", None),
    ("0x10", None),
    ("7d", None),
    ("1e400", None),
    (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    got = [r.n for r in df.select(lenient_int("t").alias("n")).collect()]
    assert got == [n for _, n in PARSE_CASES]


def test_gap_buckets(spark):
    gaps = [None, -1, 0, 3, 4, 7, 8, 14, 15, 21, 22, 30, 31]
    expected = [
        ("First order", "No prior order"),
        (None, None),
        ("0-3 days", "Immediate reorder"),
        ("0-3 days", "Immediate reorder"),
        ("4-7 days", "Weekly cycle"),
        ("4-7 days", "Weekly cycle"),
        ("8-14 days", "Bi-weekly"),
        ("8-14 days", "Bi-weekly"),
        ("15-21 days", "Occasional"),
        ("15-21 days", "Occasional"),
        ("22-30 days", "Monthly"),
        ("22-30 days", "Monthly"),
        (None, None),
    ]
    df = spark.createDataFrame([(g,) for g in gaps], "g int")
    got = [(r.c, r.t) for r in df.select(reorder_cycle("g").alias("c"), reorder_tooltip("g").alias("t")).collect()]
    assert got == expected


def test_day_labels(spark):
    cases = [(None, "Unknown"), ("-1", "Unknown"), ("0", "Sun"), ("1", "Mon"), ("2", "Tue"), ("3", "Wed"),
             ("4", "Thu"), ("5", "Fri"), ("6", "Sat"), ("7", "Unknown"), ("03", "Wed"), ("3.0", "Wed"),
             ("x", "Unknown")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    assert [r.l for r in df.select(day_label("d").alias("l")).collect()] == [label for _, label in cases]


def test_hour_labels(spark):
    cases = [(None, "Unknown"), (-1, "Unknown"), (0, "12 AM"), (1, "1 AM"), (11, "11 AM"), (12, "12 PM"),
             (13, "1 PM"), (23, "11 PM"), (24, "Unknown")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "h int")
    assert [r.l for r in df.select(hour_label("h").alias("l")).collect()] == [label for _, label in cases]


def test_segments(spark):
    counts = [1, 2, 3, 5, 6, 10, 11, 20, 21]
    sorts = [0, 0, 1, 1, 2, 2, 3, 3, 4]
    df = spark.createDataFrame([(c,) for c in counts], "c long")
    rows = df.select(segment_label("c").alias("s"), segment_sort("c").alias("o"), segment_description("c").alias("d")).collect()
    assert [r.o for r in rows] == sorts
    assert rows[0].s == "First-time (1–2)" and "–" in rows[0].s
    assert rows[-1].s == "Power Users (20+)"
    assert rows[2].d == "Customers starting to repeat purchases"


@pytest.mark.parametrize("scale", [1, 100])
def test_round_ratio_matches_decimal_half_up(spark, scale):
    pairs = [(1005, 1000), (1, 3), (2, 3), (-1005, 1000), (0, 7), (123456789, 1000), (5, 0), (None, 4), (41, 3), (7, 16)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_ratio("n", "d", scale=scale).alias("v")).collect()]
    for (n, d), v in zip(pairs, got):
        if n is None or d == 0:
            assert v is None
            continue
        exact = (Decimal(n) * scale / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert v == float(exact), (n, d, v, exact)


def test_round_ratio_of_aggregates(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (1,)], "r int")
    row = df.agg(round_ratio(F.sum("r"), F.count("r"), scale=100).alias("v")).first()
    assert row.v == 66.67
