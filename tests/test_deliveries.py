"""Later deliveries, next baskets and samples, with results worked out by hand."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from basketflow.operators.quality import column_profile, text_anomalies
from basketflow.plans import queries as q
from basketflow.sources.raw import RAW_SCHEMAS
from tiny_tables import write_tiny_tables

FIRST, SECOND = date(2024, 1, 8), date(2024, 1, 15)
# Made up for the tests: order 20 comes again with another hour, 31 is new, and 30 turns out not to be a prior order.
DELIVERIES = [
    (FIRST, "20", "2", "prior", "1", "0", "14", None),
    (FIRST, "31", "3", "prior", "2", "3", "10", "7.0"),
    (FIRST, None, "3", "prior", "9", "3", "10", "7.0"),
    (SECOND, "30", "3", "train", "1", "3", "23", None),
]
HELD_OUT = [(31, 100, 1, 0), (11, 200, 1, 1), (11, None, 2, 0)]


@pytest.fixture(scope="module")
def delivered(spark, scratch):
    folder = write_tiny_tables(spark, str(scratch / "delivered"))
    columns = ", ".join(f"{f.name} string" for f in RAW_SCHEMAS["shop_orders"])
    spark.createDataFrame(DELIVERIES, f"delivery_date date, {columns}").write.parquet(f"{folder}/order_deliveries.parquet")
    spark.createDataFrame(HELD_OUT, RAW_SCHEMAS["order_lines"]).write.parquet(f"{folder}/held_out_lines.parquet")
    return folder


def test_reorder_intervals(spark, delivered):
    found = {tuple(r) for r in q.reorder_interval_per_product(spark, delivered).collect()}
    assert found == {("100", 1, 3.0), ("200", 1, 10.0), ("101", 1, 31.0)}


def test_preview(spark, delivered):
    rows = q.preview_tables(spark, delivered).collect()
    shown = {(r.table_name, r.row_no): r.fields for r in rows}
    assert len(shown) == len(rows)
    assert len({r.table_name for r in rows}) == 9
    assert sorted(n for table, n in shown if table == "bronze_orders") == [1, 2, 3, 4, 5]
    assert sorted(shown[("silver_aisles", n)] for n in (1, 2)) == [["1", "fruit"], ["2", "yogurt"]]


def test_text_anomalies_know_every_white_space_and_sigma(spark):
    names = [" Tea", "tea", "ΟΔΟΣ", "οδοσ", "plain"]
    found = text_anomalies(spark.createDataFrame([(n,) for n in names], "name string"), "made up", "name")
    assert {(r.raw_name, r.norm) for r in found.collect()} == {(" Tea", "tea"), ("tea", "tea"), ("ΟΔΟΣ", "οδοσ"), ("οδοσ", "οδοσ")}


def test_column_profile(spark):
    rows = [("é", 1), ("é", None), ("", 1), (None, 2)]
    table = spark.createDataFrame(rows, "word string, n int")
    assert {tuple(r) for r in column_profile(table, "t").collect()} == {("t", "word", 4, 3, 2, 2), ("t", "n", 4, 3, 2, None)}
    assert {tuple(r) for r in column_profile(table.limit(0), "t").collect()} == {("t", "word", 0, 0, 0, 0), ("t", "n", 0, 0, 0, None)}
