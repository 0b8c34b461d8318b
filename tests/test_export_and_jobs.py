"""CSV export round trips, required columns and repeatable full refreshes."""

from __future__ import annotations

import pytest

from basketflow.plans import jobs
from basketflow.plans import queries as q
from basketflow.sources.raw import MissingColumnError, RawSources, load_sources
from tiny_tables import write_tiny_tables


@pytest.fixture(scope="module")
def tiny(spark, scratch):
    return write_tiny_tables(spark, str(scratch / "tiny_jobs"))


def test_missing_required_column_fails(spark, tiny):
    raw = load_sources(spark, tiny)
    broken = RawSources(**{**raw.as_dict(), "products": raw.products.drop("aisle_id")})
    with pytest.raises(MissingColumnError):
        jobs.ingest_bronze(spark, broken)


def test_full_refresh_is_repeatable(spark, tiny):
    first = sorted(tuple(r) for r in q.full_refresh_bronze_to_gold(spark, tiny).collect())
    current = spark.catalog.currentDatabase()
    second = sorted(tuple(r) for r in q.full_refresh_bronze_to_gold(spark, tiny).collect())
    assert first == second
    assert len(first) == 28
    assert spark.catalog.currentDatabase() == current
    counts = dict(first)
    assert counts["gold_fact_order_lines"] == 10
    assert counts["excel_validation_sample_co"] == 9


def test_refresh_after_a_stopped_run_matches_a_clean_run(spark, tiny):
    raw = load_sources(spark, tiny)
    # A run that stopped after bronze and silver, leaving those tables behind.
    spark.sql("CREATE DATABASE IF NOT EXISTS stopped_run")
    jobs.ingest_bronze(spark, raw, "stopped_run")
    jobs.build_silver(spark, jobs.stored_bronze(spark, "stopped_run"), "stopped_run")
    resumed = sorted(tuple(r) for r in jobs.full_refresh(spark, raw, "stopped_run").collect())
    clean = sorted(tuple(r) for r in jobs.full_refresh(spark, raw, "clean_run").collect())
    assert resumed == clean
    for table in ["gold_fact_order_lines", "gold_top_products_by_orders", jobs.SAMPLE_TABLE]:
        a = spark.table(f"stopped_run.{table}").collect()
        b = spark.table(f"clean_run.{table}").collect()
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert sorted(a, key=key) == sorted(b, key=key)
