"""Stored tables and exports while others read them, and refreshes that are stopped or meet failing checks."""

from __future__ import annotations

from threading import Event, Thread

import pytest

from basketflow.operators import kpis
from basketflow.plans import jobs
from basketflow.plans import queries as q
from basketflow.sources import catalog
from basketflow.sources.files import exists, read_text, stored_copy, write_text
from basketflow.sources.raw import load_sources
from tiny_tables import write_tiny_tables


@pytest.fixture(scope="module")
def tiny(spark, scratch):
    return write_tiny_tables(spark, str(scratch / "tiny_stored"))


def test_readers_always_find_a_whole_table(spark):
    catalog.replace_table(spark.range(10), "always_there")
    done, found, errors = Event(), set(), []

    def read():
        while not done.is_set():
            try:
                found.add(catalog.scan_table(spark, "always_there").count())
            except Exception as error:
                errors.append(error)

    reader = Thread(target=read)
    reader.start()
    for _ in range(8):
        catalog.replace_table(spark.range(10), "always_there")
    done.set()
    reader.join()
    assert found == {10} and not errors


def test_new_columns_and_old_versions(spark, monkeypatch):
    first = catalog.replace_table(spark.range(3), "changing").inputFiles()[0].rsplit("/", 1)[0]
    catalog.replace_table(spark.range(4).selectExpr("id", "id as more"), "changing")
    assert catalog.scan_table(spark, "changing").columns == ["id", "more"] and exists(spark, first)
    monkeypatch.setattr(catalog, "KEEP_SECONDS", 0)
    catalog.replace_table(spark.range(5), "changing")
    assert catalog.scan_table(spark, "changing").count() == 5 and not exists(spark, first)


def test_copies_go_and_texts_are_replaced(spark, scratch):
    with stored_copy(spark.range(7), "numbers") as copy:
        folder = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert copy.count() == 7 and exists(spark, folder)
    assert not exists(spark, folder)
    write_text(spark, f"{scratch}/note", "one")
    write_text(spark, f"{scratch}/note", "two\nlines")
    assert read_text(spark, f"{scratch}/note") == "two\nlines"


def test_kpis_of_order_totals_equal_those_of_the_fact(spark, odd_dir):
    fact = q.fact_order_lines(spark, odd_dir)
    totals = kpis.order_totals(fact)
    pairs = [
        (kpis.total_orders(fact), kpis.total_orders(totals)),
        (kpis.total_customers(fact), kpis.total_customers(totals)),
        (kpis.reorder_rate(fact), kpis.reorder_rate_of_totals(totals)),
        (kpis.avg_days_reorder_cycle(fact), kpis.avg_days_reorder_cycle_of_totals(totals)),
        (kpis.orders_by_day_of_week(fact), kpis.orders_by_day_of_week(totals)),
        (kpis.orders_by_hour_of_day(fact), kpis.orders_by_hour_of_day(totals)),
        (kpis.orders_by_reorder_cycle(fact), kpis.lines_by_reorder_cycle_of_totals(totals)),
    ]
    for direct, summed in pairs:
        assert direct.collect() == summed.collect()


def test_failing_checks_do_not_stop_a_refresh(spark, tiny, monkeypatch):
    def fail(layers):
        raise RuntimeError("made to fail by the test")

    monkeypatch.setattr(jobs, "quality_summary", fail)
    assert jobs.full_refresh(spark, load_sources(spark, tiny), "failing_checks").count() == 28


def test_a_stopped_run_goes_on_after_its_last_step(spark, tiny, monkeypatch):
    raw = load_sources(spark, tiny)
    ingested, build_kpis = [], jobs.build_kpis
    ingest = jobs.ingest_bronze
    monkeypatch.setattr(jobs, "ingest_bronze", lambda *args: ingested.append(1) or ingest(*args))
    monkeypatch.setattr(jobs, "build_kpis", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.full_refresh(spark, raw, "resumed", run_id="monday")
    monkeypatch.setattr(jobs, "build_kpis", build_kpis)
    resumed = sorted(map(tuple, jobs.full_refresh(spark, raw, "resumed", run_id="monday").collect()))
    assert ingested == [1]
    assert resumed == sorted(map(tuple, jobs.full_refresh(spark, raw, "whole").collect()))
