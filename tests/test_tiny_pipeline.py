"""End-to-end results on the tiny hand-checkable tables."""

from __future__ import annotations

import pytest

from basketflow.plans import queries as q
from tiny_tables import write_tiny_tables


@pytest.fixture(scope="module")
def tiny(spark, scratch):
    return write_tiny_tables(spark, str(scratch / "tiny"))


def scalar(df):
    return df.first()[0]


def test_row_count_reconciliation(spark, tiny):
    rows = {r.table_name: (r.bronze_count, r.silver_count) for r in q.row_count_reconciliation(spark, tiny).collect()}
    assert rows == {
        "aisles": (4, 2),
        "departments": (3, 2),
        "products": (5, 4),
        "order_lines": (12, 11),
        "orders": (7, 6),
    }


def test_quarantine_plus_silver_is_input(spark, tiny):
    assert q.quarantine_rejected_order_lines(spark, tiny).count() + q.silver_order_lines(spark, tiny).count() == 12
    assert q.quarantine_rejected_orders(spark, tiny).count() + q.silver_orders(spark, tiny).count() == 8
    reasons = {r.order_id: r.reject_reason for r in q.quarantine_rejected_orders(spark, tiny).collect()}
    assert reasons == {"11": "not_prior", "40": "null_user_id"}
    assert [r.reject_reason for r in q.quarantine_rejected_products(spark, tiny).collect()] == ["null_product_name"]


def test_duplicate_line_keys_survive_cleaning(spark, tiny):
    dups = [(r.table_name, r.key_value, r.cnt) for r in q.duplicate_keys_silver(spark, tiny).collect()]
    assert dups == [("silver_order_lines", "100:200", 2)]


def test_fact_and_dimensions(spark, tiny):
    assert q.fact_order_lines(spark, tiny).count() == 10
    products = {r.product_id: (r.aisle_name, r.department_name) for r in q.dim_products(spark, tiny).collect()}
    assert products["300"] == ("Unknown", "Unknown")
    assert len(products) == 4
    customers = {r.user_id: r for r in q.dim_customers(spark, tiny).collect()}
    assert (customers["1"].total_orders, customers["1"].first_order_id, customers["1"].last_order_id) == (3, "10", "9")
    chrono = {r.user_id: r for r in q.customer_order_stats_chronological(spark, tiny).collect()}
    assert (chrono["1"].first_order_id, chrono["1"].last_order_id) == ("9", "100")


def test_orphans(spark, tiny):
    assert [r.product_id for r in q.orphan_products_missing_aisle(spark, tiny).collect()] == ["300"]
    counts = q.orphan_product_counts(spark, tiny).first()
    assert (counts.invalid_aisles, counts.invalid_departments) == (1, 1)
    assert [r.order_id for r in q.order_lines_without_order(spark, tiny).collect()] == ["11"]
    assert [r.order_id for r in q.orders_without_lines(spark, tiny).collect()] == ["30"]


def test_scalar_kpis(spark, tiny):
    assert scalar(q.kpi_total_orders(spark, tiny)) == 5
    assert scalar(q.kpi_total_customers(spark, tiny)) == 2
    assert scalar(q.kpi_avg_orders_per_customer(spark, tiny)) == 2.0
    assert scalar(q.kpi_pct_repeat_customers(spark, tiny)) == 66.67
    assert scalar(q.kpi_reorder_rate(spark, tiny)) == 40.0
    assert scalar(q.kpi_avg_days_between_orders(spark, tiny)) == 13.67
    assert scalar(q.kpi_avg_days_reorder_cycle(spark, tiny)) == 12.0


def test_grouped_kpis(spark, tiny):
    days = [(r.order_day, r.total_orders) for r in q.kpi_orders_by_day_of_week(spark, tiny).collect()]
    assert days == [("Sun", 2), ("Mon", 1), ("Sat", 1), ("Unknown", 1)]
    hours = [(r["24hr_clock"], r.am_pm, r.total_orders) for r in q.kpi_orders_by_hour_of_day(spark, tiny).collect()]
    assert hours == [(0, "12 AM", 1), (11, "11 AM", 1), (12, "12 PM", 1), (13, "1 PM", 1), (24, "Unknown", 1)]
    segments = [(r.customer_segment, r.total_customers) for r in q.kpi_customers_by_segment(spark, tiny).collect()]
    assert segments == [("First-time (1–2)", 1), ("New (3–5)", 1)]
    cycles = [(r.reorder_cycle_label, r.total_orders) for r in q.kpi_lines_by_reorder_cycle(spark, tiny).collect()]
    assert cycles == [("4-7 days", 3), ("First order", 3), ("0-3 days", 2), (None, 2)]
    top = [(r.product_name, r.total_orders) for r in q.kpi_top_products(spark, tiny).collect()]
    assert top == [("Banana", 5), ('Yogurt 5" cup, plain', 3), ("Tape", 1)]
    depts = [(r.department_name, r.total_orders) for r in q.kpi_top_departments(spark, tiny).collect()]
    assert depts == [("produce", 5), ("dairy", 3), ("Unknown", 1)]


def test_reconcile_flags_every_mismatch(spark, tiny):
    rows = {(r.metric, r.expected): r for r in q.reconcile_kpi_summary(spark, tiny).collect()}
    assert rows[("total_orders", 5.0)].ok is True
    assert rows[("reorder_rate", 40.004)].ok is True
    assert rows[("Reorder_Rate", 40.0)].ok is False and rows[("Reorder_Rate", 40.0)].actual is None
    assert rows[("avg_days_between_orders", None)].ok is False
    assert rows[("basket_value", 12.5)].ok is False
    assert rows[("total_customers", None)].ok is False
    assert sum(1 for m, _ in rows if m == "total_orders") == 1


def test_invariants(spark, tiny):
    total = scalar(q.kpi_total_orders(spark, tiny))
    fact_rows = q.fact_order_lines(spark, tiny).count()
    assert sum(r.total_orders for r in q.kpi_lines_by_reorder_cycle(spark, tiny).collect()) == fact_rows
    assert sum(r.orders for r in q.basket_size_distribution(spark, tiny).collect()) == total
    assert sum(r.basket_size * r.orders for r in q.basket_size_distribution(spark, tiny).collect()) == fact_rows
    rollup = q.department_aisle_rollup(spark, tiny).collect()
    assert [r.lines for r in rollup if r.level == 2] == [sum(r.lines for r in rollup if r.level == 1)]
    curve = [r.customers for r in q.order_number_retention_curve(spark, tiny).orderBy("order_k").collect()]
    assert curve == [3, 2, 1]
