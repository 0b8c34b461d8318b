"""Label expressions for order gaps, weekdays, hours and customer segments.

Each label set is a plain list of (low, high, labels...) bands with
inclusive bounds, turned into one ``CASE WHEN`` expression. Callers can pass
their own bands; the defaults below are the business definitions. The
expressions are built as SQL text over a column name and returned as
``Column``s, so each label is one native Catalyst expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow.functions.parsing import ident, lenient_int_sql

# Gap buckets in days (inclusive bounds, ASCII hyphens):
# (low, high, reorder_cycle label, reorder_tooltip label).
REORDER_CYCLE_BANDS: list[tuple[int, int, str, str]] = [
    (0, 3, "0-3 days", "Immediate reorder"),
    (4, 7, "4-7 days", "Weekly cycle"),
    (8, 14, "8-14 days", "Bi-weekly"),
    (15, 21, "15-21 days", "Occasional"),
    (22, 30, "22-30 days", "Monthly"),
]
# Labels for a NULL gap, i.e. a customer's first order.
FIRST_ORDER_CYCLE = "First order"
FIRST_ORDER_TOOLTIP = "No prior order"

# Weekday labels for 0..6, Sunday first.
DAY_LABELS: list[str] = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
UNKNOWN = "Unknown"

# Customer segments by prior-order count (inclusive bounds, en dashes U+2013):
# (low, high, customer_segment, segment_sort, segment_description).
# The last band is the catch-all for every other count.
SEGMENT_BANDS: list[tuple[int, int, str, int, str]] = [
    (1, 2, "First-time (1–2)", 0, "First-time customers with only 1–2 orders"),
    (3, 5, "New (3–5)", 1, "Customers starting to repeat purchases"),
    (6, 10, "Growing (6–10)", 2, "Customers becoming loyal with consistent ordering"),
    (11, 20, "Regular (11–20)", 3, "Highly engaged customers with frequent purchases"),
]
SEGMENT_OTHERWISE: tuple[str, int, str] = (
    "Power Users (20+)",
    4,
    "Top customers with very high order activity",
)


def literal(value) -> str:
    """A Python string or int as SQL literal text."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def banded_sql(value_sql: str, bands: Sequence[tuple], pick: int, null_label=None, otherwise=None) -> str:
    """``CASE WHEN`` text mapping inclusive (low, high) bands to ``band[pick]``."""
    parts = ["CASE"]
    if null_label is not None:
        parts.append(f"WHEN {value_sql} IS NULL THEN {literal(null_label)}")
    for band in bands:
        parts.append(f"WHEN {value_sql} BETWEEN {int(band[0])} AND {int(band[1])} THEN {literal(band[pick])}")
    if otherwise is not None:
        parts.append(f"ELSE {literal(otherwise)}")
    parts.append("END")
    return " ".join(parts)


def reorder_cycle(days: str, bands=REORDER_CYCLE_BANDS) -> Column:
    """Gap bucket label; NULL gap is a first order, out-of-range gaps get NULL."""
    return F.expr(banded_sql(ident(days), bands, 2, null_label=FIRST_ORDER_CYCLE))


def reorder_tooltip(days: str, bands=REORDER_CYCLE_BANDS) -> Column:
    """Descriptive gap bucket label, same buckets as ``reorder_cycle``."""
    return F.expr(banded_sql(ident(days), bands, 3, null_label=FIRST_ORDER_TOOLTIP))


def _day_case(number_sql: str, labels) -> str:
    cases = " ".join(f"WHEN {i} THEN {literal(label)}" for i, label in enumerate(labels))
    return f"CASE {number_sql} {cases} ELSE {literal(UNKNOWN)} END"


def day_label(dow_text: str, labels=DAY_LABELS) -> Column:
    """Weekday label from weekday text (0 is Sunday); anything else is Unknown."""
    return F.expr(_day_case(lenient_int_sql(dow_text), labels))


def day_label_of_number(dow_number: str, labels=DAY_LABELS) -> Column:
    """Weekday label from an already parsed weekday number (0 is Sunday)."""
    return F.expr(_day_case(ident(dow_number), labels))


def hour_label(hour: str) -> Column:
    """12-hour clock label without padding: 0 -> '12 AM', 13 -> '1 PM'."""
    h = ident(hour)
    return F.expr(
        f"CASE WHEN {h} = 0 THEN '12 AM' "
        f"WHEN {h} BETWEEN 1 AND 11 THEN concat(CAST({h} AS STRING), ' AM') "
        f"WHEN {h} = 12 THEN '12 PM' "
        f"WHEN {h} BETWEEN 13 AND 23 THEN concat(CAST({h} - 12 AS STRING), ' PM') "
        f"ELSE {literal(UNKNOWN)} END"
    )


def segment_label(count: str, bands=SEGMENT_BANDS, otherwise=SEGMENT_OTHERWISE) -> Column:
    return F.expr(banded_sql(ident(count), bands, 2, otherwise=otherwise[0]))


def segment_sort(count: str, bands=SEGMENT_BANDS, otherwise=SEGMENT_OTHERWISE) -> Column:
    return F.expr(f"CAST({banded_sql(ident(count), bands, 3, otherwise=otherwise[1])} AS INT)")


def segment_description(count: str, bands=SEGMENT_BANDS, otherwise=SEGMENT_OTHERWISE) -> Column:
    return F.expr(banded_sql(ident(count), bands, 4, otherwise=otherwise[2]))
