"""Silver layer: cleaned, typed and labelled tables, and the rows they reject.

Each cleaner is one ``where`` plus one ``select`` over its raw table: a
narrow transformation with no shuffle, whose null tests reach the Parquet
scan as pushed filters. Cleaners never trim, case-fold or deduplicate; ids
stay text, so ``'012'`` and ``'12'`` are different ids. The quarantine
functions return exactly the rows a cleaner drops, with the reason, so that
kept plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.labels import day_label_of_number, hour_label, reorder_cycle, reorder_tooltip
from basketflow.functions.parsing import lenient_int

PRIOR = "prior"

PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_id", "department_id"]
ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Keep predicates, shared by the cleaners, the quarantine lists and the
# row-count reconciliation so that all three agree by construction.
def keeps_aisle() -> Column:
    return _all_present(["aisle_id", "aisle"])


def keeps_department() -> Column:
    return _all_present(["department_id", "department"])


def keeps_product(required: list[str] = PRODUCT_COLUMNS) -> Column:
    return _all_present(required)


def keeps_line() -> Column:
    return _all_present(["order_id", "product_id"])


def is_prior(eval_set: str = PRIOR) -> Column:
    return F.col("eval_set").isNotNull() & (F.col("eval_set") == F.lit(eval_set))


def keeps_order(eval_set: str = PRIOR) -> Column:
    return is_prior(eval_set) & _all_present(["order_id", "user_id"])


def filter_prior_orders(bronze: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Raw orders of ``eval_set`` (exact text) that have an order id and a user id."""
    return bronze.where(keeps_order(eval_set))


def clean_aisles(bronze: DataFrame) -> DataFrame:
    """Aisles with both id and name present, copied unchanged as text."""
    return bronze.where(keeps_aisle()).select(
        F.col("aisle_id").cast("string").alias("aisle_id"), F.col("aisle").cast("string").alias("aisle")
    )


def clean_departments(bronze: DataFrame) -> DataFrame:
    """Departments with both id and name present, copied unchanged as text."""
    return bronze.where(keeps_department()).select(
        F.col("department_id").cast("string").alias("department_id"),
        F.col("department").cast("string").alias("department"),
    )


def clean_products(bronze: DataFrame, required: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Products with every required column present; all four columns as text."""
    return bronze.where(keeps_product(required)).select(
        *[F.col(c).cast("string").alias(c) for c in PRODUCT_COLUMNS]
    )


def clean_order_lines(bronze: DataFrame) -> DataFrame:
    """Lines with an order id and a product id; ids become plain decimal text."""
    return bronze.where(keeps_line()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("add_to_cart_order").cast("int").alias("add_to_cart_order"),
        F.col("reordered").cast("int").alias("reordered"),
    )


def clean_orders(bronze: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Valid orders of ``eval_set`` with lenient numbers and derived labels.

    Numbers are parsed with ``lenient_int``; the gap gives the reorder-cycle
    and tooltip labels, the weekday text the day label, and the hour the
    12-hour label. Labels are computed once per order, before any join.
    Each field is parsed once in a first projection; the labels read the
    parsed numbers, so a label with many branches never re-parses its text.
    """
    parsed = filter_prior_orders(bronze, eval_set).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("user_id").cast("string").alias("user_id"),
        lenient_int("order_number").alias("order_number"),
        lenient_int("days_since_prior_order").alias("days_since_prior_order"),
        F.col("order_dow").cast("string").alias("order_dow"),
        lenient_int("order_dow").alias("_dow_number"),
        lenient_int("order_hour_of_day").alias("order_hour_of_day"),
    )
    return parsed.select(
        "order_id",
        "user_id",
        "order_number",
        "days_since_prior_order",
        reorder_cycle("days_since_prior_order").alias("reorder_cycle"),
        reorder_tooltip("days_since_prior_order").alias("reorder_tooltip"),
        "order_dow",
        day_label_of_number("_dow_number").alias("order_day"),
        "order_hour_of_day",
        hour_label("order_hour_of_day").alias("order_hour_am_pm"),
    )


def _first_null_reason(cols: list[str]) -> Column:
    expr = None
    for c in cols:
        cond = F.col(c).isNull()
        label = F.lit(f"null_{c}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rejected_order_lines(bronze: DataFrame) -> DataFrame:
    """Raw lines dropped by ``clean_order_lines``, unchanged, with the reason."""
    return bronze.where(~keeps_line()).select(
        *LINE_COLUMNS, _first_null_reason(["order_id", "product_id"]).alias("reject_reason")
    )


def rejected_products(bronze: DataFrame, required: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Raw products dropped by ``clean_products``, unchanged, with the first null column."""
    return bronze.where(~keeps_product(required)).select(
        *PRODUCT_COLUMNS, _first_null_reason(required).alias("reject_reason")
    )


def rejected_orders(bronze: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Raw orders dropped by ``clean_orders``, unchanged, with the first reason."""
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .otherwise(F.lit("not_prior"))
    )
    return bronze.where(~keeps_order(eval_set)).select(*ORDER_COLUMNS, reason.alias("reject_reason"))


def parse_failures(bronze: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Kept orders whose numeric text fails to parse or falls outside its range.

    One row per kept order and failing field; NULL raw text is never
    reported, and a fraction such as ``'7.9'`` is not a failure.
    """
    ranges = {
        "order_number": (1, None),
        "order_dow": (0, 6),
        "order_hour_of_day": (0, 23),
        "days_since_prior_order": (0, 30),
    }
    checks = []
    for field, (low, high) in ranges.items():
        n = lenient_int(field)
        bad = n.isNull() | (n < low)
        if high is not None:
            bad = bad | (n > high)
        checks.append(
            F.when(F.col(field).isNotNull() & bad, F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value")))
        )
    kept = bronze.where(keeps_order(eval_set))
    exploded = kept.select("order_id", "user_id", F.explode(F.array(*checks)).alias("f"))
    return exploded.where(F.col("f").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("f.field").alias("field"),
        F.col("f.raw_value").alias("raw_value"),
    )
