"""Composition of the silver-layer quality checks.

The checks themselves live in ``basketflow.operators.quality``; this module
applies them to the five silver tables and gathers the results into one
report of (check_table, check_name, value) rows. Every part is a small
aggregate, and the parts are unioned, never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators import quality, silver
from basketflow.plans.layers import Medallion


def silver_by_short_name(m: Medallion) -> dict[str, DataFrame]:
    return {
        "aisles": m.silver_aisles,
        "departments": m.silver_departments,
        "order_lines": m.silver_order_lines,
        "orders": m.silver_orders,
        "products": m.silver_products,
    }


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconciliation(m: Medallion, tables: Sequence[str] = quality.CHECK_ORDER) -> DataFrame:
    raw = m.raw
    pairs = {
        "aisles": (raw.aisles, silver.keeps_aisle(), None),
        "departments": (raw.departments, silver.keeps_department(), None),
        "order_lines": (raw.order_lines, silver.keeps_line(), None),
        "orders": (raw.shop_orders, silver.keeps_order(), silver.is_prior()),
        "products": (raw.products, silver.keeps_product(), None),
    }
    return union_all([quality.row_count_pair(*pairs[t], t) for t in tables])


def orphan_counts(m: Medallion) -> DataFrame:
    return quality.reference_orphan_counts(m.silver_products, m.silver_aisles, m.silver_departments)


def quality_summary(m: Medallion, tables: Sequence[str] = quality.CHECK_ORDER) -> DataFrame:
    """All silver checks of ``tables`` as (check_table, check_name, value) rows."""
    cleaned = silver_by_short_name(m)
    parts = []
    for t in tables:
        df = cleaned[t]
        cols = quality.NULL_CHECKED_COLUMNS[t]
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[(F.count(F.lit(1)) - F.count(F.col(c))).alias(f"null_{c}") for c in cols],
        )
        parts.append(counts.unpivot([], counts.columns, "check_name", "value").withColumn("check_table", F.lit(t)))
        dups = quality.duplicate_keys(df, quality.KEY_COLUMNS[t]).agg(F.count(F.lit(1)).alias("duplicate_keys"))
        parts.append(dups.unpivot([], ["duplicate_keys"], "check_name", "value").withColumn("check_table", F.lit(t)))
    recon = reconciliation(m, tables)
    parts.append(
        recon.unpivot(["table_name"], ["bronze_count", "silver_count"], "check_name", "value").withColumnRenamed(
            "table_name", "check_table"
        )
    )
    if "order_lines" in tables:
        flags = quality.distinct_values(m.silver_order_lines, "reordered").agg(
            F.count(F.lit(1)).alias("reorder_flag_values")
        )
        parts.append(
            flags.unpivot([], ["reorder_flag_values"], "check_name", "value").withColumn("check_table", F.lit("order_lines"))
        )
    if "products" in tables:
        invalid = quality.orphan_count(m.silver_products, m.silver_aisles, "aisle_id", "invalid_aisles")
        parts.append(
            invalid.unpivot([], ["invalid_aisles"], "check_name", "value").withColumn("check_table", F.lit("products"))
        )
    unioned = union_all([p.select("check_table", "check_name", F.col("value").cast("long").alias("value")) for p in parts])
    return unioned
