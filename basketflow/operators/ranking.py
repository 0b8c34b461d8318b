"""Sorting, top-k and top-n-per-group with a total, repeatable order.

Ties are always broken by the group key, ascending with NULL last, so that
ranked results do not depend on partitioning. ``top_k`` keeps ``limit``
directly after ``orderBy`` so Spark plans it as ``TakeOrderedAndProject``: a
per-partition top-k and one small merge, never a full sort.

``top_n_per_group`` ranks within groups in two stages. A hot group (one
department holding a third of all rows, say) would otherwise land in one
window task; here rows are first spread over ``spread`` sub-groups by a
hash of the ranking key, each sub-group keeps its own top ``n`` (the global
top ``n`` is among them), and only those survivors are ranked per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(measure: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in ties]


def sort_by_measure(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """Largest ``measure`` first, ties by ``ties`` ascending, NULL last."""
    return df.orderBy(*_order_cols(measure, ties))


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (all rows if fewer)."""
    return sort_by_measure(df, measure, ties).limit(k)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_spec: Sequence[tuple[str, bool]],
    n: int,
    rank_col: str = "rank",
    spread: int = 16,
) -> DataFrame:
    """Rows ranked 1..n within each group.

    ``order_spec`` lists ``(column, descending)`` pairs; ascending columns
    sort NULL last, descending ones NULL first. The columns must make the
    order total within a group so ranks are unique and repeatable. The
    spreading salt is a hash of those columns, so the result does not
    depend on partitioning.
    """
    order_cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order_spec]
    if spread > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c, _ in order_spec]), F.lit(spread))
        w1 = Window.partitionBy(*group_cols, "_spread").orderBy(*order_cols)
        df = (
            df.withColumn("_spread", salt)
            .withColumn("_local_rank", F.row_number().over(w1))
            .where(F.col("_local_rank") <= n)
            .drop("_local_rank", "_spread")
        )
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
