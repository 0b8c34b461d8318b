"""Data-quality checks on the silver layer.

Checks report and never stop a run or change data. Each is a single
aggregate or anti join over a silver table:

* null profiles: one pass of ``count(*)`` and ``count(col)`` per table;
* duplicate keys: a grouped count kept where above one;
* referential checks: ``left_anti`` joins, planned as anti joins (a left
  join with a null test would stay an outer join);
* row-count reconciliation: the raw count and the count of rows the cleaner
  keeps, from one pass over the raw table using the cleaner's own predicate.

The anti joins deduplicate the key side first, so a parent side that
repeats a key (one order id on thousands of lines, say) is collapsed by
map-side partial aggregation before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Checked columns and keys of each silver table, by short name.
NULL_CHECKED_COLUMNS: dict[str, list[str]] = {
    "aisles": ["aisle_id", "aisle"],
    "departments": ["department_id", "department"],
    "order_lines": ["order_id", "product_id"],
    "orders": ["order_id", "user_id"],
    "products": ["product_id", "product_name", "aisle_id", "department_id"],
}
KEY_COLUMNS: dict[str, list[str]] = {
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "order_lines": ["order_id", "product_id"],
    "orders": ["order_id"],
    "products": ["product_id"],
}
CHECK_ORDER = ["aisles", "departments", "order_lines", "orders", "products"]

# White space of every kind that Unicode knows.
WHITE_SPACE = r"[\x09-\x0D\x{85}\p{Z}]+"


def null_profile(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Rows (table_name, column_name, total_rows, non_null) from one aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("non_null"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return counts.select(F.lit(table_name).alias("table_name"), "total_rows", stacked.alias("s")).select(
        "table_name", F.col("s.column_name").alias("column_name"), "total_rows", F.col("s.non_null").alias("non_null")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, values, distinct values and, for text columns, characters over all values.

    Equal values are counted together before the shuffle, so a column with few
    values or a very common one costs little.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
    counted = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    is_text = {name: kind == "string" for name, kind in df.dtypes}
    every = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    characters = F.coalesce(F.sum(F.col("n") * F.length("value")), F.lit(0))
    return counted.unionByName(every).groupBy("column_name").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.when(F.col("column_name").isin([c for c in df.columns if is_text[c]]), characters).alias("characters"),
    ).select("table_name", "column_name", "row_count", "non_null", "distinct_values", "characters")


def key_text(keys: Sequence[str]) -> Column:
    """A key as text: the id itself, or composite ids joined by ':'."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws(":", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with ``cnt``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def duplicate_key_report(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows (table_name, key_value, cnt) for repeated keys of one table."""
    dups = duplicate_keys(df, keys)
    return dups.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "cnt")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The values a column takes, NULL included."""
    return df.select(col).distinct()


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key (a NULL key is an orphan)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str, alias: str) -> DataFrame:
    """One row: the number of child rows with no parent."""
    return orphans(child, parent, key).agg(F.count(F.lit(1)).alias(alias))


def reference_orphan_counts(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row: products whose aisle, and whose department, matches no row.

    Both lookups join distinct parent keys, so no product row is multiplied,
    and both counts come from one aggregate over the products.
    """
    aisle_keys = aisles.select(F.col("aisle_id").alias("_aisle_key")).distinct()
    dept_keys = departments.select(F.col("department_id").alias("_dept_key")).distinct()
    looked_up = products.join(aisle_keys, F.col("aisle_id") == F.col("_aisle_key"), "left").join(
        dept_keys, F.col("department_id") == F.col("_dept_key"), "left"
    )
    return looked_up.agg(
        F.count_if(F.col("_aisle_key").isNull()).alias("invalid_aisles"),
        F.count_if(F.col("_dept_key").isNull()).alias("invalid_departments"),
    )


def row_count_pair(raw: DataFrame, keep: Column, raw_filter: Column | None, table_name: str) -> DataFrame:
    """One row (table_name, bronze_count, silver_count) from a single pass.

    ``bronze_count`` counts raw rows (those passing ``raw_filter`` if given);
    ``silver_count`` counts rows the cleaner keeps, by its own predicate.
    """
    bronze = F.count(F.lit(1)) if raw_filter is None else F.count_if(raw_filter)
    return raw.agg(
        F.lit(table_name).alias("table_name"),
        bronze.alias("bronze_count"),
        F.count_if(keep).alias("silver_count"),
    )


def conflicting_names(products: DataFrame) -> DataFrame:
    """Product ids carrying more than one distinct name, with the sorted names."""
    pairs = products.select("product_id", "product_name").distinct()
    counted = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_names"))
    conflicted = pairs.join(counted.where(F.col("n_names") > 1), on="product_id", how="inner")
    return conflicted.groupBy("product_id", "n_names").agg(
        F.array_sort(F.collect_list("product_name")).alias("names")
    )


def name_collisions(products: DataFrame) -> DataFrame:
    """Product names held by more than one distinct product id."""
    pairs = products.select("product_name", "product_id").distinct()
    return pairs.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") > 1)


def sequence_gaps(orders: DataFrame) -> DataFrame:
    """Users whose order numbers are not exactly 1..k, each once (k = their rows).

    Numbers are exactly 1..k when there are k non-null values, all distinct,
    with minimum 1 and maximum k. Distinct values are counted by first
    deduplicating (user, number) pairs, so one aggregate per level suffices.
    """
    per_number = orders.groupBy("user_id", "order_number").agg(F.count(F.lit(1)).alias("rows"))
    per_user = per_number.groupBy("user_id").agg(
        F.sum("rows").alias("order_rows"),
        F.count("order_number").alias("distinct_numbers"),
        F.min("order_number").alias("min_number"),
        F.max("order_number").alias("max_number"),
        F.sum(F.when(F.col("order_number").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
    )
    exact = (
        (F.col("null_rows") == 0)
        & (F.col("distinct_numbers") == F.col("order_rows"))
        & (F.col("min_number") == 1)
        & (F.col("max_number") == F.col("order_rows"))
    )
    return per_user.where(~F.coalesce(exact, F.lit(False))).select(
        "user_id",
        F.col("order_rows").cast("long").alias("order_rows"),
        F.col("distinct_numbers").cast("long").alias("distinct_numbers"),
        F.col("max_number").cast("int").alias("max_number"),
    )


def folded(text: Column) -> Column:
    """``text`` in simple case folding: lower case, and letters such as the long s or the final sigma as their usual form."""
    lower = map(chr, range(0x80, 0x10000))
    apart = {c: c.casefold() for c in lower if c.lower() == c != c.casefold() and len(c.casefold()) == 1}
    return F.translate(F.lower(text), "".join(apart), "".join(apart.values()))


def text_anomalies(names: DataFrame, catalogue: str, name_col: str) -> DataFrame:
    """Distinct raw names that carry surrounding white space or collide after folding.

    ``norm`` is the name without leading and trailing white space of any kind,
    case-folded. A name is reported when it differs from its trimmed form, or when
    another distinct raw name of the same catalogue has the same norm.
    """
    trimmed = F.regexp_replace(F.col("raw_name"), rf"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    distinct_names = names.select(F.col(name_col).alias("raw_name")).distinct()
    with_norm = distinct_names.select("raw_name", trimmed.alias("trimmed"), folded(trimmed).alias("norm"))
    shared = with_norm.groupBy("norm").agg(F.count(F.lit(1)).alias("variants"))
    joined = with_norm.join(shared, on="norm", how="inner")
    return joined.where((F.col("raw_name") != F.col("trimmed")) | (F.col("variants") > 1)).select(
        F.lit(catalogue).alias("catalogue"), "raw_name", "norm"
    )
