"""Raw source tables: schemas, required columns and readers.

The raw layer is the data as delivered: catalogue and order log as text,
order lines with integer columns, and a small hand-typed KPI summary. A
source may carry extra columns; a missing required column fails the load,
because every later layer depends on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.sources.export import CSV_OPTIONS, EMPTY_MARKER

S = T.StringType()

# Required columns and their raw types, per source.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "aisles": T.StructType([T.StructField("aisle_id", S), T.StructField("aisle", S)]),
    "departments": T.StructType([T.StructField("department_id", S), T.StructField("department", S)]),
    "products": T.StructType(
        [
            T.StructField("product_id", S),
            T.StructField("product_name", S),
            T.StructField("aisle_id", S),
            T.StructField("department_id", S),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", S),
            T.StructField("user_id", S),
            T.StructField("eval_set", S),
            T.StructField("order_number", S),
            T.StructField("order_dow", S),
            T.StructField("order_hour_of_day", S),
            T.StructField("days_since_prior_order", S),
        ]
    ),
    "order_lines": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("add_to_cart_order", T.IntegerType()),
            T.StructField("reordered", T.IntegerType()),
        ]
    ),
    "kpi_expected": T.StructType([T.StructField("metric", S), T.StructField("value", T.DoubleType())]),
}

SOURCE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)


class MissingColumnError(ValueError):
    """A source lacks a column that the pipeline requires."""


def require_columns(df: DataFrame, source: str) -> DataFrame:
    """Fail when ``df`` lacks a required column of ``source``; else return it."""
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in RAW_SCHEMAS[source].fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"source {source!r} lacks required column(s) {missing}")
    return df


def read_parquet_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read ``<data_dir>/<source>.parquet`` and check its required columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{source}.parquet")
    return require_columns(df, source)


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a headed CSV file with every column as text, exactly as delivered.

    An empty field is NULL and ``""`` is an empty text. Quotes inside quoted
    fields are doubled. Large files are read in parts by many tasks; a file
    whose fields hold line breaks needs ``multiLine=True``, which reads each
    file in one task. Callers can override any other option too.
    """
    settings = CSV_OPTIONS | {"multiLine": "false", "emptyValue": EMPTY_MARKER}
    df = spark.read.options(**settings).options(**{k: str(v) for k, v in options.items()}).csv(path)
    return df.select(*(F.when(F.col(f"`{c}`") == EMPTY_MARKER, "").otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns))


def read_csv_typed(spark: SparkSession, path: str, source: str, **options) -> DataFrame:
    """Read a headed CSV file with the column types of ``source``, matched by name; unreadable numbers are NULL."""
    text = require_columns(read_csv_text(spark, path, **options), source)
    types = {f.name.lower(): f.dataType for f in RAW_SCHEMAS[source].fields}
    return text.select(*(F.col(f"`{c}`").try_cast(types.get(c.lower(), S)).alias(c) for c in text.columns))


@dataclass(frozen=True)
class RawSources:
    """The six raw tables as lazily read DataFrames."""

    aisles: DataFrame
    departments: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    kpi_expected: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_NAMES}


def load_sources(spark: SparkSession, data_dir: str) -> RawSources:
    """Read all raw tables stored as ``<name>.parquet`` under ``data_dir``."""
    return RawSources(**{name: read_parquet_source(spark, data_dir, name) for name in SOURCE_NAMES})


# Sources that arrive as text-only CSV; the others have typed columns.
TEXT_SOURCES = ("aisles", "departments", "products", "shop_orders")


def load_csv_sources(spark: SparkSession, folder: str, **options) -> RawSources:
    """Read ``<name>.csv`` files of ``folder`` as raw sources, checking required columns.

    Catalogue and order files are read with every column as text; order
    lines and the expected-KPI summary are read with their raw schemas.
    """
    base = folder.rstrip("/")
    frames = {}
    for name in SOURCE_NAMES:
        path = f"{base}/{name}.csv"
        df = read_csv_text(spark, path, **options) if name in TEXT_SOURCES else read_csv_typed(spark, path, name, **options)
        frames[name] = require_columns(df, name)
    return RawSources(**frames)


class SourceFolder:
    """The raw tables of a folder, each read (and checked) on first use.

    Offers the same attributes as ``RawSources``, so a query that needs only
    the order log never opens the other files.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._dir = data_dir
        self._read: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_parquet_source(self._spark, self._dir, name)
        return self._read[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self._get(name)
        raise AttributeError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in SOURCE_NAMES}
