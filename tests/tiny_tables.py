"""A tiny hand-checkable set of raw tables, written as Parquet for the tests.

The rows are made up for the tests. They cover a null key in every table, a
product name holding a comma and a doubled quote, two ids sharing a name,
a missing department name, an order id above 99 that sorts before 9 as
text, gaps of 7.9 and 31, weekday 7, hours 00 and 24, a train order with a
line, an order without lines and a line without an order id.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketflow.sources.raw import RAW_SCHEMAS

AISLES = [("1", "fruit"), ("2", "yogurt"), ("3", None), (None, "ghost")]
DEPARTMENTS = [("10", "produce"), ("20", "dairy"), ("30", None)]
PRODUCTS = [
    ("100", "Banana", "1", "10"),
    ("101", "Banana", "1", "10"),
    ("200", 'Yogurt 5" cup, plain', "2", "20"),
    ("300", "Tape", "3", "30"),
    ("400", None, "1", "10"),
]
SHOP_ORDERS = [
    ("9", "1", "prior", "1", "0", "00", None),
    ("10", "1", "prior", "2", "1", "11", "3.0"),
    ("100", "1", "prior", "3", "6", "12", "7.9"),
    ("11", "1", "train", "4", "2", "09", "5.0"),
    ("20", "2", "prior", "1", "0", "13", None),
    ("21", "2", "prior", "2", "7", "24", "31.0"),
    ("30", "3", "prior", "1", "3", "23", None),
    ("40", None, "prior", "1", "4", "08", None),
]
ORDER_LINES = [
    (9, 100, 1, 0),
    (9, 200, 2, 0),
    (10, 100, 1, 1),
    (10, 300, 2, 0),
    (100, 200, 1, 1),
    (100, 200, 2, 1),
    (100, 101, 3, 0),
    (20, 101, 1, 0),
    (21, 101, 1, 1),
    (21, 400, 2, 0),
    (11, 100, 1, 1),
    (None, 100, 1, 0),
]
KPI_EXPECTED = [
    ("total_orders", 5.0),
    ("total_orders", 5.0),
    ("reorder_rate", 40.004),
    ("Reorder_Rate", 40.0),
    ("avg_days_between_orders", None),
    ("basket_value", 12.5),
]

TABLES = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "kpi_expected": KPI_EXPECTED,
}


def write_tiny_tables(spark: SparkSession, folder: str) -> str:
    """Write the tiny tables as ``<name>.parquet`` under ``folder``; return it."""
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
