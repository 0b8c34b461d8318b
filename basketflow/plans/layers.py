"""Lazy medallion layers over a set of raw sources.

``Medallion`` turns the six raw DataFrames into the silver tables and the
gold star schema as one lazy plan graph. Nothing runs until a caller acts on
a result, so Catalyst sees each query end to end: unused columns are pruned
back to the Parquet scan and filters are pushed into it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import kpis, silver, star
from basketflow.sources.raw import RawSources, SourceFolder


class Medallion:
    """Silver and gold layers derived lazily from ``RawSources``."""

    def __init__(self, raw: RawSources | SourceFolder):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> Medallion:
        """Layers over the raw tables of ``data_dir``, each opened only when used."""
        return cls(SourceFolder(spark, data_dir))

    @cached_property
    def silver_aisles(self) -> DataFrame:
        return silver.clean_aisles(self.raw.aisles)

    @cached_property
    def silver_departments(self) -> DataFrame:
        return silver.clean_departments(self.raw.departments)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.clean_products(self.raw.products)

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return silver.clean_order_lines(self.raw.order_lines)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.clean_orders(self.raw.shop_orders)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_order_lines(self.silver_order_lines, self.silver_orders)

    @cached_property
    def order_totals(self) -> DataFrame:
        """The fact by order, for queries that need no single lines."""
        return kpis.totals_by_order(self.silver_order_lines, self.silver_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.silver_products, self.silver_aisles, self.silver_departments)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.silver_orders)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_aisles": self.silver_aisles,
            "silver_departments": self.silver_departments,
            "silver_products": self.silver_products,
            "silver_order_lines": self.silver_order_lines,
            "silver_orders": self.silver_orders,
        }
