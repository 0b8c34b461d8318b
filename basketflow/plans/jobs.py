"""Batch jobs that build and store the medallion layers.

Each job reads its inputs, writes every table it owns (replacing earlier
versions) and reports ``(table_name, row_count)`` rows. Later jobs read the
stored tables back, so every layer is a lineage cut: a lost executor or a
restarted run recomputes from the last stored layer, never from the raw
files through the whole chain, and the fact is computed once for all KPIs.

``full_refresh`` runs the whole chain into one database. Every write is a
full replacement of deterministic content, so a second run, or a run
restarted after a stop at any point, ends with the same tables and rows.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import kpis, sampling, star
from basketflow.operators.quality import column_profile
from basketflow.operators.ranking import sort_by_measure, top_k
from basketflow.plans.checks import quality_summary, union_all
from basketflow.plans.layers import Medallion
from basketflow.sources.catalog import replace_table, scan_table, use_database
from basketflow.sources.export import export_csv
from basketflow.sources.files import data_files, exists, read_text, remove_own, stored_copy, write_text
from basketflow.sources.locations import work_dir
from basketflow.sources.raw import RawSources, require_columns

log = logging.getLogger(__name__)

# Bronze table name for each raw source.
BRONZE_TABLES: dict[str, str] = {
    "aisles": "bronze_aisles",
    "departments": "bronze_departments",
    "products": "bronze_products",
    "shop_orders": "bronze_orders",
    "order_lines": "bronze_order_products_prior",
    "kpi_expected": "expected_kpis",
}

SILVER_TABLES = ["silver_aisles", "silver_departments", "silver_products", "silver_order_lines", "silver_orders"]
STAR_TABLES = ["gold_fact_order_lines", "gold_dim_products", "gold_dim_customers"]
SAMPLE_TABLE = "excel_validation_sample_co"
# Database that a full refresh creates and fills.
DEFAULT_DATABASE = "grocery_lakehouse"
MANIFEST = "manifest.json"

# Folders of the exports that this process wrote, by the folder that holds them.
_exports: dict[str, list[str]] = {}


@dataclass(frozen=True)
class Star:
    """The gold star schema plus the silver orders that some KPIs read."""

    fact: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame


@dataclass(frozen=True)
class KpiInputs:
    """What the KPIs are computed from: the fact summed up per order and per product, and the dimensions."""

    per_order: DataFrame
    per_product: DataFrame
    star: Star

    def top(self, attribute: str) -> DataFrame:
        counted = kpis.lines_by_attribute_of_stats(self.per_product, self.star.products, attribute)
        return top_k(counted, "total_orders", 20, [attribute])


# KPI table name -> (builder, sort measure, tie-break columns). Ranked tables
# keep no order when stored; readers re-sort with the measure and ties.
KPI_TABLES: dict[str, tuple[Callable[[KpiInputs], DataFrame], str | None, list[str]]] = {
    "gold_total_orders": (lambda s: kpis.total_orders(s.per_order), None, []),
    "gold_avg_orders_per_customer": (lambda s: kpis.avg_orders_per_customer(s.star.customers), None, []),
    "gold_total_customers": (lambda s: kpis.total_customers(s.per_order), None, []),
    "gold_pct_repeat_customers": (lambda s: kpis.pct_repeat_customers(s.star.customers), None, []),
    "gold_reorder_rate": (lambda s: kpis.reorder_rate_of_totals(s.per_order), None, []),
    "gold_orders_by_day_of_week": (lambda s: kpis.orders_by_day_of_week(s.per_order), "total_orders", ["order_day"]),
    "gold_orders_by_hour_of_day": (
        lambda s: kpis.orders_by_hour_of_day(s.per_order),
        "total_orders",
        ["24hr_clock", "am_pm"],
    ),
    "gold_customers_by_order_segment": (
        lambda s: kpis.customers_by_order_segment(s.per_order, s.star.customers),
        "total_customers",
        ["customer_segment"],
    ),
    "gold_orders_by_reorder_cycle": (
        lambda s: kpis.lines_by_reorder_cycle_of_totals(s.per_order),
        "total_orders",
        ["reorder_cycle_label"],
    ),
    "gold_top_products_by_orders": (
        lambda s: s.top("product_name"),
        "total_orders",
        ["product_name"],
    ),
    "gold_top_departments_by_orders": (
        lambda s: s.top("department_name"),
        "total_orders",
        ["department_name"],
    ),
    "gold_avg_days_between_orders": (lambda s: kpis.avg_days_between_orders(s.star.orders), None, []),
    "gold_avg_days_reorder_cycle": (lambda s: kpis.avg_days_reorder_cycle_of_totals(s.per_order), None, []),
}

# Every table that a full refresh writes.
ALL_TABLES = [*BRONZE_TABLES.values(), *SILVER_TABLES, *STAR_TABLES, *KPI_TABLES, SAMPLE_TABLE]


def row_count_report(spark: SparkSession, tables: list[str], database: str | None = None) -> DataFrame:
    """Rows (table_name, row_count) counted from the stored tables."""
    parts = [
        scan_table(spark, t, database).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_bronze(spark: SparkSession, raw: RawSources, database: str | None = None) -> DataFrame:
    """Store every raw source unchanged as its bronze table; report row counts.

    Every source is checked for its required columns before anything is
    written, so a malformed delivery fails the run instead of half-loading.
    """
    sources = raw.as_dict()
    for name, df in sources.items():
        require_columns(df, name)
    for name, df in sources.items():
        replace_table(df, BRONZE_TABLES[name], database)
    return row_count_report(spark, [BRONZE_TABLES[n] for n in sources], database)


def profile_bronze(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Rows, values, distinct values and characters of every column of the stored bronze tables."""
    return union_all([column_profile(scan_table(spark, name, database), name) for name in BRONZE_TABLES.values()])


def stored_bronze(spark: SparkSession, database: str | None = None) -> RawSources:
    """The bronze tables of ``database`` as raw sources."""
    return RawSources(**{name: scan_table(spark, t, database) for name, t in BRONZE_TABLES.items()})


def build_silver(spark: SparkSession, bronze: RawSources, database: str | None = None) -> DataFrame:
    """Clean the bronze sources into the five silver tables; report row counts."""
    layers = Medallion(bronze)
    for name, df in layers.silver_tables().items():
        replace_table(df, name, database)
    return row_count_report(spark, SILVER_TABLES, database)


def store_fact(fact: DataFrame, database: str | None = None) -> DataFrame:
    """Store the fact as gold_fact_order_lines."""
    return replace_table(fact, "gold_fact_order_lines", database)


def stored_silver(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    return {t: scan_table(spark, t, database) for t in SILVER_TABLES}


def build_star(spark: SparkSession, silver_tables: dict[str, DataFrame], database: str | None = None) -> DataFrame:
    """Build and store the fact and the two dimensions; report row counts."""
    fact = star.fact_order_lines(silver_tables["silver_order_lines"], silver_tables["silver_orders"])
    store_fact(fact, database)
    products = star.dim_products(
        silver_tables["silver_products"], silver_tables["silver_aisles"], silver_tables["silver_departments"]
    )
    replace_table(products, "gold_dim_products", database)
    replace_table(star.dim_customers(silver_tables["silver_orders"]), "gold_dim_customers", database)
    return row_count_report(spark, STAR_TABLES, database)


def stored_star(spark: SparkSession, database: str | None = None, orders: DataFrame | None = None) -> Star:
    """The stored star tables; ``orders`` defaults to the stored silver orders."""
    return Star(
        fact=scan_table(spark, "gold_fact_order_lines", database),
        products=scan_table(spark, "gold_dim_products", database),
        customers=scan_table(spark, "gold_dim_customers", database),
        orders=orders if orders is not None else scan_table(spark, "silver_orders", database),
    )


def build_kpis(spark: SparkSession, gold: Star, database: str | None = None, parallelism: int = 4) -> DataFrame:
    """Compute and store the thirteen KPI tables; report row counts.

    The fact is read twice, to sum it up per order and per product. The KPIs
    are small independent jobs over these sums, so they are submitted from a
    few threads at once and share the cluster instead of queueing behind each
    other.
    """
    per_order, per_product = kpis.order_totals(gold.fact), kpis.product_line_stats(gold.fact)
    with (
        stored_copy(per_order, "order-totals") as orders,
        stored_copy(per_product, "product-totals") as products,
        ThreadPoolExecutor(max_workers=parallelism) as pool,
    ):
        inputs = KpiInputs(orders, products, gold)
        plans = {name: builder(inputs) for name, (builder, _, _) in KPI_TABLES.items()}
        for done in [pool.submit(replace_table, df, name, database) for name, df in plans.items()]:
            done.result()
    return row_count_report(spark, list(KPI_TABLES), database)


def read_kpi_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A stored KPI table, re-sorted when it is a ranking."""
    df = scan_table(spark, name, database)
    _, measure, ties = KPI_TABLES[name]
    if measure:
        df = sort_by_measure(df, measure, ties)
    return df


def build_sample(
    spark: SparkSession,
    gold: Star,
    database: str | None = None,
    n: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Store the validation sample; report its row count."""
    replace_table(sampling.validation_sample(gold.fact, gold.customers, gold.products, n, seed), SAMPLE_TABLE, database)
    return row_count_report(spark, [SAMPLE_TABLE], database)


def export_for_validation(spark: SparkSession, out_dir: str, database: str | None = None) -> dict[str, str]:
    """Write the stored sample and KPI tables as CSV folders under ``out_dir``; return each table's folder.

    Every export has a folder of its own, so earlier ones stay readable.
    ``manifest.json`` then names the files of this one. Outside tools that
    start from the manifest never see half an export.
    """
    root = out_dir.rstrip("/")
    folder, written, files = f"export-{uuid4().hex}", {}, {}
    _exports.setdefault(root, []).append(f"{root}/{folder}")
    for name in [SAMPLE_TABLE, *KPI_TABLES]:
        df = read_kpi_table(spark, name, database) if name in KPI_TABLES else scan_table(spark, name, database)
        written[name] = f"{root}/{folder}/{name}"
        export_csv(df, written[name])
        files[name] = [f"{folder}/{name}/{file}" for file in data_files(spark, written[name])]
    write_text(spark, f"{root}/{MANIFEST}", json.dumps(files, indent=1))
    return written


def latest_export(spark: SparkSession, out_dir: str) -> dict[str, list[str]]:
    """The files of each table in the latest complete export under ``out_dir``."""
    root = out_dir.rstrip("/")
    return {name: [f"{root}/{file}" for file in files] for name, files in json.loads(read_text(spark, f"{root}/{MANIFEST}")).items()}


def replace_exports(spark: SparkSession, out_dir: str, database: str | None = None) -> list[str]:
    """Export anew and remove the earlier exports that this process wrote; return the folders of all others.

    Those are for the owner of the storage to remove.
    """
    root = out_dir.rstrip("/")
    earlier = _exports.pop(root, [])
    export_for_validation(spark, root, database)
    for folder in earlier:
        remove_own(spark, folder)
    folders = [f"{root}/{name}" for name in data_files(spark, root) if name.startswith("export-")]
    return [folder for folder in folders if folder not in _exports[root]]


class Journal:
    """The finished steps of a run, kept in the shared folder under the run's id.

    A step is noted once its tables are written. A run that starts again under
    its id leaves out noted steps. Without an id every step is done.
    """

    def __init__(self, spark: SparkSession, run_id: str | None):
        self.spark, self.folder = spark, run_id and work_dir(spark, "runs", run_id)

    def step(self, name: str, work: Callable[[], object]) -> None:
        if self.folder and exists(self.spark, f"{self.folder}/{name}"):
            log.info("step %s was finished before", name)
            return
        work()
        if self.folder:
            write_text(self.spark, f"{self.folder}/{name}", "finished")


def log_checks(layers: Medallion) -> None:
    """Log the quality report. Checks that fail are logged as well and stop nothing."""
    try:
        for row in quality_summary(layers).collect():
            log.info("quality check %s.%s = %s", row.check_table, row.check_name, row.value)
    except Exception:
        log.exception("the quality checks failed")


def build_layers(
    spark: SparkSession,
    database: str,
    n: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
    run_id: str | None = None,
) -> None:
    """Rebuild everything that follows from the stored bronze tables; see ``full_refresh``."""
    journal = Journal(spark, run_id)
    journal.step("silver", lambda: build_silver(spark, stored_bronze(spark, database), database))
    journal.step("checks", lambda: log_checks(Medallion(stored_bronze(spark, database))))
    journal.step("star", lambda: build_star(spark, stored_silver(spark, database), database))
    gold = stored_star(spark, database)
    journal.step("kpis", lambda: build_kpis(spark, gold, database))
    journal.step("sample", lambda: build_sample(spark, gold, database, n, seed))


def full_refresh(
    spark: SparkSession,
    raw: RawSources,
    database: str,
    n: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild bronze, silver, checks, star, KPIs and sample in ``database``.

    Quality checks run after silver and before gold; their results are
    logged and never stop the run. A run with a ``run_id`` that was stopped
    goes on after its last finished step when it is started again with that id
    and the same sources. Returns one (table_name, row_count) row per table
    written. The session's current database is restored at the end.
    """
    previous = spark.catalog.currentDatabase()
    use_database(spark, database)
    try:
        Journal(spark, run_id).step("bronze", lambda: ingest_bronze(spark, raw, database))
        build_layers(spark, database, n, seed, run_id)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return row_count_report(spark, ALL_TABLES, database)
