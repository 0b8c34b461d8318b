"""Named queries over a folder of raw tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the raw tables as ``<name>.parquet``, and returns a DataFrame. Each one
builds its answer lazily from the raw tables through the medallion layers,
so the whole query is one optimised plan. Queries that publish a gold
table store it first (replacing an earlier version in the current
database) and return the stored table, re-sorted where the result is a
ranking, because stored tables keep no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.models import customers as customer_models
from basketflow.models import demand, next_order, propensity
from basketflow.operators import behaviour, kpis, quality, reconcile, retention, silver, sketches, star, substitutes
from basketflow.operators.ranking import sort_by_measure
from basketflow.plans import  jobs
from basketflow.plans.checks import (
    orphan_counts,
    quality_summary,
    reconciliation,
    silver_by_short_name,
    union_all,
)
from basketflow.plans.layers import Medallion
from basketflow.sources.catalog import preview, replace_table
from basketflow.sources.locations import checkpointed, source_tag, work_dir
from basketflow.sources.raw import load_sources, read_parquet_source


def _layers(spark: SparkSession, data_dir: str) -> Medallion:
    return Medallion.from_dir(spark, data_dir)


def _publish(df: DataFrame, table: str, measure: str | None = None, ties: list[str] | None = None) -> DataFrame:
    stored = replace_table(df, table)
    if measure:
        return sort_by_measure(stored, measure, ties or [])
    return stored


# Silver layer


def silver_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aisles that have both an id and a name."""
    return _layers(spark, data_dir).silver_aisles


def silver_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that have both an id and a name."""
    return _layers(spark, data_dir).silver_departments


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with id, name, aisle and department all present."""
    return _layers(spark, data_dir).silver_products


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with both ids present, ids as text."""
    return _layers(spark, data_dir).silver_order_lines


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid prior orders with parsed numbers and gap, weekday and hour labels."""
    return _layers(spark, data_dir).silver_orders


def quarantine_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders the silver order cleaner drops, with the reason."""
    return silver.rejected_orders(_layers(spark, data_dir).raw.shop_orders)


def quarantine_rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines the silver line cleaner drops, with the reason."""
    return silver.rejected_order_lines(_layers(spark, data_dir).raw.order_lines)


def quarantine_rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products the silver product cleaner drops, with the first null column."""
    return silver.rejected_products(_layers(spark, data_dir).raw.products)


def order_field_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept orders whose numeric text fails to parse or is out of range."""
    return silver.parse_failures(_layers(spark, data_dir).raw.shop_orders)


# Gold star schema


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact, stored as gold_fact_order_lines."""
    return jobs.store_fact(_layers(spark, data_dir).fact)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension, stored as gold_dim_products."""
    return _publish(_layers(spark, data_dir).dim_products, "gold_dim_products")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension, stored as gold_dim_customers."""
    return _publish(_layers(spark, data_dir).dim_customers, "gold_dim_customers")


def customer_order_stats_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count and the first and last order ids by order number."""
    return star.customer_order_stats_chronological(_layers(spark, data_dir).silver_orders)


# Gold KPIs


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders with at least one fact line."""
    return _publish(kpis.total_orders(_layers(spark, data_dir).order_totals), "gold_total_orders")


def kpi_avg_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prior orders per customer over the customer dimension."""
    m = _layers(spark, data_dir)
    return _publish(kpis.avg_orders_per_customer(m.dim_customers), "gold_avg_orders_per_customer")


def kpi_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with at least one fact line."""
    return _publish(kpis.total_customers(_layers(spark, data_dir).order_totals), "gold_total_customers")


def kpi_pct_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers with more than one prior order, in percent."""
    m = _layers(spark, data_dir)
    return _publish(kpis.pct_repeat_customers(m.dim_customers), "gold_pct_repeat_customers")


def kpi_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reorder flag over fact lines, in percent."""
    return _publish(kpis.reorder_rate_of_totals(_layers(spark, data_dir).order_totals), "gold_reorder_rate")


def kpi_avg_days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days since the prior order over all clean prior orders."""
    m = _layers(spark, data_dir)
    return _publish(kpis.avg_days_between_orders(m.silver_orders), "gold_avg_days_between_orders")


def kpi_avg_days_reorder_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order gap over reordered fact lines."""
    m = _layers(spark, data_dir)
    return _publish(kpis.avg_days_reorder_cycle_of_totals(m.order_totals), "gold_avg_days_reorder_cycle")


def kpi_orders_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per weekday label, largest first."""
    m = _layers(spark, data_dir)
    return _publish(kpis.orders_by_day_of_week(m.order_totals), "gold_orders_by_day_of_week", "total_orders", ["order_day"])


def kpi_orders_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per hour and hour label, largest first."""
    m = _layers(spark, data_dir)
    return _publish(
        kpis.orders_by_hour_of_day(m.order_totals), "gold_orders_by_hour_of_day", "total_orders", ["24hr_clock", "am_pm"]
    )


def kpi_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a fact line per segment, largest first."""
    m = _layers(spark, data_dir)
    return _publish(
        kpis.customers_by_order_segment(m.order_totals, m.dim_customers),
        "gold_customers_by_order_segment",
        "total_customers",
        ["customer_segment"],
    )


def kpi_lines_by_reorder_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines per reorder-cycle bucket, largest first."""
    m = _layers(spark, data_dir)
    return _publish(
        kpis.lines_by_reorder_cycle_of_totals(m.order_totals),
        "gold_orders_by_reorder_cycle",
        "total_orders",
        ["reorder_cycle_label"],
    )


def kpi_orders_by_reorder_cycle_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per reorder-cycle bucket, largest first."""
    return kpis.orders_by_reorder_cycle(_layers(spark, data_dir).order_totals, grain="order")


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product names with the most fact lines."""
    m = _layers(spark, data_dir)
    return _publish(
        kpis.top_products_by_orders(m.fact, m.dim_products),
        "gold_top_products_by_orders",
        "total_orders",
        ["product_name"],
    )


def kpi_top_products_by_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product names found in the most distinct orders."""
    m = _layers(spark, data_dir)
    return kpis.top_names_by_distinct_orders(m.silver_order_lines, m.silver_orders, m.dim_products)


def kpi_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departments with the most fact lines."""
    m = _layers(spark, data_dir)
    return _publish(
        kpis.top_departments_by_orders(m.fact, m.dim_products),
        "gold_top_departments_by_orders",
        "total_orders",
        ["department_name"],
    )


def kpi_top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 aisles with the most fact lines."""
    m = _layers(spark, data_dir)
    return kpis.top_aisles_by_orders(m.fact, m.dim_products)


def kpi_scalar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven scalar KPIs as (metric, value) rows."""
    m = _layers(spark, data_dir)
    return kpis.scalar_kpi_summary(m.fact, m.dim_customers, m.silver_orders)


# Quality checks


def null_profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals and non-null counts of the checked columns of each silver table."""
    m = _layers(spark, data_dir)
    tables = silver_by_short_name(m)
    return union_all(
        [quality.null_profile(tables[t], quality.NULL_CHECKED_COLUMNS[t], f"silver_{t}") for t in quality.CHECK_ORDER]
    )


def duplicate_keys_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in each silver table."""
    m = _layers(spark, data_dir)
    tables = silver_by_short_name(m)
    return union_all(
        [quality.duplicate_key_report(tables[t], quality.KEY_COLUMNS[t], f"silver_{t}") for t in quality.CHECK_ORDER]
    )


def reorder_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the reorder flag in clean lines, NULL included."""
    return quality.distinct_values(_layers(spark, data_dir).silver_order_lines, "reordered")


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and silver row counts side by side for the five cleaned tables."""
    return reconciliation(_layers(spark, data_dir))


def orphan_products_missing_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products whose aisle id matches no clean aisle."""
    m = _layers(spark, data_dir)
    return quality.orphans(m.silver_products, m.silver_aisles, "aisle_id").select(
        "product_id", "product_name", "aisle_id"
    )


def orphan_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products whose aisle, or department, matches no clean row."""
    return orphan_counts(_layers(spark, data_dir))


def order_lines_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose order id matches no clean prior order."""
    m = _layers(spark, data_dir)
    return quality.orphans(m.silver_order_lines, m.silver_orders, "order_id")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prior orders with no clean line."""
    m = _layers(spark, data_dir)
    return quality.orphans(m.silver_orders, m.silver_order_lines, "order_id").select(
        "order_id", "user_id", "order_number"
    )


def product_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids carrying more than one distinct name."""
    return quality.conflicting_names(_layers(spark, data_dir).silver_products)


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names shared by more than one product id."""
    return quality.name_collisions(_layers(spark, data_dir).silver_products)


def order_number_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose order numbers are not exactly 1..n, each once."""
    return quality.sequence_gaps(_layers(spark, data_dir).silver_orders)


def catalogue_text_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names with surrounding blanks or colliding after trimming and lower-casing."""
    m = _layers(spark, data_dir)
    return union_all(
        [
            quality.text_anomalies(m.silver_aisles, "aisles", "aisle"),
            quality.text_anomalies(m.silver_departments, "departments", "department"),
            quality.text_anomalies(m.silver_products, "products", "product_name"),
        ]
    )


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver-layer check as one (check_table, check_name, value) row."""
    return quality_summary(_layers(spark, data_dir))


# Catalogue and behaviour analytics


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products that appear in no clean order line."""
    m = _layers(spark, data_dir)
    return behaviour.products_never_ordered(m.silver_products, m.silver_order_lines)


def department_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and reorder rate per department."""
    m = _layers(spark, data_dir)
    return behaviour.reorder_rates_by_product_attribute(m.fact, m.dim_products, "department_name")


def aisle_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and reorder rate per aisle."""
    m = _layers(spark, data_dir)
    return behaviour.reorder_rates_by_product_attribute(m.fact, m.dim_products, "aisle_name")


def product_reorder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id: lines, distinct orders and customers, reorder rate, mean cart position."""
    return behaviour.product_reorder_stats(_layers(spark, data_dir).fact)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size."""
    return behaviour.basket_size_distribution(_layers(spark, data_dir).order_totals)


def day_hour_order_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per weekday label and hour."""
    return behaviour.day_hour_heatmap(_layers(spark, data_dir).order_totals)


def segment_behaviour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer segment: customers, active customers, lines and reorder rate."""
    m = _layers(spark, data_dir)
    return behaviour.segment_behaviour(m.fact, m.dim_customers)


def first_in_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product names most often first in the basket."""
    m = _layers(spark, data_dir)
    return behaviour.first_in_cart(m.fact, m.dim_products)


def customer_reorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active customer: orders, lines, basket size, reorder rate and mean gap."""
    m = _layers(spark, data_dir)
    return behaviour.customer_profile_of_totals(m.order_totals, m.silver_orders)


def customer_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct clean prior orders and total days spanned by their gaps."""
    return behaviour.customer_tenure(_layers(spark, data_dir).silver_orders)


def department_aisle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per department and aisle with department subtotals and a grand total."""
    m = _layers(spark, data_dir)
    return behaviour.department_aisle_rollup(m.fact, m.dim_products)


def department_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of each hour's lines."""
    m = _layers(spark, data_dir)
    return behaviour.department_share_by_hour(m.fact, m.dim_products)


def reorder_cycle_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer segment and reorder-cycle bucket."""
    m = _layers(spark, data_dir)
    return behaviour.reorder_cycle_by_segment(m.order_totals, m.dim_customers)


def user_favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active customer's three most bought products."""
    return behaviour.user_favourites(_layers(spark, data_dir).fact)


def order_number_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers reaching each order count."""
    return behaviour.retention_curve(_layers(spark, data_dir).dim_customers)


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by position in the basket."""
    return behaviour.reorder_rate_by(_layers(spark, data_dir).fact, "add_to_cart_order")


def reorder_rate_by_days_since_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by days since the customer's previous order."""
    return behaviour.reorder_rate_of_totals_by(_layers(spark, data_dir).order_totals, "days_since_prior_order")


def reorder_rate_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate and distinct orders by the order's sequence number."""
    return behaviour.reorder_rate_of_totals_by(_layers(spark, data_dir).order_totals, "order_number", with_orders=True)


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product names with the most lines in each department."""
    m = _layers(spark, data_dir)
    return behaviour.top_products_per_department(m.fact, m.dim_products)


def order_reorder_share_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per share of reordered lines, in tenths."""
    return behaviour.order_reorder_share_distribution(_layers(spark, data_dir).order_totals)


# Sampling and validation


def reconcile_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed scalar KPIs against the hand-typed expected summary."""
    m = _layers(spark, data_dir)
    actual = kpis.scalar_kpi_summary(m.fact, m.dim_customers, m.silver_orders)
    return reconcile.reconcile_kpis(actual, m.raw.kpi_expected)


# Pipeline jobs


def ingest_bronze_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw sources unchanged as bronze tables and report row counts."""
    return jobs.ingest_bronze(spark, load_sources(spark, data_dir))


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five silver tables and report row counts."""
    return jobs.build_silver(spark, load_sources(spark, data_dir))


def build_gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact and the product and customer dimensions."""
    return jobs.build_star(spark, _layers(spark, data_dir).silver_tables())


def build_gold_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then compute and store the thirteen KPI tables from it."""
    m = _layers(spark, data_dir)
    jobs.build_star(spark, m.silver_tables())
    gold = jobs.stored_star(spark, orders=m.silver_orders)
    return jobs.build_kpis(spark, gold)


def full_refresh_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer, checks and the sample in one database; report each table."""
    return jobs.full_refresh(spark, load_sources(spark, data_dir), jobs.DEFAULT_DATABASE)


def _export_dir(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "exports", source_tag(data_dir))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of each bronze and silver table, for a quick look after loading.

    Silver products are left out: they look like bronze ones.
    """
    m = _layers(spark, data_dir)
    tables = {jobs.BRONZE_TABLES[name]: df for name, df in m.raw.as_dict().items() if name != "kpi_expected"}
    tables |= {name: df for name, df in m.silver_tables().items() if name != "silver_products"}
    return union_all([preview(df, name) for name, df in tables.items()])


# Later deliveries


def _extra_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Basket analysis


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to offer when a product is out of stock: products of its aisle that customers take in its place."""
    m = _layers(spark, data_dir)
    return substitutes.product_substitutes(m.fact, m.silver_products)


# Approximate summaries


def approx_distinct_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per product id."""
    return sketches.distinct_per_product(_layers(spark, data_dir).fact)


def approx_distinct_customers_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per department."""
    m = _layers(spark, data_dir)
    return sketches.distinct_by_product_attribute(m.fact, m.dim_products, "department_name")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product ids with the most fact lines."""
    return sketches.approx_top_products(_layers(spark, data_dir).fact)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of basket size."""
    sizes = behaviour.basket_sizes_of_totals(_layers(spark, data_dir).order_totals)
    return sketches.approx_quantiles(sizes, "basket_size", [0.5, 0.9, 0.99], "basket_size")


def approx_days_between_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 90th percentile of days since the prior order."""
    orders = _layers(spark, data_dir).silver_orders.where(F.col("days_since_prior_order").isNotNull())
    return sketches.approx_quantiles(orders, "days_since_prior_order", [0.25, 0.5, 0.75, 0.9], "days")


# Streaming


# Models


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by ordering behaviour, beside their fixed order-count segment."""
    m = _layers(spark, data_dir)
    features = customer_models.customer_features(m.fact, m.dim_customers, m.silver_orders)
    return customer_models.kmeans_segments(features)


def predict_days_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many days each customer will order next."""
    return next_order.predict_days_to_next_order(_layers(spark, data_dir).raw.shop_orders)


def reorder_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted chance that each order line is a reorder, with a held-out split."""
    return propensity.reorder_propensity(_layers(spark, data_dir).fact)


# Further analytics


def product_repurchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: repeat customers and mean orders between their purchases."""
    return behaviour.product_repurchase_gap(_layers(spark, data_dir).fact)


def first_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 product names most bought in customers' first orders."""
    m = _layers(spark, data_dir)
    return behaviour.first_order_products(m.fact, m.dim_products)


def basket_size_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and mean basket size per hour of day."""
    return behaviour.basket_size_by_hour(_layers(spark, data_dir).order_totals)


def reorder_interval_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days between a customer's successive purchases of the same product."""
    m = _layers(spark, data_dir)
    return behaviour.reorder_intervals(m.silver_orders, m.silver_order_lines)
