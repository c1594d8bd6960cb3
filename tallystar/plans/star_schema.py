"""Jobs that each build and write one star schema table from the extracts in ``data_dir``.

Each job returns the written table. ``output_dir`` defaults to a new directory on shared storage.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.cleaning import passes_active_filter
from tallystar.operators.joins import repeated_customers
from tallystar.operators.star import (
    DEFAULT_OPTIONS,
    MONTH_COLUMNS,
    StarOptions,
    build_dim_customers,
    build_dim_products,
    build_fact,
    build_full_fact,
)
from tallystar.operators.summaries import BY_PRODUCT, BY_REGION, BY_REP, SummarySpec
from tallystar.session import FACT_WRITE_SETTINGS, temporary_default_settings
from tallystar.sinks.tables import write_compacted, write_table
from tallystar.sources.extracts import EXTRACT_TIME, read_sources, read_table

log = logging.getLogger(__name__)

# For margin reviews: match as many rows as possible and lower the high-discount threshold.
INCLUSIVE_OPTIONS = StarOptions(
    drop_inactive_products=False, discount_threshold=0.15, match_null_keys=True
)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact lazily from the extracts, so a report reads only the data it needs."""
    return build_fact(**read_sources(spark, data_dir))


def read_full_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`read_fact` with a plan optimised for exporting all columns."""
    return build_full_fact(**read_sources(spark, data_dir))


def read_product_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`read_fact` without customer attributes, avoiding a shuffle."""
    sources = read_sources(spark, data_dir)
    return build_fact(
        **sources | {"customers": repeated_customers(sources["customers"])}
    )


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StarOptions = DEFAULT_OPTIONS,
    by_month: bool = False,
) -> DataFrame:
    """Write all sales with customer, product, amount, margin, discount flag and calendar columns.

    With ``by_month``, the output is partitioned by year and month to allow partition pruning.
    """
    orders = build_full_fact(**read_sources(spark, data_dir), options=options)
    with temporary_default_settings(spark, FACT_WRITE_SETTINGS):
        return write_compacted(
            orders, output_dir, "fact_orders", MONTH_COLUMNS if by_month else ()
        )


def fact_orders_with_options(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact with inactive products, null-safe joins and a 15% discount threshold."""
    return fact_orders(spark, data_dir, output_dir, INCLUSIVE_OPTIONS)


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write all customer rows with the parsed join date and tenure in days."""
    customers = read_table(spark, data_dir, "raw_customers")
    dimension = build_dim_customers(customers, StarOptions(as_of=as_of))
    return write_table(dimension, output_dir, "dim_customers")


def dim_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StarOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the active product rows with the parsed launch date and margin at list price."""
    products = read_table(spark, data_dir, "raw_products")
    dropped_products = products.where(
        ~passes_active_filter(products, options.drop_inactive_products)
    )
    log.info("dim_products: %d rows dropped as inactive", dropped_products.count())
    return write_table(
        build_dim_products(products, options), output_dir, "dim_products"
    )


def _write_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: SummarySpec
) -> DataFrame:
    summary = spec.of(read_fact(spark, data_dir)).orderBy(*spec.keys)
    return write_table(summary, output_dir, spec.name)


def summary_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order line count, revenue, profit and mean discount by region and calendar quarter."""
    return _write_summary(spark, data_dir, output_dir, BY_REGION)


def summary_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write units sold, revenue, profit and mean margin by active product name and category."""
    return _write_summary(spark, data_dir, output_dir, BY_PRODUCT)


def summary_by_rep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order line count, revenue and profit by sales representative and region."""
    return _write_summary(spark, data_dir, output_dir, BY_REP)
