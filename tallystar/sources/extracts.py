"""Readers for the warehouse input directory: one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import schemas

# Snapshot time of the extracts, and the default as-of date for jobs that read them.
EXTRACT_DATE = date(2026, 1, 1)
EXTRACT_TIME = datetime(2026, 1, 1)

# The feeds cover the quarter after the extracts and are applied in monthly batches by default.
FEED_CUTOFFS = (datetime(2026, 2, 1), datetime(2026, 3, 1))
FEED_END = datetime(2026, 4, 1)

TABLE_SCHEMAS = {
    "raw_sales": schemas.SALES,
    "raw_customers": schemas.CUSTOMERS,
    "raw_products": schemas.PRODUCTS,
    "product_extracts": schemas.PRODUCT_EXTRACTS,
    "sales_feed": schemas.SALES_FEED,
    "customer_feed": schemas.CUSTOMER_FEED,
    "landing_files": schemas.LANDING_FILES,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw extracts, keyed by ``sales``, ``customers`` and ``products``."""
    return {
        name: read_table(spark, data_dir, f"raw_{name}")
        for name in schemas.SOURCE_SCHEMAS
    }
