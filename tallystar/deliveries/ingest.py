"""Ingest the delivered sales files into a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sinks.tables import write_tables
from tallystar.sources.extracts import read_table
from tallystar.sources.landing import OK, delivered_tables, rejected_lines, typed_lines
from tallystar.sources.schemas import SALES
from tallystar.workspace import materialize


def parse_sales_files(landing_files: DataFrame) -> DataFrame:
    """Parse and validate all ``sales.csv`` lines, materializing them once for all downstream tables."""
    return materialize(typed_lines(delivered_tables(landing_files, "sales"), SALES))


def get_valid_sales(lines: DataFrame) -> DataFrame:
    """Return the valid sales records with their source file path and line number."""
    return lines.where(F.col("status") == OK).select(
        "file_path", "line_no", *SALES.names
    )


def csv_sales_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all delivered sales into one table, quarantining lines that fail to parse.

    Returns every record with its status, which determines whether it was loaded or quarantined.
    """
    lines = parse_sales_files(read_table(spark, data_dir, "landing_files"))
    tables = {
        "delivered_sales": get_valid_sales(lines),
        "quarantine": rejected_lines(lines),
    }
    write_tables(tables, output_dir)
    records = lines.where(F.col("status").isNotNull())
    return records.select("file_path", "line_no", "status", *SALES.names)
