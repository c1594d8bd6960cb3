"""Catalog delivered files, infer their schemas and validate that required inputs are present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.sources.extracts import read_table
from tallystar.sources.landing import (
    OK,
    TYPE_PATTERNS,
    delivered_tables,
    field_at,
    folder_name,
    header_position,
    numbered_lines,
)
from tallystar.sources.schemas import REQUIRED_COLUMNS


def catalog_tables(landing_files: DataFrame) -> DataFrame:
    """Return one row per delivered CSV file with its header and well-formed and malformed record counts."""
    lines = numbered_lines(delivered_tables(landing_files))
    return lines.groupBy(
        "folder",
        "table_name",
        F.concat_ws(",", "header").alias("column_names"),
        F.size("header").alias("column_count"),
    ).agg(
        F.count("fields").alias("row_count"),
        (F.count_if("is_record") - F.count("fields")).alias("malformed_count"),
    )


def infer_column_types(landing_files: DataFrame) -> DataFrame:
    """Return file, value and null counts for each table, column and inferred type.

    Types are inferred per file, using the narrowest type that fits all of a column's values.
    Multiple types for one column indicate a schema mismatch between branches.
    """
    columns = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(
            name.alias("column_name"), header_position(name).alias("position")
        ),
    )
    # A plain inline would push down an empty-header filter to the scan, re-parsing each file.
    cells = (
        numbered_lines(delivered_tables(landing_files).withColumn("columns", columns))
        .select("folder", "table_name", "fields", F.inline_outer("columns"))
        .where(all_not_null("column_name"))
        .withColumn("value", field_at(F.col("position")))
    )
    inferred_type = F.when(F.count("value") == 0, "empty")
    for type_name, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(F.col("value").rlike(pattern)), type_name
        )
    per_file_stats = cells.groupBy("folder", "table_name", "column_name").agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.count("value").alias("value_count"),
        (F.count("fields") - F.count("value")).alias("null_count"),
    )
    return per_file_stats.groupBy("table_name", "column_name", "inferred_type").agg(
        F.count("*").alias("file_count"),
        F.sum("value_count").alias("value_count"),
        F.sum("null_count").alias("null_count"),
    )


def check_inputs(landing_files: DataFrame) -> DataFrame:
    """Return a status per folder and source table: ``ok``, or a missing file, header or columns."""
    table_names = list(REQUIRED_COLUMNS)
    expected_tables = landing_files.where(F.col("file_path").contains("/")).select(
        folder_name().alias("folder"), F.explode(F.lit(table_names)).alias("table_name")
    )
    actual_tables = delivered_tables(landing_files).where(
        F.col("table_name").isin(table_names)
    )
    headers = (
        actual_tables.select("folder", "table_name", "header")
        .unionByName(expected_tables, allowMissingColumns=True)
        .groupBy("folder", "table_name")
        .agg(F.max("header").alias("header"))
    )
    required_columns = F.map_from_arrays(
        F.lit(table_names),
        F.lit([list(columns) for columns in REQUIRED_COLUMNS.values()]),
    )
    missing_columns = F.array_except(required_columns[F.col("table_name")], "header")
    status = (
        F.when(F.col("header").isNull(), "missing_file")
        .when(F.size("header") == 0, "no_header")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise(OK)
    )
    return headers.select(
        "folder",
        "table_name",
        status.alias("status"),
        F.when(status == "missing_columns", F.concat_ws(",", missing_columns)).alias(
            "absent_columns"
        ),
    )


def csv_folder_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in each delivery folder with their columns and record counts."""
    return catalog_tables(read_table(spark, data_dir, "landing_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the delivered data and report type mismatches between files."""
    return infer_column_types(read_table(spark, data_dir, "landing_files"))


def delivery_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery folder has all three source tables and their required columns."""
    return check_inputs(read_table(spark, data_dir, "landing_files"))
