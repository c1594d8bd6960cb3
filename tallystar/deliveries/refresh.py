"""Full refresh of all delivery folders in a single run.

Instead of looping over folders, ``folder`` is added to every join and grouping key. This isolates
each branch's data while a single query plan handles any number of branches.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.deliveries.inventory import check_inputs
from tallystar.operators.cleaning import passes_active_filter
from tallystar.operators.star import StarOptions, build_star_schema
from tallystar.operators.summaries import BY_PRODUCT, SUMMARIES, UNITS_SOLD, SummarySpec
from tallystar.session import run_concurrently
from tallystar.sinks.tables import write_table, write_tables
from tallystar.sources.extracts import EXTRACT_TIME, read_table
from tallystar.sources.landing import OK, delivered_tables, rejected_lines, typed_lines
from tallystar.sources.schemas import SOURCE_SCHEMAS
from tallystar.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

FOLDER_KEY = ("folder",)


def _log_skipped_folders(landing_files: DataFrame, output_dir: str) -> DataFrame:
    """Write failed input checks to ``skipped_folders`` and log a warning per table and status."""
    failed_checks = check_inputs(landing_files).where(F.col("status") != OK)
    skipped = write_table(failed_checks, output_dir, "skipped_folders")
    reason_counts = skipped.groupBy("table_name", "status").agg(
        F.count("*"), F.min("folder")
    )
    for table, status, folder_count, first_folder in sorted(reason_counts.collect()):
        log.warning(
            "skipped %d folders, %s first, because %s is %s; all are in %s/skipped_folders",
            folder_count,
            first_folder,
            table,
            status,
            output_dir,
        )
    return skipped


def _parse_source_table(
    landing_files: DataFrame, skipped: DataFrame, table: str
) -> DataFrame:
    files = delivered_tables(landing_files, table).join(skipped, "folder", "left_anti")
    flagged_files = files.withColumn(
        "has_flag", F.array_contains("header", "is_active")
    )
    return materialize(typed_lines(flagged_files, SOURCE_SCHEMAS[table]))


def parse_deliveries(landing_files: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Parse sales, customers and products from complete folders, with a status for each line.

    Incomplete folders are recorded in ``skipped_folders`` and rejected lines in ``quarantine``.
    """
    skipped = _log_skipped_folders(landing_files, output_dir)
    parse_tasks = [
        partial(_parse_source_table, landing_files, skipped, table)
        for table in SOURCE_SCHEMAS
    ]
    parsed_dfs = run_concurrently(landing_files.sparkSession, parse_tasks)
    write_table(
        reduce(DataFrame.union, map(rejected_lines, parsed_dfs)),
        output_dir,
        "quarantine",
    )
    return dict(zip(SOURCE_SCHEMAS, parsed_dfs))


def _get_valid_source_rows(
    lines: DataFrame, table: str, options: StarOptions
) -> DataFrame:
    """Return valid rows, applying the active filter only to files with an ``is_active`` column."""
    passes_filter = ~F.col("has_flag") | passes_active_filter(
        lines, options.drop_inactive_products
    )
    valid_rows = lines.where((F.col("status") == OK) & passes_filter)
    return valid_rows.select(*FOLDER_KEY, *SOURCE_SCHEMAS[table].names)


def _build_folder_summary(summary: SummarySpec) -> SummarySpec:
    """Return a copy of the summary spec that also groups by folder.

    Unit totals that overflow bigint become null so that one folder cannot fail the whole refresh.
    """
    safe_units = replace(UNITS_SOLD, finish=lambda units: units.try_cast("bigint"))
    measures = tuple(
        safe_units if measure is UNITS_SOLD else measure for measure in summary.measures
    )
    return replace(summary, measures=measures).within(FOLDER_KEY)


def _log_unit_overflows(by_product: DataFrame, output_dir: str) -> None:
    """Write the keys of overflowed unit totals to ``oversized_totals`` and log their count."""
    overflow_keys = by_product.where(F.col(UNITS_SOLD.name).isNull()).select(
        *FOLDER_KEY, *BY_PRODUCT.keys
    )
    overflows = write_table(overflow_keys, output_dir, "oversized_totals")
    overflow_count, first_folder = overflows.agg(F.count("*"), F.min("folder")).first()
    if overflow_count:
        message = "%d totals of units are too large, first in %s; all are in %s/oversized_totals"
        log.warning(message, overflow_count, first_folder, output_dir)


def refresh_deliveries(
    landing_files: DataFrame, output_dir: str, options: StarOptions
) -> dict[str, DataFrame]:
    """Overwrite the six output tables from all complete folders and return them by name.

    Also writes ``skipped_folders``, ``quarantine`` (rejected lines) and ``oversized_totals``
    (products whose unit totals overflow bigint).
    """
    parsed_tables = parse_deliveries(landing_files, output_dir)
    sources = {
        table: _get_valid_source_rows(df, table, options)
        for table, df in parsed_tables.items()
    }
    star = build_star_schema(
        sources, replace(options, drop_inactive_products=False), FOLDER_KEY
    )

    tables = {name: df for name, df in star.items() if name not in SUMMARIES}
    output_tables = write_tables(tables, output_dir)
    summaries = {
        summary.name: summary.of(output_tables["fact_orders"]).orderBy(*summary.keys)
        for summary in map(_build_folder_summary, SUMMARIES.values())
    }
    output_tables |= write_tables(summaries, output_dir)
    _log_unit_overflows(output_tables[BY_PRODUCT.name], output_dir)
    return output_tables


def delivery_folder_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a star schema for each complete delivery and return the regional summaries."""
    output_tables = refresh_deliveries(
        read_table(spark, data_dir, "landing_files"),
        resolve_output_folder(spark, output_dir),
        StarOptions(as_of=EXTRACT_TIME),
    )
    return output_tables["summary_by_region"]
