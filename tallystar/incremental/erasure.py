"""Erase deleted customers' contact data from stored tables and write an erasure receipt.

These tables are plain Parquet folders because a versioned table would retain the erased data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.filesystem import StoragePath
from tallystar.functions.columns import all_not_null
from tallystar.functions.money import total, total_money
from tallystar.operators.changes import is_delete, latest_changes
from tallystar.operators.joins import broadcast_if_small, left_join
from tallystar.operators.star import StarOptions, build_star_schema
from tallystar.session import run_concurrently
from tallystar.sinks.tables import write_table
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import EXTRACT_TIME, read_sources, read_table
from tallystar.workspace import materialize, resolve_output_folder

CONTACT_COLUMNS = ("customer_name", "email", "phone")

# Maps each table with contact data to its row count column in the receipt.
_ROW_COUNTS = {"fact_orders": "fact_rows", "dim_customers": "dimension_rows"}


def _count_contact_values() -> Column:
    return sum(all_not_null(name).cast("bigint") for name in CONTACT_COLUMNS)


def _read_if_committed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a stored table, or return None if it has no ``_SUCCESS`` marker."""
    path = StoragePath(spark, folder) / name
    return spark.read.parquet(path.location) if (path / "_SUCCESS").exists() else None


def erase_contacts(
    folder: str, name: str, first_rows: DataFrame, erased: DataFrame
) -> DataFrame:
    """Null out contact columns for the ``erased`` ids in a table initialized from ``first_rows``.

    Cleaned rows are written to a staging table before overwriting the original, so an interrupted
    run always leaves one complete copy to recover from. Returns the stored rows with their
    ``values_left``, unioned with rows holding each id's ``values_at_start``.
    """
    spark = erased.sparkSession
    staging_table = f"{name}_cleaned"
    baseline_table = f"{name}_opening_counts"
    stored = _read_if_committed(spark, folder, name)
    if stored is None:
        recovered = _read_if_committed(spark, folder, staging_table)
        stored = write_table(
            first_rows if recovered is None else recovered, folder, name
        )
    baseline_counts = _read_if_committed(spark, folder, baseline_table)
    if baseline_counts is None:
        counts = stored.groupBy("customer_id").agg(
            F.sum(_count_contact_values()).alias("values_at_start")
        )
        baseline_counts = write_table(counts, folder, baseline_table)

    flagged = left_join(
        stored, erased.withColumn("erased", F.lit(True)), ["customer_id"]
    )
    if not flagged.where(F.col("erased") & (_count_contact_values() > 0)).isEmpty():
        redacted_columns = {
            column: F.when(F.col("erased").isNull(), F.col(column))
            for column in CONTACT_COLUMNS
        }
        cleaned = write_table(
            flagged.withColumns(redacted_columns).drop("erased"), folder, staging_table
        )
        stored = write_table(cleaned, folder, name)
    with_counts = stored.withColumns(
        {"values_left": _count_contact_values(), _ROW_COUNTS[name]: F.lit(1)}
    )
    return with_counts.unionByName(baseline_counts, allowMissingColumns=True)


def customer_contact_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase deleted customers' contact data from the fact and dimension, and return a per-id receipt."""
    folder = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "customer_feed")
    changes = feed.select("customer_id", "change_type", "changed_at", "change_id")
    deleted_ids = (
        latest_changes(changes, ["customer_id"])
        .where(is_delete())
        .select("customer_id")
    )
    deleted_ids = materialize(deleted_ids)
    erased = broadcast_if_small(deleted_ids, deleted_ids.count())

    star = build_star_schema(
        read_sources(spark, data_dir), StarOptions(as_of=EXTRACT_TIME)
    )
    erasure_tasks = [
        partial(erase_contacts, folder, name, star[name], erased)
        for name in _ROW_COUNTS
    ]
    with small_partition_settings(star["fact_orders"]):
        fact, dimension = run_concurrently(spark, erasure_tasks)
    metrics = (
        fact.unionByName(dimension, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *[total(name).alias(name) for name in _ROW_COUNTS.values()],
            (total("values_at_start") - total("values_left")).alias("values_removed"),
            total("values_left").alias("values_left"),
            total_money("revenue").alias("total_revenue"),
        )
    )
    receipt = left_join(
        metrics, erased.withColumn("erased", F.lit(True)), ["customer_id"]
    ).select(
        "customer_id", all_not_null("erased").alias("erased"), *metrics.columns[1:]
    )
    return write_table(receipt, folder, "erasure_receipt")
