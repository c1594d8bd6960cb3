"""Backfill sales with the attributes of late-arriving customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import line_revenue
from tallystar.operators.changes import is_delete, latest_changes
from tallystar.operators.joins import splittable
from tallystar.sinks.versioned import VersionedTable
from tallystar.sources.extracts import read_sources, read_table
from tallystar.workspace import resolve_output_folder

REPAIRED, PENDING = "repaired", "pending"

_SALE_COLUMNS = ("order_id", "product_id", "customer_id", "revenue")
_BACKFILL_COLUMNS = ("customer_name", "segment", "country")


def find_orphaned_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales whose non-null customer id is missing from the customer extract."""
    with_customer_id = sales.where(all_not_null("customer_id")).withColumn(
        "revenue", line_revenue()
    )
    orphans = with_customer_id.join(customers, "customer_id", "left_anti").select(
        *_SALE_COLUMNS
    )
    return splittable(orphans, "customer_id")


def repair_orphans(orphans: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Backfill the latest customer attributes, marking each sale ``repaired`` or ``pending``."""
    changes = customer_feed.select(
        "customer_id",
        "change_id",
        "change_type",
        "changed_at",
        "received_at",
        *_BACKFILL_COLUMNS,
    )
    latest = latest_changes(
        changes, ["customer_id"], first_received_at=F.min("received_at")
    )
    current_customers = splittable(latest.where(~is_delete()), "customer_id")
    status = F.when(all_not_null("change_id"), REPAIRED).otherwise(PENDING)
    return orphans.join(current_customers, "customer_id", "left").select(
        *_SALE_COLUMNS, status.alias("status"), *_BACKFILL_COLUMNS, "first_received_at"
    )


def late_customer_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill orphaned sales whose customer record has arrived, and leave the rest pending.

    Subsequent runs on the same ``output_dir`` process only the pending sales.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/late_customer_sales"
    table = VersionedTable(spark, path, F.col("status"))
    if table.has(0):
        version = table.version + 1
        pending_sales = table.read([PENDING]).select(*_SALE_COLUMNS)
    else:
        sources = read_sources(spark, data_dir)
        version = 0
        pending_sales = find_orphaned_sales(sources["sales"], sources["customers"])
    repairs = repair_orphans(
        pending_sales, read_table(spark, data_dir, "customer_feed")
    )
    table.commit(version, repairs, replacing=[PENDING])
    return table.read()
