"""SCD Type 2 customer history and point-in-time joins of bookings to customer versions.

The feed is skewed: one customer can account for a third of its rows. Timelines are therefore split
into ranges instead of using one window partition per customer
(see :mod:`tallystar.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import line_revenue
from tallystar.operators.changes import as_unchanged, is_delete, is_insert
from tallystar.operators.ordering import (
    lead_value,
    group_max,
    apply_distributed_window,
    lag_value,
    running_max,
    running_sum,
)
from tallystar.sinks.tables import write_table
from tallystar.sources.extracts import read_table

# A change to any of these columns creates a new version.
TRACKED_COLUMNS = ("segment", "country", "credit_limit")


def build_customer_history(customers: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per customer and version of the tracked columns.

    ``valid_from`` is inclusive, and null for the version in the extract. ``valid_to`` is
    exclusive, and null while the version is current.
    """
    state = F.struct(*TRACKED_COLUMNS)
    event_keys = ("customer_id", "changed_at", "change_id")
    window_keys = (["customer_id"], ["changed_at"])
    # Keep the latest event per customer and timestamp. A null state marks a delete.
    events = (
        as_unchanged(customers.where(all_not_null("customer_id")))
        .select(*event_keys, state.alias("state"))
        .union(customer_feed.select(*event_keys, F.when(~is_delete(), state)))
        .groupBy("customer_id", "changed_at")
        .agg(F.max(F.struct("change_id", "state"))["state"].alias("state"))
    )
    event = F.struct("changed_at", "state")
    with_previous = apply_distributed_window(
        events, *window_keys, before=lag_value(event)
    )
    changes = with_previous.where(
        ~F.col("state").eqNullSafe(F.col("before.state"))
    ).drop("before")
    starts_version = all_not_null("state")
    versioned_changes = apply_distributed_window(
        changes,
        *window_keys,
        version_no=running_sum(starts_version.cast("int")),
        after=lead_value(event),
    )
    return versioned_changes.where(starts_version).select(
        "customer_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )


def join_bookings_to_versions(sales_feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich each booked line with the customer's version at booking time and current segment.

    This as-of join sorts bookings and versions into one timeline and forward-fills the latest
    version. A range join would compare each of a customer's bookings with all of their versions.
    """
    booking_columns = ("change_id", "order_id", "customer_id", "changed_at", "revenue")
    bookings = sales_feed.where(is_insert()).withColumn("revenue", line_revenue())
    version_starts = versions.select(
        "customer_id",
        F.col("valid_from").alias("changed_at"),
        F.struct("version_no", "segment", "country", "valid_to").alias("version"),
    )
    # Version rows have a null change_id, so they sort before bookings with the same timestamp.
    timeline = apply_distributed_window(
        bookings.select(*booking_columns)
        .distinct()
        .unionByName(version_starts, allowMissingColumns=True),
        ["customer_id"],
        ["changed_at", "change_id"],
        then=running_max(F.col("version")),
        last=group_max(F.col("version")),
    )
    is_valid_at_booking = F.coalesce(
        F.col("changed_at") < F.col("then.valid_to"), F.lit(True)
    )
    as_of_version = F.when(is_valid_at_booking, F.col("then"))
    return timeline.where(all_not_null("change_id")).select(
        *booking_columns,
        *[
            as_of_version[name].alias(name)
            for name in ("version_no", "segment", "country")
        ],
        F.when(F.col("last.valid_to").isNull(), F.col("last.segment")).alias(
            "current_segment"
        ),
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "raw_customers")
    return build_customer_history(
        customers, read_table(spark, data_dir, "customer_feed")
    )


def dim_customers_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's segment, country and credit limit."""
    return write_table(
        _read_versions(spark, data_dir), output_dir, "dim_customers_history"
    )


def segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order line with the customer's segment and country as of booking time."""
    sales_feed = read_table(spark, data_dir, "sales_feed")
    return join_bookings_to_versions(sales_feed, _read_versions(spark, data_dir))
