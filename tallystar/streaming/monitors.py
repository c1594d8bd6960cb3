"""Streaming monitors for booking volume, discount bursts and quick cancellations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import format_year_month, seconds_between
from tallystar.functions.measures import is_high_discount, line_revenue
from tallystar.functions.money import cents, from_cents, total
from tallystar.operators.changes import is_delete, is_insert
from tallystar.operators.joins import pair_join
from tallystar.sinks.tables import BatchLog
from tallystar.sinks.versioned import VersionedTable
from tallystar.sources.schemas import LINE_KEY
from tallystar.streaming.base import FeedJob, deduplicate_changes

ONE_DAY = timedelta(days=1)


def _get_event_time_bounds(
    changes: DataFrame, margin: timedelta
) -> tuple[Column, Column]:
    """Return min and max ``changed_at``, padded by ``margin``, as literals for filter pushdown."""
    bounds = [F.min("changed_at") - F.lit(margin), F.max("changed_at") + F.lit(margin)]
    lower, upper = changes.agg(*[bound.cast("string") for bound in bounds]).first()
    return F.lit(lower).cast("timestamp_ntz"), F.lit(upper).cast("timestamp_ntz")


class HourlyBookings(FeedJob):
    """Aggregate bookings and revenue by region and event-time hour.

    Bookings received more than ``late_threshold`` after their event time are counted separately
    rather than dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_threshold: timedelta = ONE_DAY
    ):
        super().__init__(spark, folder)
        self._late_after = late_threshold
        self._hours = VersionedTable(
            spark, f"{folder}/hourly_bookings", format_year_month("hour_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bookings = stream_df.where(is_insert()).select(
            "change_id",
            "region",
            "changed_at",
            (
                F.col("received_at") - F.col("changed_at") > F.lit(self._late_after)
            ).alias("is_late"),
            is_high_discount().alias("high_discount"),
            line_revenue().alias("revenue"),
        )
        return deduplicate_changes(bookings)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._hours.has(batch_id):
            return
        is_late = F.col("is_late")
        measures = {
            "line_count": (~is_late).cast("bigint"),
            "high_discount_lines": (~is_late & F.col("high_discount")).cast("bigint"),
            "cents": F.when(~is_late, cents("revenue")),
            "late_lines": is_late.cast("bigint"),
            "late_cents": F.when(is_late, cents("revenue")),
        }
        measures_df = changes.select(
            "region",
            F.window("changed_at", "1 hour")["start"].alias("hour_start"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        months = [
            month
            for (month,) in changes.select(format_year_month("changed_at"))
            .distinct()
            .collect()
        ]
        if self._hours.version is not None:
            measures_df = measures_df.unionByName(self._hours.read(months))
        hourly_df = measures_df.groupBy("region", "hour_start").agg(
            *[total(name).alias(name) for name in measures]
        )
        self._hours.commit(batch_id, hourly_df, replacing=months)

    def result(self) -> DataFrame:
        return self._hours.read().select(
            "region",
            "hour_start",
            "line_count",
            "high_discount_lines",
            from_cents("cents").alias("revenue"),
            "late_lines",
            from_cents("late_cents").alias("late_revenue"),
        )


def merge_bursts(intervals: DataFrame) -> DataFrame:
    """Sessionize each sales rep's bookings and bursts, merging those less than a day apart.

    Intervals starting on the same calendar day always belong to the same burst. They are
    pre-aggregated so each window partition has at most one row per day, even for a hot key.
    """

    def aggregate_intervals(df: DataFrame, key: Column) -> DataFrame:
        aggregated_df = df.groupBy("sales_rep", key.alias("_burst")).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            F.max("max_discount").alias("max_discount"),
            total("cents").alias("cents"),
        )
        return aggregated_df.drop("_burst")

    rep_window = Window.partitionBy("sales_rep").orderBy("first_at")
    previous_end = F.max("last_at").over(
        rep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        aggregate_intervals(intervals, F.col("first_at").cast("date"))
        .withColumn("after_pause", F.col("first_at") - previous_end >= F.lit(ONE_DAY))
        .withColumn("burst_no", F.count_if("after_pause").over(rep_window))
    )
    return aggregate_intervals(sessionized_df, F.col("burst_no"))


class DiscountBursts(FeedJob):
    """Group each sales rep's high-discount bookings into bursts, split at gaps of a day or more.

    A burst with at least ``alert_threshold`` bookings is flagged as an alert. A late-arriving
    booking may merge two existing bursts.
    """

    def __init__(self, spark: SparkSession, folder: str, alert_threshold: int = 3):
        super().__init__(spark, folder)
        self._alert_from = alert_threshold
        self._bursts = VersionedTable(
            spark, f"{folder}/discount_bursts", format_year_month("last_at")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bookings = stream_df.where(
            is_insert() & is_high_discount() & F.col("sales_rep").isNotNull()
        )
        revenue = line_revenue().alias("revenue")
        return deduplicate_changes(
            bookings.select("change_id", "sales_rep", "changed_at", "discount", revenue)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._bursts.has(batch_id):
            return
        intervals = changes.select(
            "sales_rep",
            F.col("changed_at").alias("first_at"),
            F.col("changed_at").alias("last_at"),
            F.lit(1).alias("line_count"),
            F.col("discount").alias("max_discount"),
            cents("revenue").alias("cents"),
        )
        months = []
        if self._bursts.version is not None:
            # Prune partitions: bursts ending over a day before this batch's earliest booking can't change.
            (min_month,) = changes.agg(
                F.min(format_year_month(F.col("changed_at") - F.lit(ONE_DAY)))
            ).first()
            months = [
                month
                for month in self._bursts.partitions()
                if min_month and month >= min_month
            ]
            intervals = intervals.unionByName(self._bursts.read(months))
        self._bursts.commit(batch_id, merge_bursts(intervals), replacing=months)

    def result(self) -> DataFrame:
        derived_columns = {
            "revenue": from_cents("cents"),
            "alert": F.col("line_count") >= self._alert_from,
        }
        return self._bursts.read().withColumns(derived_columns).drop("cents")


def match_cancellations(
    booking_changes: DataFrame, cancellation_changes: DataFrame
) -> DataFrame:
    """Join bookings in the first input to cancellations in the second that follow within a day.

    The calendar day is part of the join key, so when a line is repeatedly booked and cancelled,
    each booking is compared only with cancellations from the same or the next day.
    """
    day = F.col("changed_at").cast("date")
    bookings = booking_changes.where(is_insert()).select(
        *LINE_KEY,
        F.col("change_id").alias("booking_id"),
        F.col("changed_at").alias("booked_at"),
        "sales_rep",
        "revenue",
        F.explode(F.array(day, F.date_add(day, 1))).alias("day"),
    )
    cancellations = cancellation_changes.where(is_delete()).select(
        *LINE_KEY,
        F.col("change_id").alias("cancellation_id"),
        F.col("changed_at").alias("cancelled_at"),
        day.alias("day"),
    )
    elapsed_seconds = seconds_between("booked_at", "cancelled_at")
    return (
        pair_join(bookings, cancellations, [*LINE_KEY, "day"])
        .where(elapsed_seconds.between(0, int(ONE_DAY.total_seconds())))
        .select(
            "booking_id",
            "cancellation_id",
            *LINE_KEY,
            "sales_rep",
            F.floor(elapsed_seconds).cast("bigint").alias("seconds_to_cancel"),
            "revenue",
        )
    )


class QuickCancellations(FeedJob):
    """Detect bookings cancelled within a day, regardless of event arrival order.

    Each pair is written exactly once, by the batch containing whichever event arrives last.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pairs = BatchLog(spark, f"{folder}/quick_cancellations")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes = stream_df.where(is_insert() | is_delete()).withColumn(
            "revenue", line_revenue()
        )
        cdc_columns = ("change_id", "change_type", "changed_at")
        return deduplicate_changes(
            changes.select(*cdc_columns, *LINE_KEY, "sales_rep", "revenue")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        in_time_range = F.col("changed_at").between(
            *_get_event_time_bounds(changes, ONE_DAY)
        )
        prior_changes = self.journal.read(before=batch_id).where(in_time_range)
        newly_booked = match_cancellations(changes, changes.unionByName(prior_changes))
        newly_cancelled = match_cancellations(prior_changes, changes)
        self._pairs.put(batch_id, newly_booked.union(newly_cancelled))

    def result(self) -> DataFrame:
        return self._pairs.read()
