"""Latency and completeness metrics for the change feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import seconds_between
from tallystar.sources.extracts import read_table

FEEDS = ("sales_feed", "customer_feed")


def measure_feed_latency(feed: DataFrame) -> DataFrame:
    """Compute arrival latency metrics for each day on which the source changed.

    ``complete_on`` is the earliest date on which a report for ``change_day`` would have been final.
    """
    days_late = F.datediff("received_at", "changed_at")
    delay_seconds = F.floor(seconds_between("changed_at", "received_at")).cast("bigint")
    return (
        feed.groupBy("change_id", "changed_at", "received_at")
        .count()
        .groupBy(F.col("changed_at").cast("date").alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("repeated_deliveries"),
            F.count_if(days_late <= 0).alias("in_same_day"),
            F.count_if(days_late <= 1).alias("in_by_next_day"),
            F.count_if(days_late <= 7).alias("in_within_week"),
            F.max(delay_seconds).alias("longest_delay_seconds"),
            F.max("received_at").cast("date").alias("complete_on"),
        )
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival latency for each feed, to decide when a period can be closed."""
    latency_reports = [
        measure_feed_latency(read_table(spark, data_dir, feed)).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, latency_reports)
