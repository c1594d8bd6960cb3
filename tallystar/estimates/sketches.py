"""Approximate distinct counts, percentiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import total_money
from tallystar.operators.cleaning import prepare_sales
from tallystar.sinks.tables import write_table
from tallystar.sources.extracts import read_table

# 2**14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

KEY_COLUMNS = ("customer_id", "product_id", "sales_rep")


def sketch_buyers(sales: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of buyers and an exact line count per region and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), REGISTER_BITS)
    return (
        prepare_sales(sales)
        .where(all_not_null("customer_id", "region", "order_date"))
        .groupBy("region", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.count("*").alias("line_count"), buyer_sketch.alias("buyers"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by region and month. Null keys mark subtotals and the grand total."""
    return sketches.cube("region", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
    )


def estimate_order_values(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per region and year, without interpolating between orders."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY)
    return (
        prepare_sales(sales)
        .where(all_not_null("order_id", "region", "revenue", "order_date"))
        .groupBy("region", F.year("order_date").alias("order_year"), "order_id")
        .agg(total_money("revenue").alias("value"))
        .groupBy("region", "order_year")
        .agg(
            F.count("*").alias("order_count"),
            *[
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values in at least a ``support`` fraction of each column's non-null rows, in one pass.

    Values with a frequency below ``support / 2`` are never reported. The cutoff is midway between
    these two bounds, and the frequent-items sketch is sized so that its maximum error is small
    relative to the gap between them.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    top_items = F.call_function(
        "approx_top_k", F.col("value"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .where(all_not_null("value"))
        .groupBy("column_name")
        .agg(top_items.alias("top"), F.count("*").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .where(F.col("estimated_rows") >= F.col("total_rows") * support * 0.75)
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches and estimate distinct buyers by region, month, both and overall."""
    sketches = sketch_buyers(read_table(spark, data_dir, "raw_sales"))
    estimates = estimate_buyers(write_table(sketches, output_dir, "buyer_sketches"))
    return write_table(estimates, output_dir, "approx_distinct_customers")


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per region and year."""
    return estimate_order_values(read_table(spark, data_dir, "raw_sales"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and sales reps account for at least 1% of order lines."""
    return find_heavy_hitters(read_table(spark, data_dir, "raw_sales"), KEY_COLUMNS)
