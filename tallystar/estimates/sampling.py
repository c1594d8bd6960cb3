"""Weighted sampling of sales for tools that cannot load the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import parse_iso_date
from tallystar.operators.joins import broadcast_if_small, left_join
from tallystar.operators.ordering import apply_distributed_window, running_sum
from tallystar.sinks.exports import export_csv
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize, resolve_output_folder

# The probability that a stratum has too few candidate rows is below exp(-SAMPLING_SAFETY_MARGIN).
SAMPLING_SAFETY_MARGIN = 40


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id_columns: Sequence[Column | str],
    downsample_factor: int = 1000,
    min_rows: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return an exact-size stratified sample with sampling weights.

    A stratum of ``n`` rows contributes ``ceil(n / downsample_factor)`` rows or ``min_rows``,
    whichever is larger, capped at ``n``.

    Each row is scored by hashing ``row_id_columns``, which must distinguish even exact duplicates,
    and the lowest-scoring rows are selected. Only candidates below a score threshold are shuffled
    and ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013).
    """
    stratum_size = F.col("stratum_rows")
    sample_size = F.col("_wanted")
    stratum_counts = materialize(
        df.groupBy(*strata)
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn(
            "_wanted",
            F.least(
                stratum_size,
                F.greatest(F.lit(min_rows), F.ceil(stratum_size / downsample_factor)),
            ),
        )
    )
    score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_id_columns), 11) / 2.0**53
    expected_candidates = (
        sample_size
        + SAMPLING_SAFETY_MARGIN
        + F.sqrt(SAMPLING_SAFETY_MARGIN**2 + 2 * SAMPLING_SAFETY_MARGIN * sample_size)
    )
    candidates = left_join(
        df.withColumn("_lot", score),
        broadcast_if_small(stratum_counts, stratum_counts.count()),
        strata,
        match_null_keys=True,
    ).where(F.col("_lot") < expected_candidates / stratum_size)
    ranked = apply_distributed_window(
        candidates, strata, ["_lot"], _drawn=running_sum(F.lit(1))
    )
    sample = ranked.where(F.col("_drawn") <= sample_size)
    return sample.select(
        *df.columns, stratum_size, (stratum_size / sample_size).alias("weight")
    )


def bi_sample_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a reproducible weighted sample of sales, stratified by region and year, as CSV."""
    sales = read_table(spark, data_dir, "raw_sales")
    row_id_columns = [
        F.col("_metadata.file_name"),
        F.col("_metadata.row_index"),
        *sales.columns,
    ]
    sales_with_year = sales.withColumn(
        "order_year", F.year(parse_iso_date("order_date"))
    )
    sample = materialize(
        stratified_sample(sales_with_year, ["region", "order_year"], row_id_columns)
    )
    export_csv(sample, f"{resolve_output_folder(spark, output_dir)}/sales_sample.csv")
    return sample
