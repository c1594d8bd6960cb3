"""Tests for refresh shuffle and storage size at high product cardinality, using synthetic data."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.star import build_fact
from tallystar.operators.summaries import (
    BY_PRODUCT,
    SinglePassSummaries,
    build_summaries,
)
from tallystar.sinks.exports import new_release
from tallystar.sources.extracts import read_sources
from tests.comparison import assert_same_rows
from tests.footprint import measured
from tests.tables import values


def make_fact_df(spark: SparkSession, product_count: int, tasks: int) -> DataFrame:
    """Generate six order lines per product, cycling through the products round-robin."""
    return spark.range(0, 6 * product_count, 1, tasks).selectExpr(
        "string(id) AS order_id",
        f"md5(string(id % {product_count})) AS product_name",
        "'Tools' AS category",
        "'North' AS region",
        "'Rep' AS sales_rep",
        "2024 AS order_year",
        "1 AS order_quarter",
        "pmod(xxhash64(id, 1), 20) AS quantity",
        "pmod(xxhash64(id, 2), 50) / 100 AS discount",
        "pmod(xxhash64(id, 3), 100000) / 100 AS revenue",
        "pmod(xxhash64(id, 4), 40000) / 100 AS gross_profit",
        "pmod(xxhash64(id, 5), 9000) / 100 AS profit_margin_pct",
    )


def measure_fact_parquet_bytes(
    spark: SparkSession, folder: Path, product_count: int
) -> int:
    with new_release(spark, str(folder)) as release:
        names_df = make_fact_df(spark, product_count, tasks=1).select("product_name")
        assert release.store("fact_orders", names_df).count() == 6 * product_count
    return sum(file.stat().st_size for file in folder.glob("*/Fact_Orders/*.parquet"))


def test_product_name_storage_scales_with_row_count(spark, tmp_path):
    small_bytes = measure_fact_parquet_bytes(spark, tmp_path / "few", 2500)
    large_bytes = measure_fact_parquet_bytes(spark, tmp_path / "many", 25_000)
    assert large_bytes < 20 * small_bytes


def test_configured_dictionary_page_size_is_respected(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.dictionary.page.size", "1024")
    plain_encoded_bytes = measure_fact_parquet_bytes(
        session, tmp_path / "chosen", 25_000
    )
    assert plain_encoded_bytes > 2 * measure_fact_parquet_bytes(
        spark, tmp_path / "unchosen", 25_000
    )


def test_single_pass_summaries_add_little_shuffle_over_product_summary(spark):
    fact = make_fact_df(spark, 10_000, tasks=2)
    fact = fact.withColumn("product_name", fact.product_name.substr(1, 8))
    with measured(spark) as baseline_metrics:
        expected = values(BY_PRODUCT.of(fact))
    with measured(spark) as single_pass_metrics:
        summaries = SinglePassSummaries(fact)
    assert (
        0 < single_pass_metrics.shuffled_bytes < 1.05 * baseline_metrics.shuffled_bytes
    )
    assert sorted(values(summaries.tables()[BY_PRODUCT.name])) == sorted(expected)


def test_summaries_with_shared_columns_do_not_merge_groups(spark, awkward_dir):
    fact = build_fact(**read_sources(spark, awkward_dir))
    fact = fact.withColumns({"product_name": fact.sales_rep, "category": fact.region})
    summaries = SinglePassSummaries(fact)
    tables = summaries.tables()
    for name, expected in build_summaries(fact).items():
        assert tables[name].dtypes == expected.dtypes
        assert_same_rows(values(tables[name]), values(expected))
    assert summaries.line_count() == fact.count()
