"""Tests for the shuffle, storage and memory footprint of jobs. All rows are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallystar.deliveries.consolidated import consolidate
from tallystar.incremental.erasure import customer_contact_erasure
from tallystar.incremental.live_summary import IncrementalSummary
from tallystar.operators import joins
from tallystar.operators.star import StarOptions
from tallystar.operators.summaries import BY_REGION, BY_REP, build_summaries
from tallystar.plans.star_schema import read_fact
from tallystar.plans.steps import sales_with_customers
from tallystar.plans.surrogate_keys import star_surrogate_keys
from tallystar.quality.reconciliation import reconcile_summaries, summary_reconciliation
from tallystar.quality.validation import sales_validation
from tallystar.reports.change_drivers import DIMENSIONS, explain_changes
from tallystar.reports.products import (
    best_sellers,
    launch_ramp,
    ramp_by_age,
    top_products_by_region,
)
from tallystar.reports.representatives import rank_representatives, rep_leaderboard
from tallystar.sinks import exports
from tallystar.sources.extracts import FEED_END, read_sources, read_table
from tallystar.sources.schemas import SALES
from tests.comparison import assert_same_rows
from tests.footprint import measured
from tests.tables import change, customer, product, sale, values, write_inputs

SALES_COUNT = 6000

# Per-task memory limit, set below the in-memory size of the skewed customer's sales.
HOT_BYTES = 320 << 20


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write inputs with many sales, few change events, and far more customers than products."""
    sales = [
        sale(
            order_id=f"O{n}",
            customer_id=f"C{n % 500}",
            order_date=f"2025-0{n % 3 + 3}-10",
        )
        for n in range(SALES_COUNT)
    ]
    customers = [customer(customer_id=f"C{n}") for n in (0, *range(500))]
    updated_sales = [sales[0] | {"quantity": 2}, sales[999] | {"quantity": 3}]
    return write_inputs(
        tmp_path_factory.mktemp("shop") / "with space",
        raw_sales=sales,
        raw_customers=customers,
        raw_products=[product()],
        sales_feed=[
            change(n, "update", "2026-01-05", row)
            for n, row in enumerate(updated_sales)
        ],
        customer_feed=[change(1, "delete", "2026-01-05", customers[7])],
    )


def test_small_customers_are_not_expanded_into_all_grouping_sets(spark):
    customer_id = F.floor(F.col("id") / 2)
    is_q2 = F.col("id") % 2 == 1
    fact_df = spark.range(4000).select(
        F.make_date(F.lit(2025), 1 + 3 * is_q2.cast("int"), F.lit(1)).alias(
            "order_date"
        ),
        *[
            (customer_id % cardinality).alias(name)
            for name, cardinality in zip(DIMENSIONS, (2, 3, 5, 7, 2000))
        ],
        F.when(is_q2 & (customer_id % 6 == 0), 30.0).otherwise(10.0).alias("revenue"),
    )
    with measured(spark) as metrics:
        top_drivers = values(
            explain_changes(fact_df, count=1).where("place = 1"), *DIMENSIONS
        )
    assert top_drivers == [(0, 0, None, None, None)]
    assert 0 < metrics.shuffled_rows < 16_000


@pytest.fixture
def large_batches(monkeypatch) -> None:
    """Treat every set of keys as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def crowd(spark, shop_dir, tmp_path_factory) -> tuple:
    """Return a session and data directory where products can be broadcast but customers cannot."""
    session = spark.newSession()
    data_dir = tmp_path_factory.mktemp("crowd")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    sources = read_sources(spark, shop_dir)
    padding = F.concat(
        *[F.sha2(F.concat("customer_id", F.lit(str(n))), 512) for n in range(8)]
    )
    sources["customers"] = sources["customers"].withColumn("customer_name", padding)
    for name, df in sources.items():
        df.write.parquet(f"{data_dir}/raw_{name}.parquet")
    return session, str(data_dir)


def test_incremental_summary_initial_load_does_not_shuffle_sales(crowd, tmp_path):
    sales_df, customers_df, products_df = read_sources(*crowd).values()
    with measured(crowd[0]) as metrics:
        summary = IncrementalSummary(str(tmp_path), BY_REP, customers_df, products_df)
        summary.load(sales_df)
    assert values(summary.read(), "total_orders") == [(6012,)]
    assert 0 < metrics.shuffled_rows < SALES_COUNT / 2


def test_incremental_batch_does_not_shuffle_existing_sales(
    spread_spark, shop_dir, tmp_path, large_batches
):
    sales_df, customers_df, products_df = read_sources(spread_spark, shop_dir).values()
    summary = IncrementalSummary(str(tmp_path), BY_REGION, customers_df, products_df)
    summary.load(sales_df)
    with measured(spread_spark) as metrics:
        summary.apply(1, read_table(spread_spark, shop_dir, "sales_feed"))
    assert values(summary.read(), F.sum("total_revenue")) == [(601_600.0,)]
    assert 0 < metrics.shuffled_rows < SALES_COUNT / 4


@pytest.fixture(scope="module")
def hot(spark, shop_dir, tmp_path_factory) -> tuple:
    """Return a session without auto-broadcast and a directory with 400 MB of sales for one customer."""
    session = spark.newSession()
    data_dir = tmp_path_factory.mktemp("hot")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = {
        name: F.lit(value).cast(SALES[name].dataType) for name, value in sale().items()
    }
    columns["order_id"] = F.concat(F.col("id").cast("string"), F.lit("x" * 4000))
    sales_df = spark.range(0, 100_000, numPartitions=16).withColumns(columns).drop("id")
    sales_df.write.parquet(f"{data_dir}/raw_sales.parquet")
    for table in ("raw_customers", "raw_products", "customer_feed"):
        read_table(spark, shop_dir, table).write.parquet(f"{data_dir}/{table}.parquet")
    return session, str(data_dir)


def test_validation_bounds_task_memory_under_skew(hot):
    with measured(hot[0]) as metrics:
        assert sales_validation(*hot).isEmpty()
    assert metrics.shuffled_rows and metrics.task_memory < HOT_BYTES


def assert_sales_not_shuffled(crowd, job, build_report) -> None:
    with measured(crowd[0]) as metrics:
        rows = values(job(*crowd))
    assert_same_rows(rows, values(build_report(read_fact(*crowd))))
    assert rows and 0 < metrics.shuffled_rows < SALES_COUNT / 2


def test_launch_ramp_does_not_shuffle_sales_by_customer(crowd):
    assert_sales_not_shuffled(crowd, launch_ramp, ramp_by_age)


def test_best_sellers_does_not_shuffle_sales_by_customer(crowd):
    assert_sales_not_shuffled(crowd, top_products_by_region, best_sellers)


def test_reconciliation_does_not_shuffle_sales_by_customer(crowd):
    sales_df = read_table(*crowd, "raw_sales")
    assert_sales_not_shuffled(
        crowd,
        summary_reconciliation,
        lambda fact_df: reconcile_summaries(
            sales_df, fact_df, build_summaries(fact_df)
        ),
    )


@pytest.mark.parametrize(("compression", "suffix"), [("auto", ".gz"), ("none", ".csv")])
def test_large_export_is_gzipped_unless_compression_is_disabled(
    spark, tmp_path, monkeypatch, compression, suffix
):
    monkeypatch.setattr(exports, "GZIP_ABOVE_BYTES", 0)
    data_dir = write_inputs(tmp_path, raw_sales=[sale(sales_rep=' a,"b"\r\nc')])
    sales_df = read_table(spark, data_dir, "raw_sales")
    path = exports.write_csv(
        {"sales": sales_df}, data_dir, {"sales": "out"}, compression
    )["sales"]
    assert {part.suffix for part in tmp_path.glob("out/part-*")} == {suffix}
    assert values(exports.read_export(spark, path, sales_df.schema)) == values(sales_df)


def test_surrogate_key_assignment_bounds_task_memory_under_skew(hot):
    with measured(hot[0]) as metrics:
        assert star_surrogate_keys(*hot).count() == 100_000
    assert metrics.shuffled_rows and metrics.task_memory < HOT_BYTES


def test_customer_join_bounds_task_memory_under_skew(hot):
    with measured(hot[0]) as metrics:
        sales_with_customers(*hot).write.format("noop").mode("overwrite").save()
    assert metrics.shuffled_rows and metrics.task_memory < HOT_BYTES


def test_large_deliveries_keep_small_dimensions_broadcastable(
    spark, shop_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    large_file = (
        "branch/notes.txt",
        FEED_END,
        random.Random(0).randbytes(500_000).hex(),
    )
    files = [dict(zip(("file_path", "modified_at", "file_text"), large_file))]
    landing_df = read_table(
        session, write_inputs(tmp_path, landing_files=files), "landing_files"
    )
    sources = read_sources(session, shop_dir)
    with measured(session) as metrics:
        tables = consolidate(sources, landing_df, f"{tmp_path}/out", StarOptions())
    assert tables["fact_orders"].count() == 6012
    assert 0 < metrics.shuffled_rows < SALES_COUNT / 2


def test_erasure_bounds_task_memory_under_skew(hot):
    with measured(hot[0]) as metrics:
        assert values(customer_contact_erasure(*hot), F.sum("fact_rows")) == [
            (100_000,)
        ]
    assert metrics.shuffled_rows and metrics.task_memory < HOT_BYTES


def test_publishing_bounds_task_memory_under_skew(hot, tmp_path):
    with measured(hot[0]) as metrics:
        tables = exports.publish_bi_tables(
            {"fact_orders": read_fact(*hot)}, "hot", str(tmp_path)
        )
    assert hot[0].table(tables["fact_orders"]).count() == 100_000
    assert metrics.shuffled_rows and metrics.task_memory < HOT_BYTES


def test_leaderboard_does_not_shuffle_sales_by_customer(crowd):
    assert_sales_not_shuffled(crowd, rep_leaderboard, rank_representatives)
