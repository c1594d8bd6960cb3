"""Tests that streams match their reference SQL after a crash, given out-of-order edge-case data."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.cli import main
from tallystar.operators.summaries import BY_REP
from tallystar.sources.extracts import read_sources
from tallystar.streaming import sql
from tallystar.streaming.base import StreamJob, read_parquet_stream
from tallystar.streaming.monitors import (
    DiscountBursts,
    HourlyBookings,
    QuickCancellations,
)
from tallystar.streaming.warehouse import FactAppend, LandingIngest, SummaryStream
from tests.comparison import assert_matches_sql
from tests.tables import change, sale, values, write_parquet

FINAL_RESULT_SQL = {
    SummaryStream: sql.CURRENT_REP_SUMMARY_SQL,
    FactAppend: sql.BOOKED_FACT_SQL,
    HourlyBookings: sql.HOURLY_BOOKINGS_SQL,
    DiscountBursts: sql.DISCOUNT_BURSTS_SQL,
    QuickCancellations: sql.QUICK_CANCELLATIONS_SQL,
    LandingIngest: sql.FILE_LEDGER_SQL,
}


def write_micro_batch_files(table_file: str, folder: Path) -> None:
    """Write three files, one per micro-batch: two overlapping slices and an empty one."""
    table = pq.read_table(table_file)
    half = len(table) // 2
    folder.mkdir()
    for batch_id, rows in enumerate([table[:half], table[half // 2 :], table[:0]]):
        pq.write_table(rows, folder / f"{batch_id}.parquet")
        os.utime(folder / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))


def crash_after_second_batch(job: StreamJob) -> None:
    """Fail the job after its second batch is written but before the commit, forcing a replay."""
    original_process = job.process

    def process_then_crash(batch, batch_id: int) -> None:
        original_process(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    job.process = process_then_crash


def run_with_crash(
    spark, job_class: type[StreamJob], data_dir: str, folder: Path
) -> int:
    sales, customers, products = read_sources(spark, data_dir).values()
    extra_args = {
        FactAppend: (customers, products),
        SummaryStream: (BY_REP, sales, customers, products),
    }

    def create_job() -> StreamJob:
        return job_class(spark, str(folder / "job"), *extra_args.get(job_class, ()))

    table = "landing_files" if job_class is LandingIngest else "sales_feed"
    write_micro_batch_files(f"{data_dir}/{table}.parquet", folder / "arrivals")
    stream = read_parquet_stream(
        spark, str(folder / "arrivals"), job_class.input_schema, 1
    )
    failing_job = create_job()
    crash_after_second_batch(failing_job)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(stream)
    create_job().catch_up(stream)
    return assert_matches_sql(
        create_job().result(), FINAL_RESULT_SQL[job_class], data_dir
    )


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Run all streaming jobs concurrently, each in its own Spark session."""
    with ThreadPoolExecutor(len(FINAL_RESULT_SQL)) as pool:
        futures = {}
        for job_class in FINAL_RESULT_SQL:
            session = spark.newSession()
            session.conf.set("spark.sql.shuffle.partitions", "2")
            folder = tmp_path_factory.mktemp("stream")
            args = (session, job_class, awkward_dir, folder)
            futures[job_class] = pool.submit(run_with_crash, *args)
        yield futures


@pytest.mark.parametrize("job_class", FINAL_RESULT_SQL)
def test_restarted_stream_has_no_data_loss_or_duplicates(runs, job_class):
    assert runs[job_class].result() > 0


def test_late_booking_merges_two_bursts_in_a_later_run(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallystar.cli.build_session", lambda settings: spread_spark)
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "bursts")

    def ingest_and_get_bursts(event_times: dict[int, str]) -> list[tuple]:
        bookings = [
            change(key, "insert", ts, sale(discount=0.5))
            for key, ts in event_times.items()
        ]
        write_parquet(
            input_dir / f"{max(event_times)}.parquet",
            DiscountBursts.input_schema,
            bookings,
        )
        main(
            [
                "stream",
                "discount_alerts",
                "--arrivals",
                str(input_dir),
                "--output",
                output_dir,
            ]
        )
        bursts_df = DiscountBursts(spread_spark, output_dir).result()
        return values(bursts_df, "line_count", "revenue", "alert")

    assert (
        ingest_and_get_bursts({1: "2026-01-31 12:00", 2: "2026-02-01 12:00"})
        == [(1, 50.0, False)] * 2
    )
    assert ingest_and_get_bursts({1: "2026-01-31 12:00", 3: "2026-02-01 03:00"}) == [
        (3, 150.0, True)
    ]
