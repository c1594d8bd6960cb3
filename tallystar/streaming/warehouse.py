"""Streaming jobs that incrementally update warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.deliveries.ingest import get_valid_sales, parse_sales_files
from tallystar.functions.money import total_money
from tallystar.incremental.live_summary import IncrementalSummary
from tallystar.operators.changes import is_insert
from tallystar.operators.cleaning import prepare_sales
from tallystar.operators.star import build_fact
from tallystar.operators.summaries import SummarySpec
from tallystar.session import run_concurrently
from tallystar.sinks.tables import BatchLog
from tallystar.sources.landing import BAD_NUMBER, MALFORMED, OK, rejected_lines
from tallystar.sources.schemas import LANDING_FILES, SALES
from tallystar.streaming.base import FeedJob, StreamJob, deduplicate_changes


class FactAppend(FeedJob):
    """Enrich each new order line from the sales feed and append it to ``fact_orders`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, folder)
        self._customers = customers
        self._products = products
        self._fact = BatchLog(spark, f"{folder}/fact_orders")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_changes(
            stream_df.where(is_insert()).select("change_id", *SALES.names)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._fact.put(batch_id, build_fact(changes, self._customers, self._products))

    def result(self) -> DataFrame:
        return self._fact.read()


class SummaryStream(FeedJob):
    """Maintain a summary of ``sales`` by applying the feed's inserts, updates and deletes.

    No streaming state is needed: a duplicate change is ignored because it is not newer than the
    one already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        summary: SummarySpec,
        sales: DataFrame,
        customers: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, folder)
        self._sales = sales
        self._summary = IncrementalSummary(
            f"{folder}/{summary.name}", summary, customers, products
        )

    def set_up(self) -> None:
        self._summary.load(self._sales)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._summary.apply(batch_id + 1, changes)

    def result(self) -> DataFrame:
        return self._summary.read()


def build_file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Summarize each parsed sales file: record counts by status, revenue and order date range."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"{status}_rows")
        for status in (OK, MALFORMED, BAD_NUMBER)
    ]
    grouped_by_file = prepare_sales(parsed_df).groupBy("file_path", "modified_at")
    return grouped_by_file.agg(
        *status_counts,
        total_money("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


class LandingIngest(StreamJob):
    """Ingest each landed sales file once into ``delivered_sales``, ``quarantine`` and ``ledger``.

    Previously seen file paths are skipped. The ledger is written last, so any file it lists has
    been fully loaded.
    """

    input_schema = LANDING_FILES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = BatchLog(spark, f"{folder}/delivered_sales")
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")
        self.ledger = BatchLog(spark, f"{folder}/ledger")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            F.col("file_path").endswith("/sales.csv")
        ).dropDuplicates(["file_path"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_sales_files(batch_df)
        writes = [
            partial(self.sales.put, batch_id, get_valid_sales(parsed_df)),
            partial(self.quarantine.put, batch_id, rejected_lines(parsed_df)),
        ]
        run_concurrently(self.spark, writes)
        self.ledger.put(batch_id, build_file_ledger(parsed_df))

    def result(self) -> DataFrame:
        return self.ledger.read()
