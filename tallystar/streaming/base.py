"""Base classes for streaming jobs: checkpointing, triggers and exactly-once batch processing.

No job sets a watermark, because late-arriving sales must never be dropped. The state that a
watermark would bound (hourly aggregates, bursts, open bookings) is persisted in tables instead,
and each batch reads only the time range it affects. Spark may replay a batch with the same ID
after a restart, so every write is keyed by batch ID to make it idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystar.session import temporary_default_settings, temporary_settings
from tallystar.sinks.tables import BatchLog
from tallystar.sources.schemas import SALES_FEED

# Deduplication state (seen change IDs) grows with the feed, so keep it on disk and off the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint under ``folder``.

    A new job using the same folder resumes from the existing checkpoint.
    """

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def set_up(self) -> None:
        """Write any initial state required before the first batch. No-op by default."""
        return

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) if one is given.

        Without an interval, the query processes all available data and stops. ``state_partitions``
        defaults to the session's shuffle partition count and cannot change after the first start.
        """
        self.set_up()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with temporary_default_settings(
            self.spark, STATE_STORE_SETTINGS
        ), temporary_settings(self.spark, shuffle_conf):
            return (
                self.prepare(stream_df)
                .writeStream.foreachBatch(self.process)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.result()


class FeedJob(StreamJob):
    """Base class for sales feed jobs that stage each micro-batch in a ``journal`` first.

    Staging evaluates the batch exactly once, as its state store requires. The remaining work is a
    regular batch job over files of known size, where adaptive query execution can handle key skew.
    """

    input_schema = SALES_FEED

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = BatchLog(spark, f"{folder}/journal")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(self.journal.put(batch_id, batch_df), batch_id)

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch of change events from the journal."""


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate change events by ``change_id``, regardless of how late duplicates arrive."""
    return changes.dropDuplicates(["change_id"])
