"""Maintain a summary incrementally from the sales feed, without re-aggregating all sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.operators.changes import (
    as_unchanged,
    change_order,
    is_delete,
    latest_changes,
    remaining_batches,
)
from tallystar.operators.joins import repeated_customers, splittable
from tallystar.operators.key_sets import KeySet
from tallystar.operators.star import build_fact
from tallystar.operators.summaries import BY_REGION, LINE_COUNT_COLUMN, SummarySpec
from tallystar.sinks.tables import BatchLog
from tallystar.sinks.versioned import VersionedTable
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import FEED_CUTOFFS, read_sources, read_table
from tallystar.sources.schemas import LINE_KEY
from tallystar.workspace import resolve_output_folder

_LINE_VERSION_COLUMNS = (*LINE_KEY, "changed_at", "change_id")


class IncrementalSummary:
    """Stored, incrementally maintained totals for a :class:`SummarySpec`.

    A ledger records each order line's contribution to each group. A change appends reversals of
    the line's current entries plus its new entries, and only these deltas are added to the
    totals. The ledger is append-only, so write volume is proportional to batch size.

    Batch N is committed as version N of the totals. The commit comes last, so retries are
    idempotent: an interrupted batch is reprocessed from the start and a committed one is skipped.
    """

    def __init__(
        self, path: str, spec: SummarySpec, customers: DataFrame, products: DataFrame
    ):
        self._summary = spec
        required_columns = {*spec.keys, *(measure.source for measure in spec.measures)}
        needs_customer_columns = not required_columns.isdisjoint(
            customers.drop("customer_id").columns
        )
        self._customers = (
            customers if needs_customer_columns else repeated_customers(customers)
        )
        self._products = products
        self._ledger = BatchLog(customers.sparkSession, f"{path}/ledger")
        self._totals = VersionedTable(customers.sparkSession, f"{path}/totals")

    @property
    def next_batch_no(self) -> int:
        """The last committed batch number plus one."""
        return (self._totals.version or 0) + 1

    def load(self, sales: DataFrame) -> None:
        """Load the sales extract as batch 0, unless the summary already exists."""
        if not self._totals.has(0):
            with small_partition_settings(sales):
                entries = self._book(0, self._entries(as_unchanged(sales)))
            self._totals.commit(0, self._summary.add_up(entries))

    def apply(self, batch_no: int, changes: DataFrame) -> None:
        """Apply a batch of changes to the totals. Batch numbers increase from 1."""
        if self._totals.has(batch_no):
            return
        totals = self._totals.read()
        deltas = self._book(batch_no, self._bookings(batch_no, changes))
        updated = self._summary.add_up(
            totals.unionByName(deltas.select(*totals.columns))
        )
        self._totals.commit(batch_no, updated.where(F.col(LINE_COUNT_COLUMN) > 0))

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Return the summary as of the given batch, defaulting to the latest."""
        return self._summary.finish(self._totals.read(version=batch_no))

    def _entries(self, sales: DataFrame, *passthrough_columns: str) -> DataFrame:
        fact = build_fact(sales, self._customers, self._products)
        return self._summary.line_parts(
            fact, *_LINE_VERSION_COLUMNS, *passthrough_columns
        )

    def _book(self, batch_no: int, entries: DataFrame) -> DataFrame:
        return self._ledger.put(batch_no, entries.sortWithinPartitions("order_id"))

    def _history(self, batch_no: int, changes: DataFrame) -> DataFrame:
        """Sum the changed lines' prior ledger entries by line, version and group."""
        # Changes cluster on recent orders, so a range filter enables data skipping via Parquet statistics.
        min_id, max_id = changes.agg(F.min("order_id"), F.max("order_id")).first()
        in_range = self._ledger.read(before=batch_no).where(
            F.col("order_id").between(min_id, max_id)
        )
        return (
            KeySet(changes, LINE_KEY)
            .named(in_range)
            .transform(splittable, *LINE_KEY)
            .groupBy(*_LINE_VERSION_COLUMNS, *self._summary.keys)
            .agg(*[F.sum(part).alias(part) for part in self._summary.part_names])
        )

    def _bookings(self, batch_no: int, changes: DataFrame) -> DataFrame:
        """Return reversals and new entries for lines whose latest change is newer than the stored one.

        A delete writes zero-valued entries, which act as tombstones in the ledger.
        """
        latest = latest_changes(changes, LINE_KEY).withColumn(
            "sign", (~is_delete()).cast("int")
        )
        history = self._history(batch_no, changes).withColumn("sign", F.lit(-1))
        line_window = Window.partitionBy(*LINE_KEY)
        is_stored = F.col("sign") < 0
        stored_version = F.col("last_order")
        incoming_version = F.col("offered_order")
        return (
            history.unionByName(self._entries(latest, "sign"))
            .withColumns(
                {
                    "last_order": F.max(F.when(is_stored, change_order())).over(
                        line_window
                    ),
                    "offered_order": F.max(F.when(~is_stored, change_order())).over(
                        line_window
                    ),
                }
            )
            .where(stored_version.isNull() | (incoming_version > stored_version))
            .where(~is_stored | (change_order() == stored_version))
            .select(
                *_LINE_VERSION_COLUMNS,
                *self._summary.keys,
                *[
                    (F.col(part) * F.col("sign")).alias(part)
                    for part in self._summary.part_names
                ],
            )
        )


def summary_region_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = FEED_CUTOFFS,
) -> DataFrame:
    """Apply the sales feed to the stored regional summary, and return it as of each batch."""
    sources = read_sources(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/live_{BY_REGION.name}"
    summary = IncrementalSummary(
        path, BY_REGION, sources["customers"], sources["products"]
    )
    summary.load(sources["sales"])
    feed = read_table(spark, data_dir, "sales_feed")
    for batch_no, changes in remaining_batches(feed, cutoffs, summary.next_batch_no):
        summary.apply(batch_no, changes)
    snapshots = [*map(summary.read, range(1, len(cutoffs) + 1)), summary.read()]
    numbered = [
        df.select(F.lit(n).alias("batch_no"), "*") for n, df in enumerate(snapshots, 1)
    ]
    return reduce(DataFrame.union, numbered)
