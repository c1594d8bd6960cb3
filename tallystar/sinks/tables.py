"""Writers for plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.columns import column
from tallystar.session import run_concurrently
from tallystar.workspace import resolve_output_folder

_BATCH_ID_COLUMN = "batch_id"

# Parquet falls back to plain encoding when a column's dictionary exceeds the size limit, 1 MB by
# default. This limit fits about 300,000 product names, and larger pages improve Zstandard's
# compression ratio.
COMPACT_OPTIONS = {
    "parquet.dictionary.page.size": str(8 << 20),
    "parquet.page.row.count.limit": "1000000",
    "parquet.compression.codec.zstd.level": "9",
}


def parquet_writer(rows: DataFrame, compact: bool = False) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the user has configured a codec.

    ``compact`` also applies ``COMPACT_OPTIONS``, with user-configured values taking precedence.
    """
    get_conf = rows.sparkSession.conf.get
    writer = rows.write.option(
        "compression", get_conf("spark.sql.parquet.compression.codec", "zstd")
    )
    if compact:
        for key, value in COMPACT_OPTIONS.items():
            writer = writer.option(
                key, get_conf(key, get_conf(f"spark.hadoop.{key}", value))
            )
    return writer


def write_table(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Overwrite table ``name`` under ``output_dir`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{name}"
    parquet_writer(rows, compact).mode("overwrite").partitionBy(*partition_by).parquet(
        path
    )
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.select(*map(column, rows.columns)) if partition_by else stored


def write_compacted(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Rebalance by any partition columns, then call :func:`write_table` with ``compact=True``.

    Small partitions are written as a single file; large ones are split across tasks.
    """
    rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
    return write_table(rebalanced, output_dir, name, partition_by, compact=True)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write independent tables concurrently under one directory using :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    folder = resolve_output_folder(spark, output_dir)
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


class BatchLog:
    """A Parquet table with one ``batch_id=N`` partition per batch.

    Writes are idempotent: a retried batch overwrites its partition, so a stream with
    at-least-once delivery stores each row exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema: StructType | None = None

    def put(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        partition_path = f"{self._path}/{_BATCH_ID_COLUMN}={batch_id}"
        parquet_writer(rows).mode("overwrite").parquet(partition_path)
        self._schema = rows.schema
        return self._spark.read.schema(rows.schema).parquet(partition_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        rows = reader.parquet(self._path)
        return (
            rows if before is None else rows.where(F.col(_BATCH_ID_COLUMN) < before)
        ).drop(_BATCH_ID_COLUMN)
