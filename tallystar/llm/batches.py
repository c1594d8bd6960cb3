"""Helpers for running NumPy code on the Arrow batches of a Spark task.

Batches are processed in slices of about 256 KiB of text. This keeps temporary arrays in the CPU
cache, and a task's memory use scales with its longest text rather than its batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm.arrays import find_run_starts, signed

SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64

# Spark defaults to batches of up to 64 MB, and both the JVM and Python buffer several times the batch size.
_ARROW_BATCH_LIMIT_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(8 * SLICE_BYTES),
)

# Output columns in schema order: Arrow arrays, NumPy arrays or lists.
BatchColumns = Sequence[pa.Array | np.ndarray | Sequence]


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``size`` bytes of text. Texts are never split."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = find_run_starts((np.cumsum(row_bytes) - row_bytes) // size).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch limit unless already set. Spark reads it at execution time."""
    if spark.conf.get(_ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT_CONF)


def _make_batch_builder(schema: str) -> Callable[[BatchColumns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        return pa.array(
            signed(values) if isinstance(values, np.ndarray) else values, data_type
        )

    return lambda columns: pa.record_batch(
        list(map(to_array, columns, arrow_schema.types)), arrow_schema
    )


def make_text_udf(
    func: Callable[..., BatchColumns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct of ``schema``. Its first argument is the text column."""
    _limit_arrow_batch_size(SparkSession.active())
    make_batch = _make_batch_builder(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            [values[row_slice] for values in columns]
            for row_slice in slice_bounds(columns[0])
        ]
        return pa.concat_arrays(
            [make_batch(func(*chunk)).to_struct_array() for chunk in chunks]
        )

    return F.arrow_udf(process_batch, StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of rows of ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    make_batch = _make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(make_batch, func(batches)), schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch["text"])
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, producing rows of ``schema``. The caller must bound group size."""
    make_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(make_batch(func(pa.concat_batches(group.to_batches()))))

    return df.groupBy(*keys).applyInArrow(process_group, schema)
