"""Ranks, running totals and lag/lead over groups that may be too large for one task.

A Spark window sends each group to one task. :func:`apply_distributed_window` instead splits the
rows into range partitions of similar size, regardless of group boundaries. It evaluates the window
within each partition, then adjusts the result using one partial aggregate from each of the group's
other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.operators.joins import left_join
from tallystar.workspace import materialize

_PARTITION_ID_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class DistributedWindowFunction:
    """A window function evaluated across range partitions in three steps.

    Attributes:
        summary: Partial aggregate of a group's rows in one partition.
        carry: Takes that aggregate and a window over the group's partitions, and returns the value
            to carry in from the other partitions.
        result: Takes the carry value (null if none) and the partition-local window, and returns
            the final value.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]


def _sum_preceding_partitions(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(*_PRECEDING_FRAME))


def rank() -> DistributedWindowFunction:
    """Rank each row as 1 plus the number of rows that sort strictly before it."""
    return DistributedWindowFunction(
        F.count("*"),
        _sum_preceding_partitions,
        lambda carry, window: F.coalesce(carry, F.lit(0)).cast("bigint")
        + F.rank().over(window),
    )


def running_sum(value: Column) -> DistributedWindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return DistributedWindowFunction(
        F.sum(value),
        _sum_preceding_partitions,
        lambda carry, window: (
            F.coalesce(carry, F.lit(0))
            + F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME))
        ),
    )


def group_sum(value: Column) -> DistributedWindowFunction:
    """Compute the sum of a non-null value over the whole group."""
    return DistributedWindowFunction(
        F.sum(value),
        lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, window: F.coalesce(
            carry, F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def running_max(value: Column) -> DistributedWindowFunction:
    """Compute the cumulative maximum, including the current row and ignoring nulls."""
    return DistributedWindowFunction(
        F.max(value),
        lambda summary, slices: F.max(summary).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: F.greatest(
            carry, F.max(value).over(window.rowsBetween(*_CUMULATIVE_FRAME))
        ),
    )


def group_max(value: Column) -> DistributedWindowFunction:
    """Compute the maximum over the whole group, ignoring nulls."""
    return DistributedWindowFunction(
        F.max(value),
        lambda summary, slices: F.max(summary).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, window: F.coalesce(
            carry, F.max(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def lag_value(value: Column) -> DistributedWindowFunction:
    """Get the previous row's value. Values must be non-null and ascending in the window order."""
    return DistributedWindowFunction(
        F.max(value),
        lambda summary, slices: F.lag(summary).over(slices),
        lambda carry, window: F.coalesce(F.lag(value).over(window), carry),
    )


def lead_value(value: Column) -> DistributedWindowFunction:
    """Get the next row's value. Values must be non-null and ascending in the window order."""
    return DistributedWindowFunction(
        F.min(value),
        lambda summary, slices: F.lead(summary).over(slices),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


def apply_distributed_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **functions: DistributedWindowFunction,
) -> DataFrame:
    """Add a column for each window function, grouped by ``keys`` and sorted by ``order_by``.

    With no keys, all rows form one group. Rows that tie on ``order_by`` stay in one partition, so
    pre-aggregate frequent ties or add a tiebreaker column.
    """
    # Range bounds are sampled, so materialize to ensure both passes see the same partitions.
    ranged_df = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(
        ranged_df.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )
    if (num_partitions := partitioned_df.rdd.getNumPartitions()) > 1:
        carries = F.broadcast(
            _compute_partition_carries(partitioned_df, keys, functions)
        )
        # Keep one task per range partition; hashing the partition IDs would cause collisions.
        aligned_df = partitioned_df.repartitionById(
            num_partitions, _PARTITION_ID_COLUMN
        )
        partitioned_df = left_join(
            aligned_df, carries, [_PARTITION_ID_COLUMN, *keys], match_null_keys=True
        )
    else:
        partitioned_df = partitioned_df.withColumns(
            {name: F.lit(None) for name in functions}
        )
    window = Window.partitionBy(_PARTITION_ID_COLUMN, *keys).orderBy(*order_by)
    results = {
        name: function.result(F.col(name), window)
        for name, function in functions.items()
    }
    return partitioned_df.withColumns(results).drop(_PARTITION_ID_COLUMN)


def _compute_partition_carries(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    functions: Mapping[str, DistributedWindowFunction],
) -> DataFrame:
    """Compute per-partition carry values for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows
    per partition. The window sees one row per partition of a group, so it stays small even without
    keys.
    """
    partial_aggs = partitioned_df.groupBy(_PARTITION_ID_COLUMN, *keys).agg(
        *[function.summary.alias(name) for name, function in functions.items()]
    )
    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    carries = {
        name: function.carry(F.col(name), window)
        for name, function in functions.items()
    }
    is_split = F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)) > 1
    return (
        partial_aggs.withColumns({**carries, "_split": is_split})
        .where("_split")
        .drop("_split")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark limits each task to ``n`` rows per group before the shuffle, so skewed groups are safe
    (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute cumulative counts per group and distinct value, for exact percentiles.

    ``value_rows`` is the value's frequency, ``last_position`` is the cumulative row count in
    ascending value order, and ``group_rows`` is the group size.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"))
    weight = F.col("value_rows")
    return apply_distributed_window(
        counts_df,
        keys,
        [value_col],
        last_position=running_sum(weight),
        group_rows=group_sum(weight),
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile aggregate over :func:`compute_cumulative_counts` rows."""
    meets_percentile = F.col("last_position") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(meets_percentile, F.col(value_col)))
