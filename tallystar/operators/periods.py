"""Period-over-period comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_previous_period(
    totals: DataFrame,
    keys: Sequence[str],
    period: str,
    next_period: Column,
    values: Sequence[str],
) -> DataFrame:
    """Return ``values`` per key and period, with the prior period's as ``previous_<value>``.

    Equivalent to a full outer self-join, but scans ``totals`` once. A key present in only one of
    the two periods has nulls for the other.
    """
    target_periods = F.array(
        F.struct(F.col(period), F.lit(True).alias("_current")),
        F.struct(next_period.alias(period), F.lit(False).alias("_current")),
    )
    is_current = F.col("_current")
    return (
        totals.select(*keys, *values, F.inline(target_periods))
        .groupBy(*keys, period)
        .agg(
            *[F.sum(F.when(is_current, F.col(name))).alias(name) for name in values],
            *[
                F.sum(F.when(~is_current, F.col(name))).alias(f"previous_{name}")
                for name in values
            ],
        )
    )
