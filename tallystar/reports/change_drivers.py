"""Attribute quarter-over-quarter revenue changes to slices of the business.

A *slice* fixes some of the dimensions, e.g. one category in one region. Ranking by absolute change
would just select the largest slices, so each is scored by its *excess change*: the change beyond
that expected at the growth rate of all unattributed revenue. A greedy search reports the best
slice, removes its sales and repeats on the rest, so the reported changes never overlap. If the
first rows exceed the quarter's total change, a later row shows the offsetting change.

The revenue of each dimension value gives an upper bound on the score of any slice containing it.
Values whose bound is below a known slice's score are pruned (set to null) before slices are
generated. This never changes the best slice and avoids generating many slices per small customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_of, all_not_null
from tallystar.functions.money import cents, from_cents, safe_divide, total
from tallystar.operators.joins import broadcast_if_small, spread
from tallystar.operators.ordering import top_n_per_group
from tallystar.operators.periods import with_previous_period
from tallystar.plans.star_schema import read_fact
from tallystar.sinks.tables import write_table
from tallystar.sizing import small_partition_settings
from tallystar.workspace import materialize

DIMENSIONS = ("region", "segment", "category", "sales_rep", "customer_id")

_QUARTER_COLUMN = "quarter_start"
_AMOUNT_COLUMNS = ("previous_cents", "cents")
_DIMENSION_VALUE_COLUMNS = ("dimension", "value")

# Number of values per dimension, highest upper bound first, scored to set the pruning threshold.
_PRUNING_SEED_COUNT = 32


def _sum_amounts(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(_QUARTER_COLUMN, *keys).agg(
        *[total(name).alias(name) for name in _AMOUNT_COLUMNS]
    )


def _build_base_cells(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate current and previous quarter revenue at the finest grain, if both had sales."""
    lines = fact.where(all_not_null("order_date")).select(
        F.trunc("order_date", "quarter").alias(_QUARTER_COLUMN),
        *dimensions,
        F.coalesce(cents("revenue"), F.lit(0)).alias("cents"),
    )
    next_quarter = F.add_months(_QUARTER_COLUMN, 3)
    cells = with_previous_period(
        lines, dimensions, _QUARTER_COLUMN, next_quarter, ["cents"]
    )
    cells = write_table(cells, None, "cells")
    min_cell_count = F.least(*map(F.count, _AMOUNT_COLUMNS)).alias("compared")
    quarters = materialize(
        cells.groupBy(_QUARTER_COLUMN).agg(min_cell_count).where("compared > 0")
    )
    return cells.join(F.broadcast(quarters), _QUARTER_COLUMN, "left_semi")


def _excess_change(previous: Column, current: Column) -> Column:
    return F.col("direction") * (current - previous * F.col("pace"))


def _is_change_driver(previous: Column, current: Column) -> Column:
    return (_excess_change(previous, current) >= 1) & (
        F.col("direction") * (current - previous) > 0
    )


def _unpivot_dimensions(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot each cell to one row of amounts per ``dimension`` with a non-null ``value``."""
    values = F.array(*[F.col(name).cast("string") for name in dimensions])
    return cells.select(
        _QUARTER_COLUMN,
        *_AMOUNT_COLUMNS,
        F.posexplode(values).alias(*_DIMENSION_VALUE_COLUMNS),
    ).where(all_not_null("value"))


def _compute_value_bounds(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute revenue bounds for any subset of a dimension value's cells, in both quarters."""
    bound_exprs = [
        total(clamp(F.col(name), F.lit(0))).alias(f"{prefix}_{name}")
        for name in _AMOUNT_COLUMNS
        for prefix, clamp in (("least", F.least), ("most", F.greatest))
    ]
    value_bounds = (
        _unpivot_dimensions(cells, dimensions)
        .groupBy(_QUARTER_COLUMN, *_DIMENSION_VALUE_COLUMNS)
        .agg(*bound_exprs)
    )
    return write_table(value_bounds, None, "extremes")


def _prune_cells(
    cells: DataFrame,
    dimensions: Sequence[str],
    value_bounds: DataFrame,
    trends: DataFrame,
) -> DataFrame:
    """Null out values that cannot be in their quarter's best slice and re-aggregate the cells."""
    amount_bounds = [
        (F.col(f"least_{name}"), F.col(f"most_{name}")) for name in _AMOUNT_COLUMNS
    ]
    upper_bound = F.greatest(
        *[_excess_change(*corner) for corner in product(*amount_bounds)]
    ).alias("reach")
    score_bounds = value_bounds.join(trends, _QUARTER_COLUMN).select(
        _QUARTER_COLUMN, *_DIMENSION_VALUE_COLUMNS, upper_bound
    )
    seed_values = top_n_per_group(
        score_bounds,
        [_QUARTER_COLUMN, "dimension"],
        [F.desc("reach")],
        _PRUNING_SEED_COUNT,
    )
    seed_cells = _unpivot_dimensions(cells, dimensions).join(
        F.broadcast(seed_values), [_QUARTER_COLUMN, *_DIMENSION_VALUE_COLUMNS]
    )
    amounts = list(map(F.col, _AMOUNT_COLUMNS))
    thresholds = (
        _sum_amounts(seed_cells, *_DIMENSION_VALUE_COLUMNS)
        .join(trends, _QUARTER_COLUMN)
        .groupBy(_QUARTER_COLUMN)
        .agg(
            F.max(
                F.when(_is_change_driver(*amounts), _excess_change(*amounts)).otherwise(
                    1.0
                )
            ).alias("to_beat")
        )
    )
    candidates = materialize(
        score_bounds.join(F.broadcast(thresholds), _QUARTER_COLUMN).where(
            "reach >= to_beat"
        )
    )
    candidate_count = candidates.count()
    for index, name in enumerate(dimensions):
        dimension_candidates = candidates.where(F.col("dimension") == index).select(
            _QUARTER_COLUMN,
            F.col("value").alias("_value"),
            F.lit(True).alias("_contends"),
        )
        cells = (
            cells.withColumn("_value", F.col(name).cast("string"))
            .join(
                broadcast_if_small(dimension_candidates, candidate_count),
                [_QUARTER_COLUMN, "_value"],
                "left",
            )
            .withColumn(name, F.when(F.col("_contends"), F.col(name)))
            .drop("_value", "_contends")
        )
    return _sum_amounts(cells, *dimensions)


def _find_best_slices(
    cells: DataFrame, dimensions: Sequence[str], value_bounds: DataFrame
) -> DataFrame:
    """Return each quarter's slice with the largest excess change in the direction of the trend."""
    previous, current = map(F.col, _AMOUNT_COLUMNS)
    trends = _sum_amounts(cells).select(
        _QUARTER_COLUMN,
        F.signum(current - previous).alias("direction"),
        F.when(previous > 0, safe_divide(current, previous))
        .otherwise(1.0)
        .alias("pace"),
    )
    trends = F.broadcast(materialize(trends))
    # Explode each cell into every slice containing it: each dimension is fixed or null ("any").
    slices = spread(
        _prune_cells(cells, dimensions, value_bounds, trends),
        _QUARTER_COLUMN,
        *dimensions,
    )
    for name in dimensions:
        slice_values = F.when(all_not_null(name), F.array(F.lit(None), name))
        slices = slices.withColumn(name, F.explode_outer(slice_values))
    fixed_dimension_count = sum(all_not_null(name).cast("int") for name in dimensions)
    drivers = (
        _sum_amounts(slices, *dimensions)
        .join(trends, _QUARTER_COLUMN)
        .where((fixed_dimension_count > 0) & _is_change_driver(previous, current))
    )
    # Break ties in favour of the slice with the fewest fixed dimensions.
    sort_order = [
        _excess_change(previous, current).desc(),
        fixed_dimension_count,
        *map(F.desc, dimensions),
    ]
    return top_n_per_group(drivers, [_QUARTER_COLUMN], sort_order, 1).select(
        _QUARTER_COLUMN, *dimensions, *_AMOUNT_COLUMNS
    )


def explain_changes(
    fact: DataFrame, dimensions: Sequence[str] = DIMENSIONS, count: int = 4
) -> DataFrame:
    """Return up to ``count`` ranked slices per quarter, plus a row for the unattributed remainder.

    A null dimension means "any". A row covers the sales of its slice that no earlier ``place``
    covers, so a quarter's ``revenue_change`` values sum exactly to its ``quarter_change``.
    """
    with small_partition_settings(fact):
        cells = _build_base_cells(fact, dimensions)
        value_bounds = _compute_value_bounds(cells, dimensions)
    in_best_slice = all_of(
        F.col(f"best_{name}").isNull() | (F.col(name) == F.col(f"best_{name}"))
        for name in dimensions
    ) & (F.col(_QUARTER_COLUMN) == F.col(f"best_{_QUARTER_COLUMN}"))
    step_results = []
    for step in range(count):
        best_slices = materialize(_find_best_slices(cells, dimensions, value_bounds))
        step_results.append(best_slices.withColumn("step", F.lit(step)))
        broadcast_slices = F.broadcast(
            best_slices.toDF(*[f"best_{name}" for name in best_slices.columns])
        )
        cells = cells.join(broadcast_slices, in_best_slice, "left_anti")
    step_results.append(_sum_amounts(cells).withColumn("step", F.lit(count)))

    quarter_window = Window.partitionBy(_QUARTER_COLUMN)
    change = F.col("cents") - F.col("previous_cents")
    quarter_change = F.sum(change).over(quarter_window)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), step_results
    ).select(
        _QUARTER_COLUMN,
        F.row_number().over(quarter_window.orderBy("step")).alias("place"),
        (F.col("step") == count).alias("is_remainder"),
        *dimensions,
        from_cents("previous_cents").alias("previous_revenue"),
        from_cents("cents").alias("revenue"),
        from_cents(change).alias("revenue_change"),
        from_cents(quarter_change).alias("quarter_change"),
        safe_divide(change, quarter_change).alias("share_of_change"),
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices that best explain each quarter's revenue change."""
    return explain_changes(read_fact(spark, data_dir))
