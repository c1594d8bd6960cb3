"""Totals for every combination of dashboard slicers, with exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import from_cents, total, total_cents
from tallystar.operators.joins import broadcast_if_small, left_join, spread
from tallystar.plans.star_schema import read_fact
from tallystar.workspace import materialize

SLICERS = ("region", "segment", "category", "order_year")

_DISTINCT_COUNT_COLUMNS = ("order_id", "customer_id")


def _count_distinct_per_cell(
    lines: DataFrame, cells: DataFrame, id_column: str
) -> DataFrame:
    """Count distinct ``id_column`` values per cube cell, in an output column of the same name.

    A distinct count inside a cube would replicate every line to every grouping level. Instead, ids
    that occur in the same set of base cells (most orders occur in only one) are collapsed to one
    weighted representative before expansion. Each id's set is bounded by the number of base cells.
    """
    slicers = cells.drop("cell").columns
    representatives = (
        lines.where(all_not_null(id_column))
        .groupBy(id_column)
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(F.min(id_column).alias("representative"), F.count("*").alias("weight"))
        .transform(spread, "representative")
    )
    grouping_levels = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(slicers) - 1)))
    masked_slicers = [
        F.when(F.getbit("grouping_level", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(reversed(slicers))
    ]
    return (
        representatives.select(
            "representative", "weight", F.explode("cells").alias("cell")
        )
        .join(cells, "cell")
        .withColumn("grouping_level", grouping_levels)
        .select("representative", "weight", "grouping_level", *masked_slicers)
        .distinct()
        .groupBy("grouping_level", *slicers)
        .agg(F.sum("weight").alias(id_column))
    )


def build_cube(fact: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Aggregate lines, orders, customers, units, revenue and profit for each subset of slicers.

    ``grouping_level`` has a bit set for each rolled-up slicer, with the last slicer as the
    lowest bit. It distinguishes a rolled-up slicer from a null in the data.
    """
    # Materialize so the fact joins run once; each line then refers to its base cell by numeric id.
    lines = materialize(
        fact.select(
            *slicers, *_DISTINCT_COUNT_COLUMNS, "quantity", "revenue", "gross_profit"
        )
    )
    totals = lines.groupBy(*slicers).agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        total_cents("revenue").alias("revenue_cents"),
        total_cents("gross_profit").alias("profit_cents"),
    )
    base_cells = materialize(totals.withColumn("cell", F.monotonically_increasing_id()))
    cell_lookup = broadcast_if_small(
        base_cells.select(*slicers, "cell"), base_cells.count()
    )
    lines = left_join(lines, cell_lookup, slicers, match_null_keys=True)

    sum_exprs = [F.sum(name).alias(name) for name in totals.drop(*slicers).columns]
    aggregates = base_cells.cube(*slicers).agg(
        F.grouping_id().alias("grouping_level"), *sum_exprs
    )
    for id_column in _DISTINCT_COUNT_COLUMNS:
        distinct_counts = _count_distinct_per_cell(lines, cell_lookup, id_column)
        aggregates = aggregates.unionByName(distinct_counts, allowMissingColumns=True)
    grouping_level = F.col("grouping_level").cast("int").alias("grouping_level")
    return aggregates.groupBy(grouping_level, *slicers).agg(
        total("line_count").alias("line_count"),
        total("order_id").alias("order_count"),
        total("customer_id").alias("customer_count"),
        total("units").alias("units"),
        from_cents(total("revenue_cents")).alias("total_revenue"),
        from_cents(total("profit_cents")).alias("total_profit"),
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of region, segment, category and year."""
    return build_cube(read_fact(spark, data_dir))
