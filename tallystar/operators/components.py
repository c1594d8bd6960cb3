"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import splittable
from tallystar.sinks.tables import write_table
from tallystar.workspace import resolve_output_folder

# Callers mostly pass star graphs centred on the minimum ID. These contract in one iteration when
# that ID is the representative.
_PASSES_BY_ID = 3


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours."""

    def build_sort_key(name: str) -> Column:
        priority = F.lit(0) if seed < _PASSES_BY_ID else F.xxhash64(F.lit(seed), name)
        return F.struct(priority.alias("number"), F.col(name).alias("holder"))

    min_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return splittable(
        edges.groupBy("node").agg(min_key["holder"].alias("leader")), "node"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of each edge with their representatives."""
    return (
        edges.join(representatives, "node")
        .join(representatives.toDF("neighbour", "neighbour_leader"), "neighbour")
        .select(
            F.col("leader").alias("node"), F.col("neighbour_leader").alias("neighbour")
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge list as (node, component) rows.

    Each iteration shrinks the graph by a constant factor, so even a long chain converges in a
    logarithmic number of iterations. Nodes with only self-loops are omitted.
    """
    src, dst = edges.columns
    bidirectional_edges = F.array(
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour")),
        F.struct(F.col(dst).alias("node"), F.col(src).alias("neighbour")),
    )
    current_edges = edges.select(F.inline(bidirectional_edges))
    folder = resolve_output_folder(edges.sparkSession)
    representative_maps = []
    for iteration in count():
        # Write a table so the planner sees the actual size. A checkpoint would propagate a join
        # size estimate that is cubed on every iteration.
        distinct_edges = current_edges.where(
            F.col("node") != F.col("neighbour")
        ).distinct()
        current_edges = write_table(distinct_edges, folder, f"links_{iteration}")
        if current_edges.isEmpty():
            break
        representative_maps.append(
            _select_representatives(current_edges, seed=iteration)
        )
        current_edges = _contract_edges(current_edges, representative_maps[-1])

    labels = current_edges.toDF("node", "component")
    for representatives in reversed(representative_maps):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels
