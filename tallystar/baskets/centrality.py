"""Weighted PageRank over the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.baskets.orders import PAIR_COLUMNS, Baskets
from tallystar.operators.joins import broadcast_if_small, splittable
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def _compute_rank_contributions(
    scores: DataFrame, edges: DataFrame, bulk_lines: DataFrame | None
) -> DataFrame:
    """Return the incoming rank contributions for one iteration as (product_id, amount) rows.

    Bulk orders have no explicit edges. Their contributions are summed per order, and each product
    receives the order total minus its own contribution.
    """
    contributions = edges.join(scores, "product_id").select(
        "partner_id", F.col("score") * F.col("part")
    )
    if bulk_lines is not None:
        own_contribution = F.col("score") / F.col("companions")
        scored_lines = bulk_lines.join(scores, "product_id")
        order_totals = scored_lines.groupBy("order_id").agg(
            F.sum(own_contribution).alias("pool")
        )
        bulk_contributions = bulk_lines.join(
            splittable(order_totals, "order_id"), "order_id"
        )
        contributions = contributions.union(
            bulk_contributions.select("product_id", "pool")
        )
        contributions = contributions.union(
            scored_lines.select("product_id", -own_contribution)
        )
    return contributions.toDF("product_id", "amount")


def rank_by_centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's partner count and PageRank, with edges weighted by shared orders.

    Products only ever ordered alone are dangling nodes, whose score is redistributed across all
    products. They all have the same score, so it is tracked as a scalar and they skip the joins.
    """
    products = materialize(baskets.products().drop("orders"))
    is_dangling = F.col("companions") == 0
    product_count, dangling_count = products.agg(
        F.count("*"), F.count_if(is_dangling)
    ).first()
    weighted_degrees = broadcast_if_small(products, product_count)
    edge_weight = (F.col("ordinary_orders") / F.col("companions")).alias("part")
    edges = materialize(
        baskets.ordinary_pairs()
        .join(weighted_degrees, "product_id")
        .select(*PAIR_COLUMNS, "bulk_orders", edge_weight)
    )
    partial_counts = (
        edges.where(F.col("bulk_orders") == 0).groupBy("product_id").count()
    )
    bulk_lines = None
    if baskets.bulk:
        bulk_lines = materialize(
            baskets.bulk.lines.join(weighted_degrees, "product_id")
        )
        partial_counts = partial_counts.union(baskets.bulk.partner_counts())

    uniform_score = 1 / max(product_count, 1)
    base_score = uniform_score
    scores = products.where(~is_dangling).select(
        "product_id", F.lit(base_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * dangling_count * base_score
        ) * uniform_score
        previous_scores = broadcast_if_small(
            splittable(scores, "product_id"), product_count
        )
        contributions = _compute_rank_contributions(
            previous_scores, edges, bulk_lines
        ).groupBy("product_id")
        scores = contributions.agg(
            (base_score + damping * F.sum("amount")).alias("score")
        )
        # With bulk orders, each iteration reads the scores three times, which would triple the plan size.
        if baskets.bulk or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    partner_counts = partial_counts.groupBy("product_id").agg(
        F.sum("count").alias("partner_count")
    )
    return (
        products.select("product_id")
        .join(partner_counts, "product_id", "left")
        .join(scores, "product_id", "left")
        .fillna({"partner_count": 0, "score": base_score})
    )


def product_anchor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return rank_by_centrality(Baskets.of(read_table(spark, data_dir, "raw_sales")))
