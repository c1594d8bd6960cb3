"""Frequent itemset mining for product bundles of any size.

Each pass extends the itemsets by one product and prunes the infrequent ones. Each row is one
occurrence of an itemset in a basket, and support counts are plain aggregations over those rows,
which avoids data skew from popular products and large orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.baskets.orders import PAIR_COLUMNS, Baskets
from tallystar.functions.money import total
from tallystar.operators.joins import broadcast_if_small
from tallystar.sources.extracts import read_table
from tallystar.sources.schemas import LINE_KEY
from tallystar.workspace import materialize

MIN_ORDERS = 10


def _extend_regular_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by one product, emitting a row per remaining (``later``) basket product."""
    remaining_products = F.col("later")
    return occurrences.select(
        "*", F.posexplode(remaining_products).alias("at", "added")
    ).select(
        F.array_append("product_ids", F.col("added")).alias("product_ids"),
        "orders",
        "order_size",
        F.slice(remaining_products, F.col("at") + 2, F.size(remaining_products)).alias(
            "later"
        ),
    )


def _get_frequent_successors(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return frequent pairs, directed from lower to higher support to limit best-seller fan-out."""
    products = materialize(baskets.products().select("product_id", "orders"))
    product_sort_key = F.struct(F.col("orders"), F.col("product_id"))
    partner_sort_key = F.struct(
        F.col("partner_orders").alias("orders"), F.col("partner_id").alias("product_id")
    )
    return materialize(
        baskets.frequent_pairs(min_orders)
        .join(products, "product_id")
        .join(products.toDF("partner_id", "partner_orders"), "partner_id")
        .where(product_sort_key < partner_sort_key)
        .select(*PAIR_COLUMNS)
    )


def _extend_bulk_itemsets(
    occurrences: DataFrame, successors: DataFrame, bulk_lines: DataFrame
) -> DataFrame:
    """Extend each itemset once per successor of its last ``product_id`` found in the bulk order."""
    candidates = occurrences.join(successors, "product_id").select(
        F.sort_array(F.array_append("product_ids", F.col("partner_id"))).alias(
            "product_ids"
        ),
        "orders",
        "order_size",
        "order_id",
        F.col("partner_id").alias("product_id"),
    )
    return candidates.join(bulk_lines.select(*LINE_KEY), list(LINE_KEY), "left_semi")


def find_bundles(baskets: Baskets, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return all itemsets of two or more products that appear in at least ``min_orders`` orders.

    ``exact_orders`` counts the orders that contain the itemset and no other products.
    """
    occurrences = _extend_regular_itemsets(
        baskets.ordinary.select(
            F.array().cast("array<string>").alias("product_ids"),
            "orders",
            F.size("products").alias("order_size"),
            F.col("products").alias("later"),
        )
    )
    if baskets.bulk:
        successors = _get_frequent_successors(baskets, min_orders)
        singleton_itemsets = baskets.bulk.lines.withColumns(
            {"product_ids": F.array("product_id"), "orders": F.lit(1)}
        )
        occurrences = occurrences.unionByName(
            singleton_itemsets, allowMissingColumns=True
        )

    is_whole_order = F.size("product_ids") == F.col("order_size")
    levels = []
    while True:
        candidates = _extend_regular_itemsets(occurrences)
        if baskets.bulk:
            bulk_candidates = _extend_bulk_itemsets(
                occurrences, successors, baskets.bulk.lines
            )
            candidates = candidates.unionByName(
                bulk_candidates, allowMissingColumns=True
            )
        support_counts = candidates.groupBy("product_ids").agg(
            F.size("product_ids").alias("bundle_size"),
            F.sum("orders").alias("order_count"),
            total(F.when(is_whole_order, F.col("orders"))).alias("exact_orders"),
        )
        levels.append(
            materialize(support_counts.where(F.col("order_count") >= min_orders))
        )
        # Apriori property: an n-itemset is frequent only if all n of its (n-1)-subsets are frequent.
        itemset_count = levels[-1].count()
        next_size = len(levels) + 2
        if itemset_count < next_size:
            return reduce(DataFrame.union, levels)
        frequent_itemsets = broadcast_if_small(
            levels[-1].select("product_ids"), itemset_count * next_size
        )
        occurrences = materialize(
            candidates.join(frequent_itemsets, "product_ids", "left_semi")
        )


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate bundles: all product sets that appear in at least ten orders."""
    return find_bundles(
        Baskets.of(read_table(spark, data_dir, "raw_sales"), min_lines=MIN_ORDERS)
    )
