"""Recommend products to each customer.

A product's score is its share of all customer-product pairs, plus its co-purchase confidence with
the products the customer has bought. Only the most closely related and the most popular
unpurchased products are scored, which avoids a cross join of customers and the full catalogue.

Products are keyed by popularity rank (``standing``); ``partner`` is a candidate product's key.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.baskets.affinity import closest_partners
from tallystar.baskets.orders import Baskets
from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.operators.cleaning import filter_active, prepare_sales_before
from tallystar.operators.ordering import (
    group_sum,
    apply_distributed_window,
    rank,
    top_n_per_group,
)
from tallystar.sinks.tables import write_table
from tallystar.sizing import small_partition_settings
from tallystar.sources.extracts import read_table

# Customers with more products than this are never collected into a single row.
GATHERED_PRODUCTS = 1000

# Growth factor for the length of the related-product lists on each iteration.
_DEEPENING = 16

_PURCHASE = ["customer_id", "standing"]
_OFFER = ["customer_id", "owned_count", "partner", "buyers"]


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return (product_id, standing, buyers), ranking the product with the most buyers as 1."""
    buyers = interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = apply_distributed_window(
        buyers, [], [F.desc("buyers"), "product_id"], standing=rank()
    )
    popularity = ranked.select("product_id", F.col("standing").cast("int"), "buyers")
    return write_table(popularity, None, "popularity")


def _recommendation_score(confidence: Column, interaction_count: int) -> Column:
    return confidence / F.col("owned_count") + F.col("buyers") / interaction_count


def _get_related_product_stats(related: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add the partner's buyer count and product's order count to :func:`closest_partners` rows."""
    orders = (
        F.round(F.col("pair_orders") / F.col("confidence"))
        .cast("bigint")
        .alias("orders")
    )
    stats = (
        related.join(popularity.toDF("partner_id", "partner", "buyers"), "partner_id")
        .join(popularity.drop("buyers"), "product_id")
        .select("standing", "place", "partner", "buyers", "pair_orders", orders)
    )
    return write_table(stats, None, "partners")


def _with_related_product_lists(
    interactions: DataFrame, related: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Attach each purchase's ``list`` of related products, as primitive arrays to cut shuffle size."""
    stat_cols = ["partner", "buyers", "pair_orders"]
    sorted_stats = F.sort_array(F.collect_list(F.struct("place", *stat_cols)))
    arrays = [sorted_stats[name].cast("array<int>").alias(name) for name in stat_cols]
    lists = related.repartition("standing").groupBy("standing", "orders").agg(*arrays)
    lists = popularity.drop("buyers").join(lists, "standing", "left")
    joined = interactions.join(write_table(lists, None, "partner_lists"), "product_id")
    return joined.select(
        "customer_id", F.struct("standing", "orders", *stat_cols).alias("list")
    )


def _aggregate_candidates(
    related_lists: DataFrame,
    top_buyer_counts: list[int],
    interaction_count: int,
    count: int,
) -> DataFrame:
    """Sum ``confidence`` for each customer's candidate products using a single shuffle.

    A full-length list with too few unpurchased products yields no candidates, only a row with its
    product in ``short``. Customers with no such row have final scores and keep their top ``count``.
    """
    purchased = F.col("owned")
    related = F.col("list.partner")
    max_rank = F.least(F.col("owned_count") + count, F.lit(len(top_buyer_counts)))
    unpurchased = F.slice(
        F.array_except(F.sequence(F.lit(1), max_rank), purchased), 1, count
    )
    buyer_counts = F.expr(f"array({', '.join(map(str, top_buyer_counts))})").cast(
        "array<int>"
    )
    popular = F.struct(
        F.lit(None).alias("standing"),
        F.lit(1).alias("orders"),
        unpurchased.alias("partner"),
        F.transform(unpurchased, lambda x: F.element_at(buyer_counts, x)).alias(
            "buyers"
        ),
        F.array_repeat(F.lit(0), count).alias("pair_orders"),
    )
    needs_expansion = (F.array_size(related) == 2 * count) & (
        F.array_size("new") < count
    )
    index = F.array_position(related, F.col("partner")) - 1
    candidates = (
        related_lists.repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            F.collect_list("list").alias("lists"),
            F.collect_list("list.standing").alias("owned"),
        )
        .withColumn("owned_count", F.array_size(purchased))
        .withColumn("list", F.explode(F.concat("lists", F.array(popular))))
        .withColumn("new", F.slice(F.array_except(related, purchased), 1, count))
        .withColumn("short", F.when(needs_expansion, F.col("list.standing")))
        .withColumn("partner", F.explode_outer(F.when(~needs_expansion, F.col("new"))))
        .withColumn("buyers", F.col("list.buyers")[index])
        .groupBy(*_OFFER, "short")
        .agg(
            F.sum(F.col("list.pair_orders")[index] / F.col("list.orders")).alias(
                "confidence"
            )
        )
    )
    customer_window = Window.partitionBy("customer_id")
    score = _recommendation_score(F.col("confidence"), interaction_count)
    score_rank = F.row_number().over(customer_window.orderBy(score.desc(), "partner"))
    should_keep = (score_rank <= count) | (F.count("short").over(customer_window) > 0)
    return (
        candidates.withColumn("is_kept", should_keep).where("is_kept").drop("is_kept")
    )


def _get_popular_candidates(
    purchased: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's ``count`` most popular unpurchased products.

    These rank in the top ``owned_count + count``, each within ``count`` ranks of the top or of a
    purchased product. This holds even for a customer who has bought nearly every product.
    """
    top_ranked = purchased.where(F.col("standing") < F.col("owned_count") + count)
    starts = top_ranked.unionByName(customers.withColumn("standing", F.lit(0)))
    next_ranks = F.sequence(F.col("standing") + 1, F.col("standing") + count)
    unpurchased = starts.withColumn("standing", F.explode(next_ranks)).join(
        purchased, _PURCHASE, "left_anti"
    )
    return unpurchased.withColumnRenamed("standing", "partner")


def _get_unpurchased_related_products(
    pending: DataFrame,
    purchased: DataFrame,
    related: DataFrame,
    baskets: Baskets,
    popularity: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` unpurchased related products for each ``pending`` purchase.

    The lists in ``related`` are expanded iteratively, and only for products where the previous
    list left a customer with too few unpurchased candidates.
    """
    purchased = purchased.select(*_PURCHASE).toDF("customer_id", "partner")
    purchase_window = Window.partitionBy(*_PURCHASE).orderBy("place")
    is_new = F.col("is_owned").isNull()
    depth = 2 * count
    results = []
    while True:
        is_last = F.col("place") == depth
        ranked = (
            pending.join(related, "standing")
            .join(
                purchased.withColumn("is_owned", F.lit(True)), purchased.columns, "left"
            )
            .where(is_new | is_last)
            .withColumn("new_so_far", F.count_if(is_new).over(purchase_window))
        )
        ranked = write_table(
            ranked.where(F.col("new_so_far") <= count), None, "unowned_partners"
        )
        previous_depth = depth // _DEEPENING if results else 0
        results.append(ranked.where(is_new & (F.col("place") > previous_depth)))
        pending = ranked.where(is_last & (F.col("new_so_far") < count)).select(
            *pending.columns
        )
        if pending.isEmpty():
            confidence = (F.col("pair_orders") / F.col("orders")).alias("confidence")
            return reduce(DataFrame.union, results).select(*_OFFER, confidence)
        depth *= _DEEPENING
        pending_ids = popularity.join(pending, "standing", "left_semi").select(
            "product_id"
        )
        expanded = closest_partners(
            baskets, depth, only=write_table(pending_ids, None, "wanted")
        )
        related = _get_related_product_stats(expanded, popularity)


def recommend_products(
    sales: DataFrame, products: DataFrame, cutoff: date, count: int = 5
) -> DataFrame:
    """Recommend ``count`` active, unpurchased products to each buyer as of the cutoff.

    Each purchase is shuffled by customer as one row with a short list of related products, then
    scored. Only the largest customers and lists that need expanding use a row per related product.
    """
    purchases = (
        prepare_sales_before(sales, cutoff)
        .where(all_not_null("customer_id") & is_purchase())
        .join(filter_active(products), "product_id", "left_semi")
        .select("order_id", "customer_id", "product_id", "quantity")
    )
    purchases = write_table(purchases, None, "purchases")
    interactions = write_table(
        purchases.select("customer_id", "product_id").distinct(), None, "bought"
    )
    popularity = _rank_by_popularity(interactions)
    interaction_count = interactions.count()
    baskets = Baskets.of(purchases)
    related = _get_related_product_stats(
        closest_partners(baskets, 2 * count), popularity
    )

    product_counts = interactions.groupBy("customer_id").agg(
        F.count("*").alias("owned_count")
    )
    is_large = F.col("owned_count") > GATHERED_PRODUCTS
    large_customers = write_table(
        product_counts.where(is_large), None, "large_customers"
    )
    regular_interactions = interactions.join(
        large_customers, "customer_id", "left_anti"
    )
    top_products = popularity.where(
        F.col("standing") <= GATHERED_PRODUCTS + count
    ).collect()
    top_buyer_counts = sorted((row.buyers for row in top_products), reverse=True)
    related_lists = _with_related_product_lists(
        regular_interactions, related, popularity
    )
    candidates = _aggregate_candidates(
        related_lists, top_buyer_counts, interaction_count, count
    )
    with small_partition_settings(purchases, shuffled_mb=4):
        candidates = write_table(candidates, None, "gathered_offers")

    to_expand = candidates.where(all_not_null("short")).select(
        "customer_id", "short", "owned_count"
    )
    pending_customers = (
        to_expand.select(*large_customers.columns).union(large_customers).distinct()
    )
    purchased = interactions.join(
        write_table(pending_customers, None, "unsettled"), "customer_id"
    )
    purchased = purchased.join(popularity, "product_id").select(
        *_PURCHASE, "owned_count"
    )
    purchased = write_table(purchased, None, "owned")
    large_customer_items = purchased.where(is_large)
    product_lookup = popularity.withColumnRenamed("standing", "partner")
    popular = _get_popular_candidates(
        large_customer_items, large_customers, count
    ).join(product_lookup, "partner")
    scored = (
        _get_unpurchased_related_products(
            large_customer_items.union(to_expand),
            purchased,
            related,
            baskets,
            popularity,
            count,
        )
        .union(popular.select(*_OFFER, F.lit(0.0)))
        .union(candidates.where(all_not_null("partner")).select(*_OFFER, "confidence"))
        .groupBy(*_OFFER)
        .agg(
            _recommendation_score(F.sum("confidence"), interaction_count).alias("score")
        )
    )
    top_n = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "partner"], count
    )
    return top_n.join(product_lookup, "partner").select(
        "customer_id", "place", "product_id", "score"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend five active products that each customer has not bought yet."""
    sales = read_table(spark, data_dir, "raw_sales")
    return recommend_products(
        sales, read_table(spark, data_dir, "raw_products"), cutoff
    )
