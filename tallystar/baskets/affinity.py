"""Product affinity for cross-selling: the products most often purchased with each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.baskets.orders import Baskets
from tallystar.operators.ordering import top_n_per_group
from tallystar.sources.extracts import read_table


def closest_partners(
    baskets: Baskets, count: int = 5, min_orders: int = 2, only: DataFrame | None = None
) -> DataFrame:
    """Return each product's top ``count`` partners by shared orders (at least ``min_orders``).

    ``confidence`` is the fraction of the product's orders that contain the partner. ``lift`` is
    confidence divided by the fraction of all orders that contain the partner. Pass ``only``, a
    DataFrame of product ids, to return partners for just those products.
    """
    pairs = baskets.frequent_pairs(min_orders, best=count)
    if only is not None:
        pairs = pairs.join(only, "product_id", "left_semi")
    top_pairs = top_n_per_group(
        pairs, ["product_id"], [F.desc("pair_orders"), "partner_id"], count
    )
    product_orders = baskets.product_orders
    confidence = F.col("pair_orders") / F.col("orders")
    return (
        top_pairs.join(product_orders, "product_id")
        .join(product_orders.toDF("partner_id", "partner_orders"), "partner_id")
        .select(
            "product_id",
            "place",
            "partner_id",
            "pair_orders",
            confidence.alias("confidence"),
            (confidence * baskets.order_count() / F.col("partner_orders")).alias(
                "lift"
            ),
        )
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, with confidence and lift."""
    return closest_partners(Baskets.of(read_table(spark, data_dir, "raw_sales")))
