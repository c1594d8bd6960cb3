"""Orders as product baskets, with exact co-occurrence counts for product pairs.

An *ordinary* order has at most ``BULK_SIZE_THRESHOLD`` products, which bounds the fan-out of
exploding it into pairs. A *bulk* order may contain the entire catalog, so its products are never
collected into one row or exploded into pairs. They are counted by equivalence class instead:

* Products that appear in exactly the same bulk orders have the same *profile*, and one count per
  profile pair covers all of its product pairs.
* A profile's largest order is its *anchor*. A shared anchor is detected with an equality check,
  so the largest order overall is never self-joined.

Both order types are counted exactly: the threshold affects the algorithm, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.operators.joins import broadcast_if_small, pair_join, splittable
from tallystar.operators.ordering import top_n_per_group
from tallystar.sinks.tables import write_table
from tallystar.sources.schemas import LINE_KEY
from tallystar.workspace import materialize

BULK_SIZE_THRESHOLD = 64

PAIR_COLUMNS = ("product_id", "partner_id")
PROFILE_PAIR_COLUMNS = ("profile", "partner_profile")


def _same_anchor_flag() -> Column:
    """Return a column that is 1 if both profiles have the same anchor (largest order), else 0."""
    is_same_anchor = F.col("profile.anchor") == F.col("partner_profile.anchor")
    return F.coalesce(is_same_anchor.cast("int"), F.lit(0))


@dataclass(frozen=True)
class BulkOrders:
    """Orders that exceed the bulk size threshold.

    Attributes:
        lines: Deduplicated (order_id, product_id, order_size) rows.
        profiles: (product_id, profile) rows; ``profile.anchor`` is (order_size, order_id).
        overlaps: Symmetric (profile, partner_profile, beyond_anchor) rows counting the bulk orders
            two profiles share, excluding a common anchor. Pairs with a zero count are omitted.
    """

    lines: DataFrame
    profiles: DataFrame
    overlaps: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> BulkOrders:
        lines = materialize(lines.select(*LINE_KEY, "order_size").distinct())
        # A 128-bit fingerprint identifies each set of orders without collecting it.
        profile = F.struct(
            F.max(F.struct("order_size", "order_id")).alias("anchor"),
            F.bit_xor(F.xxhash64(F.lit(1), "order_id")).alias("high_bits"),
            F.bit_xor(F.xxhash64(F.lit(2), "order_id")).alias("low_bits"),
        )
        profiles = materialize(
            lines.groupBy("product_id").agg(profile.alias("profile"))
        )
        order_profiles = materialize(
            lines.join(profiles, "product_id").select("order_id", "profile").distinct()
        )
        is_anchor = F.col("order_id") == F.col("profile.anchor.order_id")
        anchor_rows = order_profiles.where(is_anchor)
        non_anchor_rows = order_profiles.where(~is_anchor)
        profile_pairs = [
            pair_join(left, right.toDF("order_id", "partner_profile"), ["order_id"])
            for left, right in (
                (non_anchor_rows, order_profiles),
                (anchor_rows, non_anchor_rows),
            )
        ]
        shared_orders = F.count("*").alias("beyond_anchor")
        overlaps = (
            DataFrame.union(*profile_pairs)
            .groupBy(*PROFILE_PAIR_COLUMNS)
            .agg(shared_orders)
        )
        return cls(lines, profiles, materialize(overlaps))

    @property
    def partner_profiles(self) -> DataFrame:
        """``profiles`` with its columns renamed to (partner_id, partner_profile)."""
        return self.profiles.toDF("partner_id", "partner_profile")

    def profiles_sharing(self, min_orders: int) -> DataFrame:
        """Return (profile, partner_profile, pair_orders) for pairs in at least ``min_orders`` bulk orders."""
        if min_orders < 2:
            raise ValueError("the minimum number of shared orders must be at least 2")
        shared_orders = (F.col("beyond_anchor") + _same_anchor_flag()).alias(
            "pair_orders"
        )
        return self.overlaps.select(*PROFILE_PAIR_COLUMNS, shared_orders).where(
            F.col("pair_orders") >= min_orders
        )

    def count_for(self, pairs: DataFrame) -> DataFrame:
        """Add a ``bulk_orders`` column counting the bulk orders that contain both products of a pair."""
        shared_orders = F.coalesce("beyond_anchor", F.lit(0)) + _same_anchor_flag()
        return (
            pairs.join(self.profiles, "product_id", "left")
            .join(self.partner_profiles, "partner_id", "left")
            .join(self.overlaps, list(PROFILE_PAIR_COLUMNS), "left")
            .select(*pairs.columns, shared_orders.alias("bulk_orders"))
        )

    def partner_counts(self) -> DataFrame:
        """Return (product_id, partners), counting the other products that share a bulk order with each."""
        profile_sizes = self.partner_profiles.groupBy("partner_profile").count()
        cross_anchor_counts = (
            self.overlaps.where(_same_anchor_flag() == 0)
            .join(profile_sizes, "partner_profile")
            .groupBy("profile")
            .agg(F.sum("count").alias("elsewhere"))
        )
        product_anchors = self.profiles.withColumn("anchor", F.col("profile.anchor"))
        same_anchor_counts = materialize(
            product_anchors.groupBy("anchor").agg(F.count("*").alias("alongside"))
        )
        partner_count = F.col("alongside") - 1 + F.coalesce("elsewhere", F.lit(0))
        return (
            product_anchors.join(same_anchor_counts, "anchor")
            .join(materialize(cross_anchor_counts), "profile", "left")
            .select("product_id", partner_count.alias("partners"))
        )


@dataclass(frozen=True)
class Baskets:
    """All orders with at least one purchase line.

    Attributes:
        ordinary: (products, orders) rows with each distinct sorted product set and its order count.
        bulk: Orders above the bulk size threshold, or None if there are none.
    """

    ordinary: DataFrame
    bulk: BulkOrders | None
    _stored_pairs: dict[int, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def of(
        cls, sales: DataFrame, bulk_size: int = BULK_SIZE_THRESHOLD, min_lines: int = 1
    ) -> Baskets:
        """Build baskets from sales, pruning products with fewer than ``min_lines`` lines from bulk orders.

        Order sizes are preserved. Set ``min_lines`` only if those products cannot affect the result.
        """
        lines = sales.where(all_not_null(*LINE_KEY) & is_purchase()).select(*LINE_KEY)
        bulk_order_sizes = materialize(
            lines.groupBy("order_id")
            .agg(F.count_distinct("product_id").alias("order_size"))
            .where(F.col("order_size") > bulk_size)
        )
        bulk = None
        if bulk_count := bulk_order_sizes.count():
            bulk_order_sizes = broadcast_if_small(bulk_order_sizes, bulk_count)
            bulk_lines = splittable(
                lines.join(bulk_order_sizes, "order_id"), "order_id"
            )
            if min_lines > 1:
                rare_products = (
                    lines.groupBy("product_id")
                    .count()
                    .where(F.col("count") < min_lines)
                )
                bulk_lines = bulk_lines.join(
                    splittable(rare_products, "product_id"), "product_id", "left_anti"
                )
            bulk = BulkOrders.of(bulk_lines)
            lines = splittable(
                lines.join(bulk_order_sizes, "order_id", "left_anti"), "order_id"
            )
        ordinary = (
            lines.groupBy("order_id")
            .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
            .groupBy("products")
            .agg(F.count("*").alias("orders"))
        )
        return cls(materialize(ordinary), bulk)

    def order_count(self) -> int:
        """Return the total number of orders."""
        ordinary_count = self.ordinary.agg(F.sum("orders")).first()[0] or 0
        bulk_count = (
            self.bulk.lines.select("order_id").distinct().count() if self.bulk else 0
        )
        return ordinary_count + bulk_count

    def products(self) -> DataFrame:
        """Return (product_id, orders, companions): each product's order count and total co-occurrences."""
        lines = self.ordinary.select(
            F.explode("products").alias("product_id"),
            "orders",
            F.size("products").alias("size"),
        )
        if self.bulk:
            lines = lines.union(
                self.bulk.lines.select("product_id", F.lit(1), "order_size")
            )
        return lines.groupBy("product_id").agg(
            F.sum("orders").alias("orders"),
            F.sum(F.col("orders") * (F.col("size") - 1)).alias("companions"),
        )

    @cached_property
    def product_orders(self) -> DataFrame:
        """Order counts as (product_id, orders), materialized on first access."""
        return write_table(
            self.products().select("product_id", "orders"), None, "product_orders"
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return product pairs that co-occur in an ordinary order, with counts of all shared orders.

        The columns are (product_id, partner_id, ordinary_orders, bulk_orders). Each pair is counted
        once and then mirrored, so the result contains both directions.
        """
        pairs = (
            self.ordinary.withColumn("product_id", F.explode("products"))
            .withColumn("partner_id", F.explode("products"))
            .where(F.col("product_id") < F.col("partner_id"))
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("orders").alias("ordinary_orders"))
        )
        if self.bulk:
            pairs = self.bulk.count_for(pairs)
        else:
            pairs = pairs.withColumn("bulk_orders", F.lit(0))
        reversed_pair = F.struct(
            *[
                F.col(other).alias(name)
                for name, other in zip(PAIR_COLUMNS, PAIR_COLUMNS[::-1])
            ]
        )
        both_directions = F.inline(F.array(F.struct(*PAIR_COLUMNS), reversed_pair))
        return pairs.select(both_directions, "ordinary_orders", "bulk_orders")

    def _frequent_ordinary_pairs(self, min_orders: int) -> DataFrame:
        """Return frequent ordinary pairs, materialized on first use as they are few but costly to compute."""
        if min_orders not in self._stored_pairs:
            shared_orders = (F.col("ordinary_orders") + F.col("bulk_orders")).alias(
                "pair_orders"
            )
            pairs = self.ordinary_pairs().select(*PAIR_COLUMNS, shared_orders)
            pairs = pairs.where(F.col("pair_orders") >= min_orders)
            self._stored_pairs[min_orders] = write_table(pairs, None, "frequent_pairs")
        return self._stored_pairs[min_orders]

    def frequent_pairs(self, min_orders: int, best: int | None = None) -> DataFrame:
        """Return (product_id, partner_id, pair_orders) for pairs in at least ``min_orders`` orders.

        Pairs appear in both directions. If only each product's top N partners (by order count, then
        id) are needed, pass N as ``best`` to prune bulk-order pairs that cannot rank in the top N.
        """
        pairs = self._frequent_ordinary_pairs(min_orders)
        if not self.bulk:
            return pairs
        partners = self.bulk.partner_profiles
        # Keep one extra candidate, because a product can appear in its own profile's partner list.
        if best:
            partners = top_n_per_group(
                partners, ["partner_profile"], ["partner_id"], best + 1
            )
        candidates = self.bulk.profiles_sharing(min_orders).join(
            partners, "partner_profile"
        )
        if best:
            order_by = [F.desc("pair_orders"), "partner_id"]
            candidates = top_n_per_group(candidates, ["profile"], order_by, best + 1)
        return (
            pair_join(self.bulk.profiles, materialize(candidates), ["profile"])
            .where(F.col("product_id") != F.col("partner_id"))
            .select(*PAIR_COLUMNS, "pair_orders")
            .union(pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.max("pair_orders").alias("pair_orders"))
        )
