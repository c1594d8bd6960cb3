"""Joins between sales and dimension tables.

Dimensions grow with the business, so none has a broadcast hint: Spark broadcasts one only
while it is under ``spark.sql.autoBroadcastJoinThreshold``. Above that, both sides are shuffled
and adaptive query execution (AQE) splits skewed partitions. These joins preserve the plan shape
that AQE requires: the skewed input on the left and a dedicated shuffle for each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import all_of, column, all_not_null
from tallystar.sinks.tables import write_table
from tallystar.workspace import materialize

# Left and right suffixes for column names that appear on both sides of a join.
CLASH_SUFFIXES = ("_x", "_y")

# Row count at which an ID and a few numeric columns approach Spark's default 10 MB broadcast limit.
BROADCAST_ROWS = 200_000

# In a many-to-many join, keys with more rows than this on one side are salted into buckets.
BLOCK_ROWS = 64

# Maximum dimension size per task, in on-disk bytes, for the build side of a hash join.
HASHED_BYTES = 32 << 20

# Column identifying the grid cell (task) a row is assigned to. Never null.
CELL = "_cell"


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    match_null_keys: bool = False,
) -> DataFrame:
    """Left equi-join on ``keys``, preserving left column order and appending the right columns.

    Duplicate keys on the right fan out the left row. Null keys match each other only if
    ``match_null_keys`` is set.
    """
    collisions = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    collisions -= {key.lower() for key in keys}
    left_renames, right_renames = (
        {name: name + suffix for name in side.columns if name.lower() in collisions}
        for side, suffix in zip((left, right), CLASH_SUFFIXES)
    )
    right_keys = {key: f"_right_{key}" for key in keys}
    key_pairs = [
        (key, column(key), column(right_key)) for key, right_key in right_keys.items()
    ]
    join_condition = all_of(
        a.eqNullSafe(b) if match_null_keys and key != CELL else a == b
        for key, a, b in key_pairs
    )
    return (
        left.withColumnsRenamed(left_renames)
        .join(
            right.withColumnsRenamed(right_renames | right_keys), join_condition, "left"
        )
        .drop(*right_keys.values())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate, in bytes, that Spark uses for join planning."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def with_shuffle_hash_hint(dimension: DataFrame, *keys: str) -> DataFrame:
    """Hint a shuffled hash join if the dimension's ``keys`` alone are too large to broadcast.

    Each task then hashes its dimension partition and streams the sales, whereas a sort-merge join
    would sort all sales for a hot key. Hash tables cannot spill, so the hint is skipped when the
    partitions are too large.
    """
    if can_broadcast(dimension.select(*keys)):
        return dimension
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits_in_memory = estimate_size_bytes(dimension) <= HASHED_BYTES * num_partitions
    return dimension.hint("shuffle_hash") if fits_in_memory else dimension


def join_customers(
    sales: DataFrame,
    customers: DataFrame,
    match_null_keys: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join sales to customers. ``within`` lists additional join keys."""
    keys = [*within, "customer_id"]
    return left_join(
        sales, with_shuffle_hash_hint(customers, *keys), keys, match_null_keys
    )


def join_products(
    sales: DataFrame,
    products: DataFrame,
    match_null_keys: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join sales to products. ``within`` lists additional join keys."""
    keys = [*within, "product_id"]
    return left_join(
        sales, with_shuffle_hash_hint(products, *keys), keys, match_null_keys
    )


def repeated_customers(customers: DataFrame) -> DataFrame:
    """Return duplicate customer IDs, to replace the dimension when no customer column is read.

    In that case the join only fans out sales for duplicate IDs, so only those IDs are kept, once
    per source row. They are written to a table so Spark knows their size and can avoid shuffling
    the sales.
    """
    ids = customers.where(all_not_null("customer_id")).select("customer_id")
    duplicates = ids.groupBy("customer_id").count().where("count > 1")
    return write_table(
        ids.join(duplicates, "customer_id", "left_semi"), None, "repeated_customers"
    )


def splittable(rows: DataFrame, *keys: str) -> DataFrame:
    """Hide the partitioning on ``keys`` from the planner so AQE can split skewed partitions.

    When a join shares its shuffle with an adjacent operator on the same keys, Spark leaves a hot
    key in one task. Call this between the two: on an aggregate before joining, or on a join before
    grouping. An identity expression makes the planner treat the keys as new columns.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a step that fans out rows.

    AQE would otherwise coalesce partitions based on the small input size, ignoring the fan-out.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute the output across tasks.

    AQE only considers input size, so a key with a few thousand rows per side would produce
    millions of pairs in one task. Each side of such a key is hashed into salt buckets, and each
    pair of buckets is joined independently. Both inputs are read twice, so materialize any that
    is expensive to compute.
    """
    sides, keys = {"left": left, "right": right}, list(keys)
    max_buckets = 2 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = [
        df.select(*keys, F.lit(side).alias("_side")) for side, df in sides.items()
    ]
    bucket_counts = {
        side: F.ceil(F.count_if(F.col("_side") == side) / BLOCK_ROWS) for side in sides
    }
    hot_keys = (
        DataFrame.union(*tagged_keys)
        .groupBy(*keys)
        .agg(
            *[
                F.least(n, F.lit(max_buckets)).alias(f"_{s}_blocks")
                for s, n in bucket_counts.items()
            ]
        )
        .where(F.col("_left_blocks") * F.col("_right_blocks") > 1)
    )
    hot_keys = materialize(hot_keys)
    if not (hot_key_count := hot_keys.count()):
        return left.join(right, keys)

    def salt_side(side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.coalesce(f"_{name}_blocks", F.lit(1)) for name in (side, other_side)
        )
        columns = list(map(column, sides[side].columns))
        salted_df = (
            sides[side]
            .join(broadcast_if_small(hot_keys, hot_key_count), keys, "left")
            .select(
                *columns,
                F.pmod(F.xxhash64(*columns), num_buckets).alias(f"_{side}"),
                F.explode(F.sequence(F.lit(0), num_other_buckets - 1)).alias(
                    f"_{other_side}"
                ),
            )
        )
        return spread(salted_df, *salted_keys).hint("merge")

    salted_keys = [*keys, "_left", "_right"]
    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), salted_keys)
        .drop("_left", "_right")
    )
