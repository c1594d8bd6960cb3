"""Tests that pair joins distribute a hot key's pairs across partitions without dropping any."""

import random
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallystar.baskets.orders import Baskets
from tallystar.operators.joins import pair_join
from tallystar.quality.duplicates import find_similar_name_pairs
from tallystar.sources.schemas import CUSTOMERS, SALES, SALES_FEED
from tallystar.streaming.monitors import match_cancellations
from tests.comparison import assert_same_rows
from tests.tables import change, customer, create_dataframe, sale, values


@pytest.fixture
def busiest_share(monkeypatch):
    """Spy on pair_join calls to measure partition skew.

    Returns a function giving the fraction of the largest join's rows in its largest partition.
    """
    joins = []

    def pair_join_spy(*args):
        joins.append(pair_join(*args))
        return joins[-1]

    def get_max_partition_share() -> float:
        counts_by_join = [
            values(df.groupBy(F.spark_partition_id()).count(), "count") for df in joins
        ]
        partition_sizes = max(
            ([count for (count,) in rows] for rows in counts_by_join), key=sum
        )
        return max(partition_sizes) / sum(partition_sizes)

    for module in ("baskets.orders", "quality.duplicates", "streaming.monitors"):
        monkeypatch.setattr(f"tallystar.{module}.pair_join", pair_join_spy)
    return get_max_partition_share


def test_pair_join_matches_native_inner_join(spark):
    keys = ["hot"] * 150 + ["cold", "cold", "alone", None]
    left = create_dataframe(
        spark, "key string, a int", [(key, n % 70) for n, key in enumerate(keys)]
    )
    right = create_dataframe(
        spark, "key string, b int", [(key, n) for n, key in enumerate(keys[60:-2])]
    )
    assert_same_rows(
        values(pair_join(left, right, ["key"])), values(left.join(right, "key"))
    )


def test_pair_counting_avoids_skew_on_overlapping_bulk_orders(spark, busiest_share):
    rng = random.Random(1)
    orders = [set(rng.sample(range(1000), 500)) for _ in range(12)]
    lines = [
        sale(order_id=f"O{number}", product_id=str(item))
        for number, items in enumerate(orders)
        for item in items
    ]
    bulk = Baskets.of(create_dataframe(spark, SALES, lines)).bulk
    pairs = list(permutations(range(20), 2))
    pairs_df = create_dataframe(
        spark,
        "product_id string, partner_id string",
        [map(str, pair) for pair in pairs],
    )
    expected = [
        (str(a), str(b), sum({a, b} <= items for items in orders)) for a, b in pairs
    ]
    assert_same_rows(values(bulk.count_for(pairs_df)), expected)
    assert busiest_share() < 0.25


def test_name_matching_avoids_skew_when_many_customers_share_a_name(
    spark, busiest_share
):
    same_name_df = create_dataframe(
        spark, CUSTOMERS, [customer(customer_id=f"C{n}") for n in range(2000)]
    )
    assert find_similar_name_pairs(same_name_df).count() == 1_999_000
    assert busiest_share() < 0.25


def test_cancellation_matching_avoids_skew_on_repeatedly_cancelled_line(
    spark, busiest_share
):
    timestamps = [datetime(2026, 1, 5) + timedelta(seconds=n) for n in range(3000)]
    feed = [
        change(n, ("insert", "delete")[n % 2], str(ts), sale())
        for n, ts in enumerate(timestamps)
    ]
    changes = create_dataframe(spark, SALES_FEED, feed).withColumn(
        "revenue", F.lit(100.0)
    )
    assert match_cancellations(changes, changes).count() == 1500 * 1501 // 2
    assert busiest_share() < 0.25
