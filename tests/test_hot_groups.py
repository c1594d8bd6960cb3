"""Tests for operators on skewed data (one key holds a third of the rows) and their query plans."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators import ordering
from tallystar.operators.components import connected_components
from tallystar.operators.star import build_fact
from tallystar.operators.summaries import BY_REP
from tallystar.plans.star_schema import read_fact
from tallystar.quality.validation import validate_sales
from tallystar.reports.products import ramp_by_age, stock_cover
from tallystar.session import temporary_settings
from tallystar.sources.extracts import read_sources
from tests.comparison import assert_same_rows
from tests.tables import create_dataframe, values


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("keys", [["team"], []])
def test_distributed_window_matches_native_window(spread_spark, keys):
    rng = random.Random(3)
    teams = ["hot"] * 6 + [None, "a", "b", "z"]
    rows = [
        (rng.choice(teams), n, rng.randint(-5, 9), rng.random() < 0.02)
        for n in range(300)
    ]
    df = create_dataframe(
        spread_spark, "team string, at int, amount int, marked boolean", rows
    )
    at = F.col("at")
    amount = F.col("amount")
    marked_amount = F.when(F.col("marked"), F.col("amount"))
    with temporary_settings(spread_spark, {"spark.sql.shuffle.partitions": "9"}):
        actual_df = ordering.apply_distributed_window(
            df,
            keys,
            ["at"],
            place=ordering.rank(),
            so_far=ordering.running_sum(amount),
            overall=ordering.group_sum(amount),
            record=ordering.running_max(marked_amount),
            best=ordering.group_max(marked_amount),
            before=ordering.lag_value(at),
            after=ordering.lead_value(at),
        )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("at")
    expected_df = df.select(
        "*",
        F.rank().over(ordered_window),
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        F.max(marked_amount).over(ordered_window),
        F.max(marked_amount).over(group_window),
        F.lag(at).over(ordered_window),
        F.lead(at).over(ordered_window),
    )
    assert_same_rows(values(actual_df), values(expected_df))
    partition_sizes = Counter(
        pid for pid, _ in values(actual_df, F.spark_partition_id(), "place")
    )
    assert len(partition_sizes) == 9 and max(partition_sizes.values()) < 40


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(201, 300))]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    members = defaultdict(set)
    for node, component in values(
        connected_components(create_dataframe(spark, "a int, b int", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(200, 300)),
        {400, 401, 402},
    ]


def ramp_of(**tables: DataFrame) -> DataFrame:
    """Build the product ramp report, which groups by the last join's key."""
    return ramp_by_age(build_fact(**tables))


@pytest.mark.parametrize("job", [build_fact, validate_sales, ramp_of])
def test_shuffled_dimension_joins_split_skewed_partitions(
    spread_spark, sample_dir, job
):
    tables = read_sources(spread_spark, sample_dir)
    skewed_keys = {
        key: F.when(F.pmod(F.xxhash64("order_id", key), 3) == 0, "hot").otherwise(
            F.col(key)
        )
        for key in ("customer_id", "product_id")
    }
    tables["sales"] = tables["sales"].withColumns(skewed_keys).repartition(4)
    small_data_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spread_spark, small_data_settings):
        plan = get_executed_plan(job(**tables))
    assert plan.count("Join(skew=true)") == 2 and "Broadcast" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    sales = read_sources(spark, sample_dir)["sales"]
    plan = get_executed_plan(
        ordering.top_n_per_group(sales, ["region"], ["order_id"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_summary_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(BY_REP.of(read_fact(spark, sample_dir)))
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert (
        "ReadSchema: struct<product_id:string,cost_price:double,is_active:string>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(stock_cover(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(order_date,2025-10-03), LessThan(order_date,2026-01-01)"
        in plan
    )
