"""Sales representative rankings by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.money import safe_divide, total_money
from tallystar.operators.ordering import apply_distributed_window, rank
from tallystar.plans.star_schema import read_product_fact
from tallystar.sizing import small_partition_settings


def rank_representatives(fact: DataFrame) -> DataFrame:
    """Rank representatives by profit within each region and quarter; ties share a rank."""
    market_keys = ["region", "order_year", "order_quarter"]
    quarterly_totals = (
        fact.where(all_not_null("region", "order_date", "sales_rep"))
        .groupBy(*market_keys, "sales_rep")
        .agg(
            total_money("revenue").alias("total_revenue"),
            total_money("gross_profit").alias("total_profit"),
            F.count_distinct("customer_id").alias("customer_count"),
            safe_divide(F.count_if("high_discount"), F.count("*")).alias(
                "high_discount_share"
            ),
        )
    )
    ranked = apply_distributed_window(
        quarterly_totals, market_keys, [F.desc("total_profit")], profit_rank=rank()
    )
    previous_quarter_window = (
        Window.partitionBy("region", "sales_rep")
        .orderBy(F.col("order_year") * 4 + F.col("order_quarter"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.max("profit_rank").over(previous_quarter_window)
    )


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank representatives by profit per region and quarter, with their previous quarter's rank."""
    fact = read_product_fact(spark, data_dir)
    with small_partition_settings(fact):
        return rank_representatives(fact)
