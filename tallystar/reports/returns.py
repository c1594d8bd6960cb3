"""Reconciliation of product returns against purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import is_purchase
from tallystar.functions.money import total, total_money
from tallystar.operators.cleaning import prepare_sales
from tallystar.sources.extracts import read_table


def match_returns(sales: DataFrame) -> DataFrame:
    """Match returns to purchases, producing one row per customer, product and return date.

    The returnable balance is the units purchased up to and including that date, minus covered
    returns. ``uncovered_units`` counts returns in excess of that balance; the excess is not
    carried forward to later dates.
    """
    is_return = F.col("quantity") < 0
    daily_totals = (
        prepare_sales(sales)
        .where(
            all_not_null("customer_id", "product_id", "order_date")
            & (F.col("quantity") != 0)
        )
        .groupBy("customer_id", "product_id", "order_date")
        .agg(
            F.sum("quantity").alias("net_units"),
            F.bool_or(is_purchase()).alias("bought"),
            total(F.when(is_return, -F.col("quantity"))).alias("returned_units"),
            total_money(F.when(is_return, -F.col("revenue"))).alias("refund"),
        )
    )
    # Cumulative uncovered units equal the largest deficit in the unadjusted running balance to date.
    history_window = Window.partitionBy("customer_id", "product_id").orderBy(
        "order_date"
    )
    uncovered_units = F.col("shortfall") - F.lag("shortfall", default=0).over(
        history_window
    )
    last_purchase_date = F.max(F.when(F.col("bought"), F.col("order_date"))).over(
        history_window
    )
    return (
        daily_totals.withColumn("balance", F.sum("net_units").over(history_window))
        .withColumn(
            "shortfall", F.greatest(-F.min("balance").over(history_window), F.lit(0))
        )
        .select(
            "customer_id",
            "product_id",
            F.col("order_date").alias("return_date"),
            "returned_units",
            "refund",
            F.datediff("order_date", last_purchase_date).alias("days_since_purchase"),
            uncovered_units.alias("uncovered_units"),
        )
        .where(F.col("returned_units") > 0)
    )


def return_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns with their refund amounts and the units that match no prior purchase."""
    return match_returns(read_table(spark, data_dir, "raw_sales"))
