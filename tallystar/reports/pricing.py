"""Reports on the profit impact of prices and discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import HIGH_DISCOUNT, fact_aggregates
from tallystar.functions.money import from_cents, safe_divide, total, total_cents
from tallystar.operators.ordering import exact_percentile, compute_cumulative_counts
from tallystar.plans.star_schema import read_fact

LOW_DISCOUNT = 0.1


def discount_band() -> Column:
    """Return the discount band label for an order line."""
    discount = F.col("discount")
    return (
        F.when(discount.isNull(), "unknown")
        .when(~discount.between(0, 1), "invalid")
        .when(discount == 0, "none")
        .when(discount <= LOW_DISCOUNT, "low")
        .when(discount <= HIGH_DISCOUNT, "medium")
        .when(discount < 1, "high")
        .otherwise("free")
    )


def summarise_profit_by_band(fact: DataFrame) -> DataFrame:
    """Aggregate line counts, loss counts and fact measures by category, segment and discount band.

    The ``weighted_margin`` denominator only includes revenue from lines with a known cost.
    """
    costed_revenue = total_cents(F.when(all_not_null("gross_profit"), F.col("revenue")))
    return fact.groupBy("category", "segment", discount_band().alias("band")).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("gross_profit") < 0).alias("loss_lines"),
        *fact_aggregates(),
        safe_divide(total_cents("gross_profit") * 100, costed_revenue).alias(
            "weighted_margin"
        ),
    )


def build_price_waterfall(fact: DataFrame) -> DataFrame:
    """Build the list-to-profit waterfall per supplier and subcategory; steps reconcile exactly."""
    list_value = total_cents(F.col("quantity") * F.col("list_price"))
    invoice_value = total_cents(F.col("quantity") * F.col("unit_price"))
    revenue = total_cents("revenue")
    cost = total_cents("cost")
    steps = {
        "list_value": list_value,
        "price_concession": list_value - invoice_value,
        "invoice_value": invoice_value,
        "discount_value": invoice_value - revenue,
        "total_revenue": revenue,
        "total_cost": cost,
        "kept_profit": revenue - cost,
    }
    return (
        fact.where(all_not_null("revenue", "cost", "list_price"))
        .groupBy("supplier", "category", "subcategory")
        .agg(
            F.count("*").alias("line_count"),
            *[from_cents(amount).alias(name) for name, amount in steps.items()],
        )
    )


def compute_margin_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact line margin percentiles and the negative-margin share per category and year."""
    keys = ["category", "order_year"]
    margin = "profit_margin_pct"
    line_count = F.sum("value_rows")
    negative_count = total(F.when(F.col(margin) < 0, F.col("value_rows")))
    return (
        compute_cumulative_counts(fact.where(all_not_null(*keys, margin)), keys, margin)
        .groupBy(*keys)
        .agg(
            line_count.alias("line_count"),
            *[
                exact_percentile(margin, percent).alias(f"p{percent:02}")
                for percent in percentiles
            ],
            safe_divide(negative_count, line_count).alias("negative_share"),
        )
    )


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profitability by discount band, category and customer segment."""
    return summarise_profit_by_band(read_fact(spark, data_dir))


def price_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down list value into price concessions, discounts, cost and profit."""
    return build_price_waterfall(read_fact(spark, data_dir))


def margin_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line margin percentiles per category and year to show variation a mean would hide."""
    return compute_margin_percentiles(read_fact(spark, data_dir))
