"""Revenue over time, by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.dates import month_index
from tallystar.functions.measures import is_purchase
from tallystar.functions.money import (
    divide_half_even,
    from_cents,
    safe_divide,
    total,
    total_cents,
)
from tallystar.operators.cleaning import prepare_sales
from tallystar.operators.periods import with_previous_period
from tallystar.sources.extracts import read_table


def _aggregate_regional_revenue(sales: DataFrame, period: Column) -> DataFrame:
    return (
        prepare_sales(sales)
        .where(all_not_null("region", "order_date"))
        .groupBy("region", period)
        .agg(total_cents("revenue").alias("cents"))
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per region, with MoM and YoY growth.

    Growth is null when the comparison month has no sales or its revenue is not positive.
    """
    monthly_revenue = _aggregate_regional_revenue(
        sales, F.trunc("order_date", "month").alias("month_start")
    )
    region_window = Window.partitionBy("region").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("region", F.year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        base_cents = F.max("cents").over(
            region_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            base_cents > 0, safe_divide(F.col("cents") - base_cents, base_cents)
        )

    with_growth = monthly_revenue.withColumns(
        {"mom_growth": growth_rate(1), "yoy_growth": growth_rate(12)}
    )
    return with_growth.select(
        "region",
        "month_start",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(ytd_window)).alias("ytd_revenue"),
        "mom_growth",
        "yoy_growth",
    )


def flag_daily_anomalies(
    sales: DataFrame, trend_days: int = 28, weeks: int = 8, z_threshold: int = 4
) -> DataFrame:
    """Flag anomalies in each region's daily revenue.

    The baseline is the same weekday over the previous ``weeks`` weeks, counting days without
    sales as 0. A day is a ``spike`` or a ``drop`` if it is more than ``z_threshold`` standard
    deviations from the baseline mean, unless the baseline has zero variance.
    """
    epoch_day = F.unix_date("order_date")
    trend_window = (
        Window.partitionBy("region").orderBy(epoch_day).rangeBetween(1 - trend_days, 0)
    )
    weekday_window = (
        Window.partitionBy("region", F.dayofweek("order_date"))
        .orderBy(epoch_day)
        .rangeBetween(-7 * weeks, -1)
    )
    daily_revenue = _aggregate_regional_revenue(sales, F.col("order_date")).withColumns(
        {
            "trend_cents": F.sum("cents").over(trend_window),
            "earlier": F.collect_list("cents").over(weekday_window),
            "earlier_cents": F.coalesce(F.sum("cents").over(weekday_window), F.lit(0)),
        }
    )

    def scaled_deviation(cents: Column) -> Column:
        """Return the deviation from the mean, multiplied by ``weeks`` to keep it a whole number."""
        return (cents * weeks - F.col("earlier_cents")).cast("double")

    missing_day_squares = (weeks - F.size("earlier")) * scaled_deviation(F.lit(0)) ** 2
    sum_squares_expr = F.aggregate(
        "earlier", missing_day_squares, lambda acc, x: acc + scaled_deviation(x) ** 2
    )
    deviation = scaled_deviation(F.col("cents"))
    sum_squares = F.col("squares")
    is_normal = (sum_squares == 0) | (
        deviation**2 * weeks <= z_threshold**2 * sum_squares
    )
    return daily_revenue.withColumn("squares", sum_squares_expr).select(
        "region",
        "order_date",
        from_cents("cents").alias("revenue"),
        (from_cents("trend_cents") / trend_days).alias("trailing_mean"),
        (from_cents("earlier_cents") / weeks).alias("baseline"),
        (from_cents(F.sqrt(sum_squares / weeks)) / weeks).alias("spread"),
        F.when(is_normal, "normal")
        .when(deviation > 0, "spike")
        .otherwise("drop")
        .alias("flag"),
    )


def build_price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each region's YoY revenue change into volume, price, new and lost product effects.

    For products sold in both years, the volume effect is the change in units at the previous
    year's average price. The price effect is the residual, so the effects reconcile to the cent.
    """
    yearly_totals = (
        prepare_sales(sales)
        .where(
            all_not_null("region", "product_id", "order_date", "revenue")
            & is_purchase()
        )
        .groupBy("region", "product_id", F.year("order_date").alias("order_year"))
        .agg(F.sum("quantity").alias("units"), total_cents("revenue").alias("cents"))
    )
    with_previous_year = with_previous_period(
        yearly_totals,
        ["region", "product_id"],
        "order_year",
        F.col("order_year") + 1,
        ["units", "cents"],
    )
    current_cents = F.col("cents")
    previous_cents = F.col("previous_cents")
    units_delta = F.col("units") - F.col("previous_units")
    volume_effect = total(
        divide_half_even(units_delta * previous_cents, F.col("previous_units"))
    )
    return (
        with_previous_year.groupBy("region", "order_year")
        .agg(
            from_cents(total(previous_cents)).alias("previous_revenue"),
            from_cents(volume_effect).alias("volume_effect"),
            from_cents(total(current_cents - previous_cents) - volume_effect).alias(
                "price_effect"
            ),
            from_cents(total(F.when(previous_cents.isNull(), current_cents))).alias(
                "new_effect"
            ),
            from_cents(total(F.when(current_cents.isNull(), -previous_cents))).alias(
                "lost_effect"
            ),
            from_cents(total(current_cents)).alias("revenue"),
            (F.least(F.count(current_cents), F.count(previous_cents)) > 0).alias(
                "sold_in_both"
            ),
        )
        .where("sold_in_both")
        .drop("sold_in_both")
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region, with year-to-date totals and MoM and YoY growth."""
    return compute_monthly_growth(read_table(spark, data_dir, "raw_sales"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region, with a four-week trailing mean and spike/drop flags."""
    return flag_daily_anomalies(read_table(spark, data_dir, "raw_sales"))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's YoY revenue change as volume, price, new and lost product effects."""
    return build_price_volume_bridge(read_table(spark, data_dir, "raw_sales"))
