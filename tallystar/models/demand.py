"""Top-down forecast of monthly units per product.

Most products have sales too sparse to estimate their own seasonality. Total demand is therefore
forecast as the same month last year times recent growth, then allocated by recent market share.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.dates import month_index
from tallystar.functions.measures import is_purchase
from tallystar.functions.money import safe_divide, total
from tallystar.operators.cleaning import prepare_sales
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

log = logging.getLogger(__name__)

YEAR = 12
GROWTH_MONTHS = 6
LEVEL_WINDOW_MONTHS = 3

# Exponential decay for market share: each month's weight relative to the following month.
MONTHLY_DECAY = 0.85


def _forecast_market_units(market_units: Counter, month: int) -> float:
    """Forecast a month's total units; 0 is the first forecast month and -1 the last observed."""
    recent = range(-GROWTH_MONTHS, 0)
    if all(market_units[m - YEAR] for m in (*recent, month)):
        growth = sum(market_units[m] for m in recent) / sum(
            market_units[m - YEAR] for m in recent
        )
        return market_units[month - YEAR] * growth
    observed_units = [
        market_units[m] for m in range(-LEVEL_WINDOW_MONTHS, 0) if market_units[m]
    ]
    return sum(observed_units) / max(len(observed_units), 1)


def _weighted_market_share(market_units: Counter) -> Column:
    """Aggregate a product's decay-weighted market share since its first sale, up to a year back."""
    month, last_year = F.col("month"), range(-YEAR, 0)
    weighted_market = [MONTHLY_DECAY**-m * market_units[m] for m in last_year]
    suffix_sums = F.lit([sum(weighted_market[m:]) for m in last_year])
    weighted_units = F.when(
        month.between(-YEAR, -1), F.pow(F.lit(MONTHLY_DECAY), -month) * F.col("units")
    )
    share = safe_divide(
        F.sum(weighted_units),
        F.get(suffix_sums, F.greatest(F.min(month) + YEAR, F.lit(0))),
    )
    return F.coalesce(share, F.lit(0.0))


def forecast_units(sales: DataFrame, first_month: date, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months for every product sold before ``first_month``, from those sales.

    Each row also includes the actual units and a naive baseline: the last observed month's units.
    """
    month = F.col("month")
    offset = month_index("order_date") - month_index(F.lit(first_month))
    monthly = materialize(
        prepare_sales(sales)
        .where(all_not_null("product_id", "order_date") & is_purchase())
        .groupBy("product_id", offset.alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = monthly.where(month.between(-YEAR - GROWTH_MONTHS, -1))
    market_units = Counter(dict(history.groupBy(month).agg(F.sum("units")).collect()))

    def sum_units(target_month: int) -> Column:
        return total(F.when(month == target_month, F.col("units")))

    share = _weighted_market_share(market_units)
    forecasts = [
        F.struct(
            F.add_months(F.lit(first_month.replace(day=1)), step).alias("month_start"),
            sum_units(step).alias("actual_units"),
            sum_units(-1).alias("naive_units"),
            (share * _forecast_market_units(market_units, step)).alias(
                "forecast_units"
            ),
        )
        for step in range(horizon)
    ]
    return (
        monthly.groupBy("product_id")
        .agg(F.min(month).alias("first_sold"), F.array(*forecasts).alias("forecasts"))
        .where(F.col("first_sold") < 0)
        .select("product_id", F.inline("forecasts"))
    )


def compute_forecast_error(forecasts: DataFrame) -> Row:
    """Sum the forecast and naive baseline absolute errors, and the forecast and actual units."""
    actual = F.col("actual_units")
    return forecasts.agg(
        total(F.abs(F.col("forecast_units") - actual)).alias("absolute_error"),
        total(F.abs(F.col("naive_units") - actual)).alias("naive_absolute_error"),
        total("forecast_units").alias("forecast_units"),
        total(actual).alias("actual_units"),
    ).first()


def demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each product's units for three months and log the error against actual sales."""
    forecasts = forecast_units(read_table(spark, data_dir, "raw_sales"), first_month)
    log.info(
        "demand from %s on: %s", first_month, compute_forecast_error(forecasts).asDict()
    )
    return forecasts
