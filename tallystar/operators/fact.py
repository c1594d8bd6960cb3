"""Derived columns of the order fact table, in the order they are added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import month_name
from tallystar.functions.measures import (
    HIGH_DISCOUNT,
    is_high_discount,
    margin_percent,
    unrounded_revenue,
)
from tallystar.functions.money import round_to_cents

MONEY_COLUMNS = ("revenue", "cost", "gross_profit")


def add_revenue(lines: DataFrame) -> DataFrame:
    """Add unrounded ``revenue``: quantity times price, net of discount."""
    return lines.withColumn("revenue", unrounded_revenue())


def add_cost(lines: DataFrame) -> DataFrame:
    """Add unrounded ``cost``: quantity times the product's unit cost."""
    return lines.withColumn("cost", F.col("quantity") * F.col("cost_price"))


def add_gross_profit(lines: DataFrame) -> DataFrame:
    """Add unrounded ``gross_profit``: revenue minus cost."""
    return lines.withColumn("gross_profit", F.col("revenue") - F.col("cost"))


def add_profit_margin(lines: DataFrame) -> DataFrame:
    """Add ``profit_margin_pct``: profit as a percentage of revenue, null if revenue is zero."""
    margin = margin_percent(F.col("gross_profit"), F.col("revenue"))
    return lines.withColumn("profit_margin_pct", margin)


def add_high_discount(lines: DataFrame, threshold: float = HIGH_DISCOUNT) -> DataFrame:
    """Add a ``high_discount`` flag for discounts strictly above ``threshold``."""
    return lines.withColumn("high_discount", is_high_discount(threshold))


def add_calendar(lines: DataFrame) -> DataFrame:
    """Add the year, month, month name and quarter of ``order_date`` for report slicers."""
    return lines.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_month_name": month_name("order_date"),
            "order_quarter": F.quarter("order_date"),
        }
    )


def round_money(lines: DataFrame) -> DataFrame:
    """Round revenue, cost and profit to cents. Apply last so rounding errors do not propagate."""
    return lines.withColumns({name: round_to_cents(name) for name in MONEY_COLUMNS})
