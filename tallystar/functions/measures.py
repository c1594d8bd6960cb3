"""Business measures and rules shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.money import finite_or_null, round_to_cents, total, total_money

# A discount above this fraction counts as high.
HIGH_DISCOUNT = 0.25


def unrounded_revenue() -> Column:
    """Compute line revenue after discount. Reordering the factors can change the rounded result."""
    return F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))


def line_revenue() -> Column:
    """Return line revenue rounded to cents, or null if any operand is null or non-finite."""
    return round_to_cents(unrounded_revenue())


def margin_percent(profit: Column, price: Column) -> Column:
    """Return profit as a percentage of price to two decimal places, or null if price is 0."""
    return round_to_cents(F.try_divide(profit, price) * 100)


def is_high_discount(threshold: float = HIGH_DISCOUNT) -> Column:
    """Check whether the discount exceeds the threshold. Null and non-finite values return false."""
    return F.coalesce(finite_or_null("discount") > threshold, F.lit(False))


def is_active() -> Column:
    """Check whether a product's ``is_active`` flag equals ``TRUE``, ignoring case.

    ``1``, ``yes`` and whitespace-padded values are treated as inactive.
    """
    return F.coalesce(
        F.col("is_active").cast("string").rlike(r"(?i)\ATRUE\z"), F.lit(False)
    )


def is_purchase() -> Column:
    """Check whether a line is a purchase rather than a return or a zero-quantity line."""
    return F.col("quantity") > 0


def fact_aggregates() -> list[Column]:
    """Return the ``units``, ``total_revenue`` and ``total_profit`` aggregates for fact rows."""
    return [
        total("quantity").alias("units"),
        total_money("revenue").alias("total_revenue"),
        total_money("gross_profit").alias("total_profit"),
    ]
