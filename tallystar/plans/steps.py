"""Intermediate views of the order fact pipeline, for tracing a metric back to its inputs.

Each view covers all sales and shows the order line key with the step's inputs and output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import fact
from tallystar.operators.cleaning import filter_active
from tallystar.operators.joins import join_customers
from tallystar.operators.star import clean, join_dimensions
from tallystar.sources.extracts import read_sources, read_table


def _select_with_line_key(order_lines: DataFrame, *columns: str) -> DataFrame:
    return order_lines.select("order_id", "product_id", *columns)


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales before the joins, with dates parsed and invalid values set to null."""
    return clean(read_table(spark, data_dir, "raw_sales"))


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned active products that sales are joined to."""
    return clean(filter_active(read_table(spark, data_dir, "raw_products")))


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales after the first join, enriched with customer attributes."""
    customers = clean(read_table(spark, data_dir, "raw_customers"))
    return join_customers(sales_with_dates(spark, data_dir), customers)


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales after both joins, enriched with customer and active product attributes."""
    return join_dimensions(**read_sources(spark, data_dir))


def line_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded revenue for each sale."""
    order_lines = fact.add_revenue(sales_with_dates(spark, data_dir))
    return _select_with_line_key(
        order_lines, "quantity", "unit_price", "discount", "revenue"
    )


def line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded cost for each fact row."""
    order_lines = fact.add_cost(sales_with_products(spark, data_dir))
    return _select_with_line_key(order_lines, "quantity", "cost_price", "cost")


def line_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded revenue, cost and profit for each fact row."""
    order_lines = fact.add_cost(fact.add_revenue(sales_with_products(spark, data_dir)))
    return _select_with_line_key(
        fact.add_gross_profit(order_lines), *fact.MONEY_COLUMNS
    )


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's profit margin and the unrounded amounts it is derived from."""
    return fact.add_profit_margin(line_profits(spark, data_dir))


def rounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's rounded revenue, cost and profit, as used in the summaries."""
    return fact.round_money(line_profits(spark, data_dir))


def discount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount and high-discount flag for each sale."""
    order_lines = fact.add_high_discount(sales_with_dates(spark, data_dir))
    return _select_with_line_key(order_lines, "discount", "high_discount")


def _select_calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _select_with_line_key(
        fact.add_calendar(sales_with_dates(spark, data_dir)), "order_date", name
    )


def order_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year for each sale."""
    return _select_calendar_field(spark, data_dir, "order_year")


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month (1 to 12) for each sale."""
    return _select_calendar_field(spark, data_dir, "order_month")


def order_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name shown in BI slicers for each sale."""
    return _select_calendar_field(spark, data_dir, "order_month_name")


def order_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting quarter (1 to 4) for each sale."""
    return _select_calendar_field(spark, data_dir, "order_quarter")
