"""Build the order fact, two dimensions and three summaries from sales, customers and products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    ISO_DATE,
    timestamp_ntz_literal,
    whole_days_between,
)
from tallystar.functions.measures import HIGH_DISCOUNT, margin_percent
from tallystar.operators import fact
from tallystar.operators.cleaning import filter_active, nullify_non_finite, parse_dates
from tallystar.operators.grid import Grid, with_repeats_together
from tallystar.operators.joins import CELL, join_customers, join_products
from tallystar.operators.summaries import build_summaries
from tallystar.sources.schemas import validate_sources

DATE_COLUMNS = ("order_date", "join_date", "launch_date")
MONTH_COLUMNS = ("order_year", "order_month")


@dataclass(frozen=True)
class StarOptions:
    """Configuration for building the star schema.

    Attributes:
        date_columns: Columns to parse as dates, in whichever table has them.
        date_formats: Formats to try, in order; unparseable strings become null.
        column_formats: Per-column overrides of ``date_formats``.
        drop_inactive_products: Exclude inactive products from the dimension and the join. Their
            sales stay in the fact table with null product fields, cost and profit.
        discount_threshold: Discounts above this fraction are flagged.
        match_null_keys: Use null-safe equality when joining sales to dimensions.
        as_of: Reference timestamp for customer tenure; defaults to the time of the run.
    """

    date_columns: Sequence[str] = DATE_COLUMNS
    date_formats: Sequence[str] = (ISO_DATE,)
    drop_inactive_products: bool = True
    discount_threshold: float = HIGH_DISCOUNT
    match_null_keys: bool = False
    as_of: datetime | None = None
    column_formats: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (
            {"order_date", "join_date"} <= set(self.date_columns) and self.date_formats
        ):
            raise ValueError(
                "the calendar fields and tenure need order_date and join_date parsed"
            )
        if unknown := self.column_formats.keys() - set(self.date_columns):
            raise ValueError(
                f"formats are given for {', '.join(unknown)}, not among date_columns"
            )


DEFAULT_OPTIONS = StarOptions()


def clean(df: DataFrame, options: StarOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Parse a source table's date columns and replace non-finite numbers with null."""
    for name, formats in options.column_formats.items():
        df = parse_dates(df, [name], formats)
    return parse_dates(
        nullify_non_finite(df), options.date_columns, options.date_formats
    )


def join_dimensions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    options: StarOptions = DEFAULT_OPTIONS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Clean the inputs and left join sales to customers and filtered products."""
    filtered_products = clean(
        filter_active(products, options.drop_inactive_products), options
    )
    # Products without a grid cell assignment are available to every cell.
    product_keys = [name for name in within if name != CELL or CELL in products.columns]
    return (
        clean(sales, options)
        .transform(
            join_customers, clean(customers, options), options.match_null_keys, within
        )
        .transform(
            join_products, filtered_products, options.match_null_keys, product_keys
        )
    )


def build_fact(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    options: StarOptions = DEFAULT_OPTIONS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the wide order fact: input columns plus amounts, margin, discount flag and calendar.

    ``within`` lists additional join keys, such as a branch, that must be present in all three
    tables.
    """
    return (
        join_dimensions(sales, customers, products, options, within)
        .transform(fact.add_revenue)
        .transform(fact.add_cost)
        .transform(fact.add_gross_profit)
        .transform(fact.add_profit_margin)
        .transform(fact.add_high_discount, options.discount_threshold)
        .transform(fact.add_calendar)
        .transform(fact.round_money)
    )


def build_full_fact(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    options: StarOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run :func:`build_fact` with a plan suited to callers that write every column.

    If the sales table is large or neither dimension can be broadcast, the keys are counted eagerly
    to plan a :class:`Grid`.
    """
    if not (grid := Grid.fitting(sales, customers, products)):
        return build_fact(sales, customers, products, options)
    sales, customers, products = grid.deal(sales, customers, products)
    # A null-safe sort-merge join needs a different sort order, so sales would be sorted twice.
    if not options.match_null_keys:
        sales = with_repeats_together(sales)
    return build_fact(sales, customers, products, options, [CELL]).drop(CELL)


def build_dim_customers(
    customers: DataFrame, options: StarOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Clean customers and add ``customer_tenure_days``, negative for future join dates."""
    as_of = timestamp_ntz_literal(options.as_of or datetime.now())
    tenure = whole_days_between("join_date", as_of)
    return clean(customers, options).withColumn("customer_tenure_days", tenure)


def build_dim_products(
    products: DataFrame, options: StarOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Filter and clean products and add ``margin_pct``, the margin at list price."""
    filtered_products = clean(
        filter_active(products, options.drop_inactive_products), options
    )
    markup = F.col("list_price") - F.col("cost_price")
    return filtered_products.withColumn(
        "margin_pct", margin_percent(markup, F.col("list_price"))
    )


def build_fact_and_dimensions(
    sources: Mapping[str, DataFrame],
    options: StarOptions = DEFAULT_OPTIONS,
    within: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the fact and dimension DataFrames by name. Fail fast on a missing table or column."""
    validate_sources(sources)
    sales = sources["sales"]
    customers = sources["customers"]
    products = sources["products"]
    return {
        "fact_orders": build_fact(sales, customers, products, options, within),
        "dim_customers": build_dim_customers(customers, options),
        "dim_products": build_dim_products(products, options),
    }


def build_star_schema(
    sources: Mapping[str, DataFrame],
    options: StarOptions = DEFAULT_OPTIONS,
    within: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return all six outputs by name: :func:`build_fact_and_dimensions` plus the summaries."""
    tables = build_fact_and_dimensions(sources, options, within)
    return tables | build_summaries(tables["fact_orders"], within)
