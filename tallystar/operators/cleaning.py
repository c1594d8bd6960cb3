"""Row-level cleaning of the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import column, all_not_null
from tallystar.functions.dates import ISO_DATE, parse_timestamp, parse_iso_date
from tallystar.functions.measures import is_active, line_revenue
from tallystar.functions.money import finite_or_null


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null so missing values are represented consistently."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def parse_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Convert ``columns`` to timestamps, skipping any that are not in the DataFrame.

    Strings are parsed with the first matching format and become null if none matches. Existing
    date and timestamp columns keep their values.
    """
    dtypes = dict(df.dtypes)

    def parse_column(name: str) -> Column:
        if dtypes[name].startswith(("date", "timestamp")):
            return column(name).cast("timestamp_ntz")
        text = column(name).cast("string")
        return F.coalesce(
            *[parse_timestamp(text, date_format) for date_format in formats]
        )

    return df.withColumns(
        {name: parse_column(name) for name in columns if name in dtypes}
    )


def passes_active_filter(products: DataFrame, enabled: bool = True) -> Column:
    """Return the active-product predicate; always true if disabled or ``is_active`` is absent."""
    return is_active() if enabled and "is_active" in products.columns else F.lit(True)


def filter_active(products: DataFrame, enabled: bool = True) -> DataFrame:
    """Filter to active products."""
    return products.where(passes_active_filter(products, enabled))


def prepare_sales(sales: DataFrame) -> DataFrame:
    """Clean sales, parse ``order_date`` and add ``revenue`` for reports that need no dimensions."""
    return sales.withColumns(
        {
            "order_date": parse_iso_date("order_date"),
            "unit_price": finite_or_null("unit_price"),
            "discount": finite_or_null("discount"),
            "revenue": line_revenue(),
        }
    )


def prepare_sales_before(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Apply :func:`prepare_sales` to rows with a valid order date before ``cutoff_date``."""
    # Valid ISO dates sort lexicographically, and filtering the raw string allows predicate pushdown.
    filtered_sales = sales.where(F.col("order_date") < cutoff_date.isoformat())
    return prepare_sales(filtered_sales).where(all_not_null("order_date"))
