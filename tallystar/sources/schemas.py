"""Source table schemas and validation of the columns required by the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
MOMENT = TimestampNTZType()


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


SALES = StructType(
    _build_fields(
        order_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        order_date=TEXT,
        quantity=COUNT,
        unit_price=NUMBER,
        discount=NUMBER,
        region=TEXT,
        sales_rep=TEXT,
    )
)
CUSTOMERS = StructType(
    _build_fields(
        customer_id=TEXT,
        customer_name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        segment=TEXT,
        join_date=TEXT,
        credit_limit=COUNT,
    )
)
PRODUCTS = StructType(
    _build_fields(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        cost_price=NUMBER,
        list_price=NUMBER,
        stock_quantity=COUNT,
        supplier=TEXT,
        launch_date=TEXT,
        is_active=TEXT,
    )
)

_CHANGE_FIELDS = _build_fields(
    change_id=COUNT, change_type=TEXT, changed_at=MOMENT, received_at=MOMENT
)

SALES_FEED = StructType(_CHANGE_FIELDS + SALES.fields)
CUSTOMER_FEED = StructType(_CHANGE_FIELDS + CUSTOMERS.fields)
PRODUCT_EXTRACTS = StructType(PRODUCTS.fields + _build_fields(extracted_on=DateType()))
LANDING_FILES = StructType(
    _build_fields(file_path=TEXT, modified_at=MOMENT, file_text=TEXT)
)

# Business key of an order line, used to match change events in the sales feed.
LINE_KEY = ("order_id", "product_id")

SOURCE_SCHEMAS = {"sales": SALES, "customers": CUSTOMERS, "products": PRODUCTS}

REQUIRED_COLUMNS = {
    "sales": tuple(SALES.names),
    "customers": ("customer_id", "join_date"),
    "products": ("product_id", "product_name", "category", "cost_price", "list_price"),
}


class MissingInputError(ValueError):
    """Raised when a required source table, object or column is missing."""


def validate_sources(sources: Mapping[str, DataFrame]) -> None:
    """Check required tables and columns, raising one :class:`MissingInputError` for all missing."""
    errors = []
    for table, required in REQUIRED_COLUMNS.items():
        if table not in sources:
            errors.append(f"table {table} is missing")
        elif missing := [
            name for name in required if name not in sources[table].columns
        ]:
            errors.append(f"table {table} lacks {', '.join(missing)}")
    if errors:
        raise MissingInputError("; ".join(errors))
