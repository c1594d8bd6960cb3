"""Test row factories with defaults, so that each test specifies only the relevant fields.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.sources.extracts import TABLE_SCHEMAS


def sale(**overrides) -> dict:
    return {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "order_date": "2025-03-14",
        "quantity": 1,
        "unit_price": 100.0,
        "discount": 0.0,
        "region": "Harbour",
        "sales_rep": "Rep One",
    } | overrides


def customer(**overrides) -> dict:
    return {
        "customer_id": "C1",
        "customer_name": "First Firm",
        "email": None,
        "phone": None,
        "city": "Townsend",
        "state": "TS",
        "country": "Freedonia",
        "segment": "Retail",
        "join_date": "2025-01-01",
        "credit_limit": 1000,
    } | overrides


def product(**overrides) -> dict:
    return {
        "product_id": "P1",
        "product_name": "Widget",
        "category": "Tools",
        "subcategory": "Hand",
        "cost_price": 60.0,
        "list_price": 100.0,
        "stock_quantity": 10,
        "supplier": "Some Supplier",
        "launch_date": "2024-01-01",
        "is_active": "TRUE",
    } | overrides


def change(
    change_id: int,
    change_type: str,
    changed_at: str,
    row: dict,
    received_at: str | None = None,
) -> dict:
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": datetime.fromisoformat(changed_at),
        "received_at": datetime.fromisoformat(received_at or changed_at),
    } | row


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from the rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, ()))
    return str(data_dir)


def values(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]
