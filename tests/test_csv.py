"""Tests for CSV sources and exports. All malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tallystar.deliveries.ingest import csv_sales_ingest
from tallystar.deliveries.refresh import delivery_folder_refresh
from tallystar.session import temporary_settings
from tallystar.sinks.exports import BI_TABLE_NAMES, read_export
from tallystar.sources.schemas import SALES
from tests.comparison import assert_same_rows
from tests.tables import values, write_inputs

SINGLE_LINE_TEXTS = [
    " x ",
    "#c",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a,b",
    '",',
    "NULL",
    "\t",
    "😀\u2028",
]
MULTILINE_TEXTS = ["a\nb", "a\r\nb", "a\rb", "\n", "x\n\n\ny", 'x"\n"y', '"\n', ",\n,"]
SALES_HEADER = ",".join(SALES.names)
NUMBER_SCHEMA = StructType().add("n", "long")


@pytest.fixture(params=["60", "128m"], ids=["split", "whole"])
def session(request, spread_spark):
    """Yield a session that either splits small files across partitions or reads them whole."""
    with temporary_settings(
        spread_spark, {"spark.sql.files.maxPartitionBytes": request.param}
    ):
        yield spread_spark


def source(tmp_path, text: str) -> str:
    (tmp_path / "source.csv").write_bytes(text.encode())
    return str(tmp_path / "source.csv")


def write_landing_files(tmp_path, file_contents: dict[str, str]) -> str:
    modified_at = datetime(2026, 1, 5)
    files = [(path, modified_at, text) for path, text in file_contents.items()]
    return write_inputs(tmp_path, landing_files=files)


def test_quarantines_rejected_lines_with_line_number_and_text(spark, tmp_path):
    text = (
        '\ufeff\nquantity,order_id\r\n3,"O,""1"""\n\ntwo,O2\n1,O3,extra\n1,O"4\nN/A\n'
    )
    csv_sales_ingest(
        spark, write_landing_files(tmp_path, {"a/sales.csv": text}), str(tmp_path)
    )
    loaded_df = spark.read.parquet(str(tmp_path / "delivered_sales"))
    assert_same_rows(
        values(loaded_df, "line_no", "order_id", "quantity"),
        [(3, 'O,"1"', 3), (8, None, None)],
    )
    assert_same_rows(
        values(spark.read.parquet(str(tmp_path / "quarantine"))),
        [
            ("a/sales.csv", 5, "bad_number", "two,O2"),
            ("a/sales.csv", 6, "malformed", "1,O3,extra"),
            ("a/sales.csv", 7, "malformed", '1,O"4'),
        ],
    )


def test_each_delivery_is_built_from_its_own_files(spark, tmp_path, caplog):
    products_header = "product_id,product_name,category,cost_price,list_price"
    file_contents = {
        "flagless/products.csv": f"{products_header}\nP1,Widget,Tools,4,10",
        "retired/products.csv": f"{products_header},is_active\nP1,Widget,Tools,1,10,\nP2,,,x",
    }
    for folder in ("flagless", "retired", "incomplete"):
        file_contents[f"{folder}/sales.csv"] = (
            f"{SALES_HEADER}\nO1,C1,P1,2025-05-01,1,10,0,Bay,Rep"
        )
        file_contents[f"{folder}/customers.csv"] = "customer_id,join_date"
    summary_df = delivery_folder_refresh(
        spark, write_landing_files(tmp_path, file_contents), str(tmp_path)
    )
    profits = values(summary_df, "folder", "total_profit")
    assert_same_rows(profits, [("flagless", 6.0), ("retired", 0.0)])
    assert "incomplete" in caplog.text and "missing_file" in caplog.text
    assert {path.name for path in tmp_path.iterdir()} >= {
        *BI_TABLE_NAMES,
        "skipped_folders",
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert values(quarantine_df) == [
        ("retired/products.csv", 3, "bad_number", "P2,,,x")
    ]


def test_overflow_in_one_delivery_does_not_block_others(spark, tmp_path, caplog):
    huge_value, file_contents = "9" * 18, {}
    for folder, quantity, price in (
        ("huge", huge_value, huge_value),
        ("plain", "2", "10"),
    ):
        line = f"\nO1,C1,P1,2025-05-01,{quantity},{price},0,Bay,Rep"
        file_contents[f"{folder}/sales.csv"] = SALES_HEADER + line * 10
        file_contents[f"{folder}/customers.csv"] = "customer_id,join_date"
        file_contents[f"{folder}/products.csv"] = (
            "product_id,product_name,category,cost_price,list_price\nP1,Widget,Tools,4,10"
        )
    summary_df = delivery_folder_refresh(
        spark, write_landing_files(tmp_path, file_contents), str(tmp_path)
    )
    assert_same_rows(
        values(summary_df, "folder", "total_revenue"),
        [("huge", 1e37), ("plain", 200.0)],
    )
    by_product_df = spark.read.parquet(str(tmp_path / "summary_by_product"))
    assert dict(values(by_product_df, "folder", "units_sold")) == {
        "huge": None,
        "plain": 20,
    }
    oversized_df = spark.read.parquet(str(tmp_path / "oversized_totals"))
    assert values(oversized_df) == [("huge", "Widget", "Tools")]
    assert "too large, first in huge" in caplog.text
