"""Test the fact table when both dimensions are too large to broadcast. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest
from tallystar.operators.star import build_fact
from tallystar.plans.star_schema import read_full_fact
from tallystar.sinks.exports import export_csv, read_export
from tallystar.sources.extracts import read_sources
from tests.comparison import assert_same_rows
from tests.footprint import measured
from tests.tables import customer, product, sale, values, write_inputs

SALES_COUNT = 6000


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write skewed inputs in which half of the sales share one customer and one product."""
    sales = [
        sale(
            order_id=f"O{n}",
            customer_id=f"C{n % 2 * n % 101}",
            product_id=f"P{n % 2 * n % 37}",
        )
        for n in range(SALES_COUNT)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        raw_sales=sales,
        raw_customers=[customer(customer_id=f"C{n}") for n in range(101)],
        raw_products=[product(product_id=f"P{n}") for n in range(37)],
    )


@pytest.fixture(scope="module")
def shop_tables(spread_spark, shop_dir) -> list[str]:
    spread_spark.sql("CREATE DATABASE grid_shop")
    tables = {name: f"grid_shop.{name}" for name in ("sales", "customers", "products")}
    for name, table in tables.items():
        spread_spark.catalog.createTable(
            table, f"{shop_dir}/raw_{name}.parquet", "parquet"
        )
    return list(tables.values())


def test_export_shuffles_sales_once(spread_spark, shop_dir, tmp_path):
    with measured(spread_spark) as metrics:
        fact_df = read_full_fact(spread_spark, shop_dir)
        export_csv(fact_df, f"{tmp_path}/orders.csv")
    exported_df = read_export(spread_spark, f"{tmp_path}/orders.csv", fact_df.schema)
    assert_same_rows(
        values(exported_df), values(build_fact(**read_sources(spread_spark, shop_dir)))
    )
    assert 0 < metrics.shuffled_rows < 1.5 * SALES_COUNT
