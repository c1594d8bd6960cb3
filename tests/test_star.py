"""Tests for the star schema on small inputs with hand-calculated expected results."""

import logging
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.operators.star import (
    StarOptions,
    build_dim_customers,
    build_fact,
    build_star_schema,
)
from tallystar.operators.summaries import BY_REP, build_summaries
from tallystar.plans.star_schema import dim_products, summary_by_rep
from tallystar.plans.surrogate_keys import (
    UnresolvedKeyError,
    validate_foreign_keys,
    star_surrogate_keys,
)
from tallystar.quality.reconciliation import ReconciliationError, reconcile_summaries
from tallystar.sources.schemas import CUSTOMERS, SOURCE_SCHEMAS, MissingInputError
from tests.comparison import assert_same_rows
from tests.tables import customer, create_dataframe, product, sale, values, write_inputs


def sources(spark, **overrides):
    rows = {
        "sales": [sale()],
        "customers": [customer()],
        "products": [product()],
    } | overrides
    return {
        name: create_dataframe(spark, schema, rows[name])
        for name, schema in SOURCE_SCHEMAS.items()
    }


def test_fact_computes_amounts_margin_and_high_discount_flag(spark):
    sales = [
        sale(quantity=7, unit_price=84.99, discount=0.15),
        sale(discount=0.25),
        sale(discount=0.26),
        sale(discount=1.0),
        sale(discount=math.nan),
        sale(quantity=-2),
    ]
    fact = build_fact(**sources(spark, sales=sales))
    assert len(fact.columns) == 36
    assert_same_rows(
        values(
            fact,
            "revenue",
            "cost",
            "gross_profit",
            "profit_margin_pct",
            "high_discount",
        ),
        [
            (505.69, 420.0, 85.69, 16.95, False),
            (75.0, 60.0, 15.0, 20.0, False),
            (74.0, 60.0, 14.0, 18.92, True),
            (0.0, 60.0, -60.0, None, True),
            (None, 60.0, None, None, False),
            (-200.0, -120.0, -80.0, 40.0, False),
        ],
    )


def test_sales_of_inactive_products_add_revenue_but_no_profit(spark):
    sales = [
        sale(discount=0.05),
        sale(product_id="P2"),
        sale(order_date="soon", order_id=None),
    ]
    products = [product(is_active="true"), product(product_id="P2", is_active="1")]
    summaries = build_summaries(
        build_fact(**sources(spark, sales=sales, products=products))
    )
    assert {name: values(df) for name, df in summaries.items()} == {
        "summary_by_region": [("Harbour", 2025, 1, 2, 195.0, 35.0, 0.02)],
        "summary_by_product": [("Widget", "Tools", 2, 195.0, 75.0, 38.42)],
        "summary_by_rep": [("Rep One", "Harbour", 2, 295.0, 75.0)],
    }


@pytest.mark.parametrize(("match_null_keys", "name"), [(False, None), (True, "No Id")])
def test_duplicate_join_keys_fan_out_and_null_keys_match_if_enabled(
    spark, match_null_keys, name
):
    customers = [
        customer(),
        customer(),
        customer(customer_id=None, customer_name="No Id"),
    ]
    tables = sources(spark, sales=[sale(), sale(customer_id=None)], customers=customers)
    fact = build_fact(**tables, options=StarOptions(match_null_keys=match_null_keys))
    assert_same_rows(
        values(fact, "customer_name"), [("First Firm",), ("First Firm",), (name,)]
    )


def test_extra_columns_pass_through_and_name_collisions_get_suffixes(spark):
    tables = sources(spark)
    tables["sales"] = tables["sales"].withColumn("note.text", F.lit("rush"))
    tables["customers"] = tables["customers"].withColumn(
        "note.text", F.lit("key account")
    )
    row = build_fact(**tables).first()
    assert (row["note.text_x"], row["note.text_y"]) == ("rush", "key account")


@pytest.mark.parametrize(("flag", "kept"), [(None, 1), (True, 1), (False, 0)])
def test_active_flag_may_be_boolean_or_absent(spark, flag, kept):
    tables = sources(spark)
    base_df = tables["products"].drop("is_active")
    tables["products"] = base_df.withColumns(
        {} if flag is None else {"is_active": F.lit(flag)}
    )
    assert (
        values(build_star_schema(tables)["dim_products"], "margin_pct")
        == [(40.0,)] * kept
    )


def test_tenure_is_rounded_down_to_whole_days(spark):
    join_dates = [
        "2025-12-31",
        "31.12.2025 18:00",
        "01.01.2026 12:01",
        "2026-01-03",
        "someday",
    ]
    customers = create_dataframe(
        spark, CUSTOMERS, [customer(join_date=text) for text in join_dates]
    )
    options = StarOptions(
        date_formats=["yyyy-MM-dd", "dd.MM.yyyy HH:mm"], as_of=datetime(2026, 1, 1, 12)
    )
    tenures = values(build_dim_customers(customers, options), "customer_tenure_days")
    assert tenures == [(1,), (0,), (-1,), (-2,), (None,)]


def test_missing_tables_and_columns_are_reported_in_one_error(spark):
    tables = sources(spark)
    with pytest.raises(
        MissingInputError, match="sales lacks region.*products is missing"
    ):
        build_star_schema(
            {"sales": tables["sales"].drop("region"), "customers": tables["customers"]}
        )


def test_dropped_products_are_logged(spark, tmp_path, caplog):
    products = [product(), product(is_active=None), product(is_active="FALSE")]
    with caplog.at_level(logging.INFO, "tallystar"):
        dim_products(spark, write_inputs(tmp_path, raw_products=products))
    assert "2 rows dropped as inactive" in caplog.text


def test_summary_is_written_in_key_order(spread_spark, sample_dir, tmp_path):
    summary_by_rep(spread_spark, sample_dir, str(tmp_path))
    files = sorted((tmp_path / "summary_by_rep").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [(row["sales_rep"], row["region"]) for row in rows]
    assert len(files) > 1 and keys == sorted(keys)


def test_surrogate_key_schema_has_unknown_members_and_date_dimension(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[sale(), sale(customer_id="C9", order_date="")],
        raw_customers=[
            customer(),
            customer(segment="Trade"),
            customer(customer_id="C0"),
        ],
        raw_products=[product()],
    )
    fact = star_surrogate_keys(spark, data_dir, str(tmp_path))
    customers = spark.read.parquet(str(tmp_path / "customer_keys"))
    calendar = spark.read.parquet(str(tmp_path / "calendar")).drop("day")
    members = values(customers, "customer_key", "customer_id", "segment")
    assert_same_rows(
        members, [(0, None, None), (1, "C0", "Retail"), (2, "C1", "Trade")]
    )
    assert_same_rows(
        values(calendar), [(20250314, 2025, 1, 3, "March"), (0, *[None] * 4)]
    )
    with pytest.raises(UnresolvedKeyError, match="1 of customer_key"):
        validate_foreign_keys(
            fact, {"customer_key": customers.where("customer_key > 0")}
        )


def test_reconciliation_fails_on_one_cent_difference(spark):
    tables = sources(spark)
    fact = build_fact(**tables)
    mismatched_df = BY_REP.of(fact).withColumn(
        "total_revenue", F.col("total_revenue") - 0.01
    )
    with pytest.raises(ReconciliationError, match="summary_by_rep is off by 0.01"):
        reconcile_summaries(tables["sales"], fact, {"summary_by_rep": mismatched_df})
