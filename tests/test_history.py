"""Tests for customer and product history, using timelines short enough to verify by hand."""

from datetime import date, datetime

from tallystar.history.customers import (
    join_bookings_to_versions,
    build_customer_history,
)
from tallystar.history.products import (
    diff_extracts,
    build_price_history,
    restate_profit,
)
from tallystar.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    PRODUCT_EXTRACTS,
    SALES,
    SALES_FEED,
)
from tests.comparison import assert_same_rows
from tests.tables import change, customer, create_dataframe, product, sale, values


def test_customer_history_tracks_update_delete_and_reinsert(spark):
    updated_at, deleted_at, reinserted_at = (
        datetime(2026, 1, day) for day in (10, 20, 25)
    )
    changes = [
        change(1, "update", "2026-01-05", customer(customer_name="Only Renamed")),
        change(2, "update", "2026-01-10", customer(segment="Overruled")),
        change(3, "update", "2026-01-10", customer(segment="Trade")),
        change(5, "delete", "2026-01-20", {"customer_id": "C1"}),
        change(4, "insert", "2026-01-25", customer(segment="Trade")),
    ]
    versions_df = build_customer_history(
        create_dataframe(spark, CUSTOMERS, [customer()]),
        create_dataframe(spark, CUSTOMER_FEED, changes * 2),
    )
    assert_same_rows(
        values(versions_df, "version_no", "segment", "valid_from", "valid_to"),
        [
            (1, "Retail", None, updated_at),
            (2, "Trade", updated_at, deleted_at),
            (3, "Trade", reinserted_at, None),
        ],
    )

    bookings = [
        change(day, "insert", f"2026-01-{day:02}", sale()) for day in (9, 10, 20, 26)
    ]
    joined_df = join_bookings_to_versions(
        create_dataframe(spark, SALES_FEED, bookings), versions_df
    )
    assert_same_rows(
        values(joined_df, "change_id", "version_no", "current_segment"),
        [(9, 1, "Trade"), (10, 2, "Trade"), (20, None, "Trade"), (26, 3, "Trade")],
    )


def test_product_history_tracks_extract_gap_and_cost_increase(spark):
    jan, feb, mar, apr = (date(2025, month, 1) for month in (1, 2, 3, 4))
    rows = [
        product(extracted_on=jan),
        product(extracted_on=feb, product_id=None),
        product(extracted_on=mar),
        product(extracted_on=apr),
        product(extracted_on=apr, cost_price=70.0),
    ]
    extracts_df = create_dataframe(spark, PRODUCT_EXTRACTS, rows)
    assert_same_rows(
        values(
            diff_extracts(extracts_df), "extracted_on", "change_kind", "changed_columns"
        ),
        [(feb, "removed", None), (mar, "added", None), (apr, "changed", "cost_price")],
    )
    assert_same_rows(
        values(
            build_price_history(extracts_df), "valid_from", "valid_to", "cost_price"
        ),
        [(jan, feb, 60.0), (mar, apr, 60.0), (apr, None, 70.0)],
    )

    sales = [sale(order_date=day) for day in ("2024-12-31", "2025-02-15", "2025-04-01")]
    restated_df = restate_profit(create_dataframe(spark, SALES, sales), extracts_df)
    assert_same_rows(
        values(
            restated_df,
            "order_year",
            "uncosted_lines",
            "historical_cost",
            "historical_profit",
        ),
        [(2024, 1, 0.0, 0.0), (2025, 0, 130.0, 70.0)],
    )
