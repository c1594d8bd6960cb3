"""Test money and date expressions against Python's exact arithmetic and date handling."""

import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    month_name,
    parse_timestamp,
    format_year_month,
    parse_iso_date,
)
from tallystar.functions.money import (
    divide_half_even,
    round_to_cents,
    total_cents,
    total_money,
)
from tallystar.operators.summaries import BY_REGION
from tests.tables import create_dataframe, values


def test_round_to_cents_scales_then_rounds_half_to_even(spark):
    amounts = [0.125, 0.135, -0.125, 1.005, 2.675, 0.285, 1e15]
    amounts += [half_cents / 200 for half_cents in range(-300, 300)]
    df = create_dataframe(spark, "amount double", [(amount,) for amount in amounts])
    assert values(df, round_to_cents("amount")) == [
        (rounded,) for rounded in np.round(amounts, 2)
    ]


def test_round_to_cents_returns_null_for_non_finite_values(spark):
    df = create_dataframe(
        spark, "amount double", [(None,), (math.nan,), (-math.inf,), (1.7e308,)]
    )
    assert values(df, round_to_cents("amount")) == [(None,)] * 4


def test_totals_are_exact_beyond_double_precision_and_bigint_range(spark):
    amounts = (
        [("big", 1e18)] * 3 + [("big", 0.01), ("none", None)] + [("dimes", 0.1)] * 10
    )
    by_kind = create_dataframe(spark, "kind string, amount double", amounts).groupBy(
        "kind"
    )
    totals_df = by_kind.agg(total_cents("amount"), total_money("amount"))
    actual = {row[0]: row[1:] for row in values(totals_df)}
    assert actual["big"][0] == 3 * 10**20 + 1
    assert actual["dimes"] == (100, 1.0)
    assert actual["none"] == (0, 0.0)


def test_oversized_amount_is_summed_by_total_money_but_raises_in_total_cents(spark):
    df = create_dataframe(spark, "amount double", [(3e25,), (1e27,), (math.inf,)])
    assert values(df, total_money("amount")) == [(pytest.approx(1.03e27),)]
    with pytest.raises(SparkRuntimeException, match="1.0E27 is too large"):
        values(df, total_cents("amount"))


def test_summaries_include_oversized_amounts(spark):
    schema = (
        "region string, order_year int, order_quarter int, order_id string, revenue double,"
        " gross_profit double, discount double"
    )
    rows = [
        ("Bay", 2025, 1, "O1", 100.0, 1.0, 0.0),
        ("Bay", 2025, 1, "O2", 1e27, -1e300, 1e30),
    ]
    summary_df = BY_REGION.of(create_dataframe(spark, schema, rows))
    assert values(summary_df) == [("Bay", 2025, 1, 2, 1e27, -1e300, 5e29)]


def test_division_rounds_only_exact_ties_to_even(spark):
    pairs = [(n, d) for n in range(-12, 13) for d in (1, 2, 3, 4)]
    pairs += [(5 * 10**17 + offset, 10**18) for offset in (-1, 0, 1)]
    df = create_dataframe(spark, "n bigint, d bigint", [*pairs, (1, 0)])
    quotients = values(
        df, divide_half_even(F.col("n").cast("decimal(38,0)"), F.col("d"))
    )
    assert quotients == [(round(Fraction(n, d)),) for n, d in pairs] + [(None,)]


def test_parses_only_valid_dates_in_strict_iso_format(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        None,
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-1-05",
        "2024-01-05\n",
        "2024-01-05T",
    ]
    df = create_dataframe(spark, "text string", [(text,) for text in valid + invalid])
    expected = [(date.fromisoformat(text),) for text in valid] + [(None,)] * len(
        invalid
    )
    assert values(df, parse_iso_date("text")) == expected


@pytest.mark.parametrize(
    ("date_format", "text", "expected"),
    [
        ("dd.MM.yyyy", "14.06.2024", datetime(2024, 6, 14)),
        ("dd.MM.yyyy", "14x06x2024", None),
        ("yyyyMMdd", "20240631", None),
        ("yyyy-MM-ddTHH:mm", "2025-03-09T00:30", datetime(2025, 3, 9, 0, 30)),
        ("yyyy-MM-dd HH:mm:ss", "2024-06-14 23:59:60", None),
        ("M/d/yyyy", "1/5/2024", datetime(2024, 1, 5)),
        ("M/d/yyyy", "06/14/2024", datetime(2024, 6, 14)),
        ("M/d/yyyy", "13/1/2024", None),
        ("dd-MMM-yyyy", "05-Dec-0001", datetime(1, 12, 5)),
        ("dd-MMM-yyyy", "05-JAN-2024", None),
        ("d MMMM yyyy", "9 March 2025", datetime(2025, 3, 9)),
        (
            "yyyy-MM-dd HH:mm:ss.SSS",
            "2024-01-05 08:30:15.250",
            datetime(2024, 1, 5, 8, 30, 15, 250_000),
        ),
        ("yyyy-MM-dd HH:mm:ss.SSS", "2024-01-05 08:30:15", None),
    ],
)
def test_parses_timestamps_with_explicit_formats(spark, date_format, text, expected):
    df = create_dataframe(spark, "text string", [(text,)])
    assert values(df, parse_timestamp("text", date_format)) == [(expected,)]


@pytest.mark.parametrize(
    "date_format", ["MM/dd/yy", "EEE dd MMM yyyy", "yyyy-MM", "yyyy-MM-dd-dd"]
)
def test_rejects_unsupported_date_formats(spark, date_format):
    with pytest.raises(ValueError, match="unsupported date format"):
        parse_timestamp("text", date_format)


def test_month_formatting_handles_null_dates(spark):
    df = create_dataframe(spark, "day date", [(date(987, 12, 1),), (None,)]).coalesce(1)
    expected = [("December", "0987-12"), (None, "undated")]
    assert values(df, month_name("day"), format_year_month("day")) == expected
