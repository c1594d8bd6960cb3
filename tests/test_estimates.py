"""Test sketch and sample estimates against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystar.estimates.sampling import bi_sample_extract
from tallystar.estimates.sketches import (
    KEY_COLUMNS,
    approx_distinct_customers,
    approx_heavy_keys,
    approx_revenue_percentiles,
    find_heavy_hitters,
)
from tallystar.functions.sql import PRICED_SALES_SQL, total_money
from tests.comparison import query
from tests.tables import sale, values

DATED_SALES_SQL = (
    f"(FROM ({PRICED_SALES_SQL}) WHERE region IS NOT NULL AND order_date IS NOT NULL)"
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = query(
        data_dir,
        f"""SELECT region, month_start, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM {DATED_SALES_SQL})
        WHERE customer_id IS NOT NULL GROUP BY CUBE (region, month_start)""",
    )
    actual = {
        row[:3]: row[3] for row in values(approx_distinct_customers(spark, data_dir))
    }
    assert actual.keys() == {row[:3] for row in exact_rows}
    for *group_key, exact_count in exact_rows:
        estimate = actual[tuple(group_key)]
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_percentiles_are_observed_order_values_within_rank_tolerance(spark, data_dir):
    exact_rows = query(
        data_dir,
        f"""SELECT region, y, list(worth ORDER BY worth)
        FROM (SELECT region, year(order_date) AS y, order_id, {total_money("revenue")} AS worth
              FROM {DATED_SALES_SQL} WHERE order_id IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:] for row in values(approx_revenue_percentiles(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for region, year, order_values in exact_rows:
        count, *estimates = actual[region, year]
        assert count == len(order_values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in order_values
            assert bisect_left(order_values, estimate) <= (quantile + 0.002) * count + 1
            assert (
                bisect_right(order_values, estimate) >= (quantile - 0.002) * count - 1
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    actual = values(approx_heavy_keys(spark, data_dir))
    for column in KEY_COLUMNS:
        count_sql = f"SELECT {column}, count(*) FROM raw_sales WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts = Counter(dict(query(data_dir, count_sql)))
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        row_count = exact_counts.total()
        assert reported.keys() >= {
            key for key, count in exact_counts.items() if count >= row_count / 100
        }
        for key, (estimate, total_rows) in reported.items():
            assert total_rows == row_count
            assert (
                abs(estimate - exact_counts[key])
                <= row_count / 200
                <= exact_counts[key]
            )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 500, None)
        .when(bucket < 505, "heavy")
        .when(bucket < 507, "light")
    )
    df = spark.range(200_000).select(
        key.otherwise(F.col("id").cast("string")).alias("key")
    )
    ((_, heavy_hitter, estimate, total_rows),) = values(find_heavy_hitters(df, ["key"]))
    assert (heavy_hitter, total_rows) == ("heavy", 100_000) and abs(
        estimate - 1000
    ) <= 500
