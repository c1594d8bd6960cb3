"""Test that revenue change attribution finds injected drivers and reconciles with the totals."""

from datetime import date

from pyspark.sql import functions as F

from tallystar.functions.money import total_money
from tallystar.functions.sql import total_cents
from tallystar.plans.sql import FACT_ORDERS_SQL
from tallystar.reports.change_drivers import explain_changes, revenue_change_drivers
from tests.comparison import assert_matches_sql
from tests.tables import create_dataframe, values


def test_injected_drivers_rank_first_at_correct_granularity(spark):
    quarters = [date(2025, 1, 1), date(2025, 4, 1), date(2025, 7, 1)]

    def compute_revenue(quarter: int, region: str, category: str) -> float:
        promotion = 900 * (quarter >= 1 and (region, category) == ("East", "b"))
        loss = 60 * (quarter == 2 and region == "West")
        return (2000.0 if region == "North" else 100.0) + promotion - loss

    rows = [
        (order_date, region, category, compute_revenue(quarter, region, category))
        for quarter, order_date in enumerate(quarters)
        for region in ("North", "East", "West", None)
        for category in "abc"
    ]
    fact_df = create_dataframe(
        spark, "order_date date, region string, category string, revenue double", rows
    )
    drivers_df = explain_changes(fact_df, ["region", "category"], count=2).orderBy(
        "quarter_start", "place"
    )
    columns = ("quarter_start", "is_remainder", "region", "category", "revenue_change")
    assert values(drivers_df, *columns) == [
        (quarters[1], False, "East", "b", 900.0),
        (quarters[1], True, None, None, 0.0),
        (quarters[2], False, "West", None, -180.0),
        (quarters[2], True, None, None, 0.0),
    ]


def test_finds_single_customer_driver_among_offsetting_changes(spark):
    q1_start = date(2025, 1, 1)
    q2_start = date(2025, 4, 1)
    deltas = {f"C{n}": 90.0 if n % 2 else -90.0 for n in range(2000)}
    rows = [
        (order_date, "East", customer_id, 100.0 + delta * (order_date == q2_start))
        for customer_id, delta in (deltas | {"decisive": 400.0}).items()
        for order_date in (q1_start, q2_start)
    ]
    fact_df = create_dataframe(
        spark,
        "order_date date, region string, customer_id string, revenue double",
        rows,
    )
    top_driver_df = explain_changes(fact_df, ["region", "customer_id"], count=1).where(
        "place = 1"
    )
    assert values(top_driver_df, "region", "customer_id", "share_of_change") == [
        (None, "decisive", 1.0)
    ]


def test_driver_rows_sum_to_current_and_previous_quarter_revenue(spark, awkward_dir):
    by_quarter = revenue_change_drivers(spark, awkward_dir).groupBy("quarter_start")
    sum_exprs = [
        total_money(name).alias(name) for name in ("previous_revenue", "revenue")
    ]
    reference_sql = f"""
    WITH quarters AS (
        SELECT date_trunc('quarter', order_date)::DATE AS q, {total_cents("revenue")} AS cents
        FROM ({FACT_ORDERS_SQL}) GROUP BY 1)
    SELECT b.q AS quarter_start, a.cents / 100 AS previous_revenue, b.cents / 100 AS revenue,
           (b.cents - a.cents) / 100 AS change
    FROM quarters a JOIN quarters b ON a.q + INTERVAL 3 MONTH = b.q"""
    totals_df = by_quarter.agg(*sum_exprs, F.max("quarter_change").alias("change"))
    assert assert_matches_sql(totals_df, reference_sql, awkward_dir) > 0
