"""Tests for reports and control totals on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from tallystar.plans.star_schema import read_fact
from tallystar.quality.feeds import feed_completeness
from tallystar.quality.labels import summary_label_variants
from tallystar.reports.cube import build_cube
from tallystar.reports.customers import cohort_retention, customer_rfm_scores
from tallystar.reports.pricing import margin_percentiles
from tallystar.reports.returns import return_coverage
from tallystar.reports.revenue import daily_revenue_anomalies, price_volume_bridge
from tests.comparison import assert_same_rows
from tests.tables import change, customer, product, sale, values, write_inputs


def test_cube_rollups_count_an_order_spanning_two_cells_once(spark, tmp_path):
    sales = [
        sale(),
        sale(region=None, quantity=2),
        sale(order_id="O2", customer_id=None),
    ]
    fact = read_fact(
        spark, write_inputs(tmp_path, raw_sales=sales, raw_products=[product()])
    )
    harbour = (2, 2, 1, 2, 200.0, 80.0)
    null_region = (1, 1, 1, 2, 200.0, 80.0)
    totals = (3, 2, 1, 4)
    assert_same_rows(
        values(build_cube(fact, ["region", "order_year"])),
        [
            (0, "Harbour", 2025, *harbour),
            (0, None, 2025, *null_region),
            (1, "Harbour", None, *harbour),
            (1, None, None, *null_region),
            (2, None, 2025, *totals, 400.0, 160.0),
            (3, None, None, *totals, 400.0, 160.0),
        ],
    )


def test_bridge_decomposes_revenue_change_into_volume_price_new_and_lost(
    spark, tmp_path
):
    sales = [
        sale(order_date="2024-05-01", quantity=3, unit_price=10.0),
        sale(order_date="2024-05-01", product_id="lost", unit_price=7.0),
        sale(quantity=5, unit_price=12.0),
        sale(product_id="new", unit_price=4.0),
        sale(quantity=-1),
    ]
    bridge = price_volume_bridge(spark, write_inputs(tmp_path, raw_sales=sales))
    assert values(bridge) == [("Harbour", 2025, 37.0, 20.0, 10.0, 4.0, -7.0, 64.0)]


def test_flags_daily_revenue_beyond_four_stddevs_of_weekday_baseline(spark, tmp_path):
    day = date(2025, 6, 2)
    latest_revenue_by_region = {"Up": 141.0, "Edge": 140.0, "Down": 59.0}
    sales = [
        sale(
            region=region,
            order_date=str(day - timedelta(weeks=weeks)),
            unit_price=price,
        )
        for region, latest_revenue in latest_revenue_by_region.items()
        for weeks, price in enumerate([latest_revenue, *[90.0, 110.0] * 4])
    ]
    rows = values(
        daily_revenue_anomalies(spark, write_inputs(tmp_path, raw_sales=sales))
    )
    assert_same_rows(
        [row for row in rows if row[1] == day],
        [
            ("Up", day, 141.0, 431 / 28, 100.0, 10.0, "spike"),
            ("Edge", day, 140.0, 430 / 28, 100.0, 10.0, "normal"),
            ("Down", day, 59.0, 349 / 28, 100.0, 10.0, "drop"),
        ],
    )


def test_rfm_scores_count_strictly_lower_ranked_customers(spark, tmp_path):
    sales = [
        sale(customer_id="A", order_id=order, order_date="2025-12-31")
        for order in "112"
    ]
    sales += [sale(customer_id="B", order_date="2025-12-01", unit_price=500.0)]
    sales += [
        sale(customer_id="C", order_date=day) for day in ("2025-12-01", "2026-01-01")
    ]
    assert_same_rows(
        values(customer_rfm_scores(spark, write_inputs(tmp_path, raw_sales=sales))),
        [
            ("A", 1, 2, 300.0, 4, 4, 2),
            ("B", 31, 1, 500.0, 1, 1, 4),
            ("C", 31, 1, 100.0, 1, 1, 1),
        ],
    )


def test_cohorts_use_earliest_join_date_and_include_non_buyers(spark, tmp_path):
    customers = [
        customer(),
        customer(join_date="2025-03-01"),
        customer(customer_id="idle"),
    ]
    sales = [
        sale(),
        sale(),
        sale(order_date="2025-01-31"),
        sale(order_date="2024-12-31"),
    ]
    data_dir = write_inputs(tmp_path, raw_sales=sales, raw_customers=customers)
    assert_same_rows(
        values(cohort_retention(spark, data_dir)),
        [
            (date(2025, 1, 1), 0, 2, 1, 0.5, 100.0),
            (date(2025, 1, 1), 2, 2, 1, 0.5, 200.0),
        ],
    )


def test_margin_percentiles_are_not_interpolated(spark, tmp_path):
    sales = [sale(unit_price=price) for price in (0.0, 30.0, 60.0, 100.0, 100.0, 600.0)]
    data_dir = write_inputs(tmp_path, raw_sales=sales, raw_products=[product()])
    assert values(margin_percentiles(spark, data_dir)) == [
        ("Tools", 2025, 5, -100.0, 0.0, 40.0, 40.0, 90.0, 0.2)
    ]


def test_excess_returns_are_uncovered_and_not_carried_forward(spark, tmp_path):
    units = {1: -1, 2: 3, 5: -2, 9: -4}
    sales = [
        sale(order_date=f"2025-01-0{day}", quantity=count)
        for day, count in units.items()
    ]
    assert_same_rows(
        values(return_coverage(spark, write_inputs(tmp_path, raw_sales=sales))),
        [
            ("C1", "P1", date(2025, 1, 1), 1, 100.0, None, 1),
            ("C1", "P1", date(2025, 1, 5), 2, 200.0, 3, 0),
            ("C1", "P1", date(2025, 1, 9), 4, 400.0, 7, 3),
        ],
    )


def test_feed_completion_date_is_latest_arrival_date(spark, tmp_path):
    arrivals = [
        "2026-01-05T23:30",
        "2026-01-06T00:10",
        "2026-01-12T23:00",
        "2026-01-15T23:00",
    ]
    feed = [
        change(n, "insert", "2026-01-05T23:00", sale(), ts)
        for n, ts in enumerate(arrivals)
    ]
    completeness_df = feed_completeness(
        spark, write_inputs(tmp_path, sales_feed=feed + feed[:2])
    )
    assert values(completeness_df) == [
        ("sales_feed", date(2026, 1, 5), 4, 2, 1, 2, 3, 864_000, date(2026, 1, 15))
    ]


def test_label_variants_map_to_most_frequent_spelling(spark, tmp_path):
    regions = ["Harbour"] * 3 + ["harbour"] * 2 + [" Harbour", "Hills", None]
    data_dir = write_inputs(
        tmp_path, raw_sales=[sale(region=region) for region in regions]
    )
    assert_same_rows(
        values(summary_label_variants(spark, data_dir)),
        [
            ("region", "harbour", "Harbour", 2, 200.0),
            ("region", " Harbour", "Harbour", 1, 100.0),
        ],
    )
