"""Tests that evaluate the models on held-out sales and customers."""

import logging
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tallystar.functions.sql import IS_ACTIVE, PRICED_SALES_SQL, total_money
from tallystar.models.churn import churn_scores
from tallystar.models.clusters import customer_behaviour_clusters
from tallystar.models.demand import demand_forecast
from tallystar.models.recommendations import product_recommendations
from tallystar.models.segments import missing_segment_prediction
from tallystar.session import run_concurrently
from tests.awkward_data import EdgeCaseDataGenerator
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.tables import customer, product, sale, values, write_inputs

PURCHASES_SQL = (
    f"(FROM ({PRICED_SALES_SQL}) WHERE quantity > 0 AND order_date IS NOT NULL)"
)

# Reference SQL for the output columns that do not depend on the fitted model.
DETERMINISTIC_COLUMNS_SQL = {
    churn_scores: f"""
        SELECT customer_id, (DATE '2025-07-01' - max(order_date)
                   FILTER (order_date BETWEEN '2024-07-01' AND '2025-06-30'))::INT AS recency_days,
               NOT bool_or(order_date BETWEEN '2025-07-01' AND '2025-12-31') AS churned
        FROM {PURCHASES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency_days > 0""",
    customer_behaviour_clusters: f"""
        SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
               count(DISTINCT order_date) AS purchase_days, {total_money("revenue")} AS revenue,
               avg(discount) AS avg_discount
        FROM ({PRICED_SALES_SQL}) WHERE customer_id IS NOT NULL AND order_date < '2026-01-01'
            AND revenue > 0 AND discount BETWEEN 0 AND 1 GROUP BY 1""",
    demand_forecast: f"""
        SELECT product_id, month_start,
               sum(if(date_trunc('month', order_date) = month_start, quantity, 0))::BIGINT
                   AS actual_units,
               sum(if(date_trunc('month', order_date) = '2025-09-01', quantity, 0))::BIGINT
                   AS naive_units
        FROM (SELECT *, unnest(['2025-10-01', '2025-11-01', '2025-12-01']::DATE[]) AS month_start
              FROM {PURCHASES_SQL} WHERE product_id IS NOT NULL)
        GROUP BY 1, 2 HAVING min(order_date) < '2025-10-01'""",
    missing_segment_prediction: """
        SELECT customer_id, CASE count(DISTINCT segment) WHEN 1 THEN max(segment) END known_segment,
               CASE WHEN known_segment IS NULL THEN 'predict'
                    WHEN right(customer_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS role
        FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1""",
}


def area_under_roc(scores: pd.Series, positive: pd.Series) -> float:
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_cost(points: np.ndarray, seed: int) -> float:
    labels = np.random.default_rng(seed).integers(6, size=len(points))
    while (
        labels != (nearest := squared_distances(points, labels).argmin(axis=1))
    ).any():
        labels = nearest
    return squared_distances(points, labels).min(axis=1).sum()


def test_churn_model_beats_recency_and_base_rate_baselines(
    spark, larger_sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "tallystar"):
        scores = churn_scores(spark, larger_sample_dir).toPandas()
    probability = scores.churn_probability
    churned = scores.churned
    assert probability.between(0, 1).all() and "area_under_roc" in caplog.text
    assert area_under_roc(probability, churned) > area_under_roc(
        scores.recency_days, churned
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_demand_forecast_beats_naive_baseline(spark, larger_sample_dir, caplog):
    with caplog.at_level(logging.INFO, "tallystar"):
        predictions = demand_forecast(spark, larger_sample_dir).toPandas()
    forecast = predictions.forecast_units
    actual = predictions.actual_units
    assert (forecast >= 0).all() and "absolute_error" in caplog.text
    assert (forecast - actual).abs().sum() < (
        predictions.naive_units - actual
    ).abs().sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, larger_sample_dir):
    customers = customer_behaviour_clusters(spark, larger_sample_dir).toPandas()
    log_features = np.log1p(customers[["recency_days", "purchase_days", "revenue"]])
    points = np.column_stack([log_features, customers.avg_discount])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = customers.cluster_id.to_numpy()
    distances = squared_distances(points, labels)
    assert set(labels) == set(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    cost = distances[np.arange(len(labels)), labels].sum()
    assert cost <= 1.15 * min(converged_cost(points, seed) for seed in range(10))


def test_segment_prediction_beats_majority_class_baseline(spark, larger_sample_dir):
    predictions = missing_segment_prediction(spark, larger_sample_dir)
    held_out = predictions.where("role = 'test'").toPandas()
    baseline_accuracy = held_out.known_segment.value_counts(normalize=True).max()
    assert (
        held_out.predicted_segment == held_out.known_segment
    ).mean() >= baseline_accuracy + 0.2


def bought(data_dir: str, date_operator: str) -> dict[str, set[str]]:
    sql = f"""SELECT customer_id, list(product_id) FROM {PURCHASES_SQL}
        WHERE customer_id IS NOT NULL AND order_date {date_operator} '2025-07-01'
            AND product_id IN (SELECT product_id FROM raw_products WHERE {IS_ACTIVE}) GROUP BY 1"""
    return {buyer: set(products) for buyer, products in query(data_dir, sql)}


def get_validated_offers(spark, data_dir: str) -> dict[str, list[str]]:
    """Validate and return each customer's top five unpurchased products, or all that remain."""
    purchased = bought(data_dir, "<")
    rows = defaultdict(list)
    for row in sorted(product_recommendations(spark, data_dir).collect()):
        rows[row.customer_id].append(row)
    candidates = set().union(*purchased.values())
    assert rows.keys() <= purchased.keys()
    for buyer, products in purchased.items():
        remaining = candidates - products
        scores = [row.score for row in rows[buyer]]
        assert [row.place for row in rows[buyer]] == [1, 2, 3, 4, 5][: len(remaining)]
        assert len({row.product_id for row in rows[buyer]} & remaining) == len(scores)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {buyer: [row.product_id for row in offers] for buyer, offers in rows.items()}


def test_recommendations_beat_popularity_baseline(spark, larger_sample_dir):
    purchased = bought(larger_sample_dir, "<")
    held_out = bought(larger_sample_dir, ">=")
    buyer_counts = Counter(item for products in purchased.values() for item in products)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        buyer: [p for p in ranking if p not in purchased[buyer]][:5]
        for buyer in purchased
    }

    def count_hits(offers: dict[str, list[str]]) -> int:
        return sum(
            not held_out.get(buyer, set()).isdisjoint(offers[buyer])
            for buyer in purchased
        )

    assert count_hits(
        get_validated_offers(spark, larger_sample_dir)
    ) >= 1.1 * count_hits(baseline)


def test_recommends_all_unpurchased_products_when_few_remain(spread_spark, tmp_path):
    ids = [f"P{number:02}" for number in range(30)]
    purchased = {
        "all": ids,
        "nearly": ids[:-2],
        "gaps": ids[:9] + ids[10:20],
        "one": ids[:1],
    }
    purchased[None] = ids
    sales = [
        sale(order_id=None, customer_id=buyer, product_id=item)
        for buyer, products in purchased.items()
        for item in [*products, *products, "retired", None]
    ]
    products = [product(product_id=item) for item in ids * 2]
    products.append(product(product_id="retired", is_active="FALSE"))
    data_dir = write_inputs(tmp_path, raw_sales=sales, raw_products=products)
    offers = get_validated_offers(spread_spark, data_dir)
    assert (offers["all"], offers["nearly"]) == ([], ids[-2:])


@pytest.mark.parametrize("owned", [5, 12])
def test_recommends_next_neighbour_when_closest_are_already_purchased(
    spark, tmp_path, owned
):
    closest = [f"close{n}" for n in range(owned)]
    popular = [f"popular{n}" for n in range(6)]
    orders = [
        ("regular", "anchor", neighbour) for neighbour in closest * 3 + ["next"] * 2
    ]
    orders += [("collector", item) for item in ["anchor", *closest]]
    orders += [(f"C{number}", popular[0]) for number in range(400)]
    orders += [(f"C{number}", item) for item in popular[1:] for number in range(2)]
    sales = [
        sale(order_id=f"O{number}", customer_id=buyer, product_id=item)
        for number, (buyer, *products) in enumerate(orders)
        for item in products
    ]
    products = [
        product(product_id=item) for item in ["anchor", "next", *closest, *popular]
    ]
    data_dir = write_inputs(tmp_path, raw_sales=sales, raw_products=products)
    assert get_validated_offers(spark, data_dir)["collector"][:2] == [
        popular[0],
        "next",
    ]


@pytest.mark.parametrize("job", DETERMINISTIC_COLUMNS_SQL)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, job):
    df = job(spark, awkward_dir)
    assert assert_matches_sql(
        df.drop(df.columns[-1]), DETERMINISTIC_COLUMNS_SQL[job], awkward_dir
    )
    assert df.toPandas()[df.columns[-1]].notna().all()


@pytest.mark.parametrize(
    ("job", "cutoff"), [(churn_scores, "2025-07"), (demand_forecast, "2025-10")]
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, cutoff
):
    sales = EdgeCaseDataGenerator(seed=1).tables()["raw_sales"]
    pre_cutoff_sales = [row for row in sales if (row["order_date"] or "") < cutoff]
    folders = (awkward_dir, write_inputs(tmp_path, raw_sales=pre_cutoff_sales))
    results = run_concurrently(
        spark, [partial(job, spark, folder) for folder in folders]
    )
    assert_same_rows(*[values(df, df.columns[0], df.columns[-1]) for df in results])


def test_models_handle_empty_and_single_row_inputs(spark, tmp_path):
    empty_dir = write_inputs(tmp_path / "empty")
    single_row_dir = write_inputs(
        tmp_path / "single", raw_sales=[sale()], raw_customers=[customer()]
    )

    def collect_predictions(job) -> list[set]:
        return [
            {row[-1] for row in job(spark, folder).collect()}
            for folder in (empty_dir, single_row_dir)
        ]

    actual = run_concurrently(
        spark, [partial(collect_predictions, job) for job in DETERMINISTIC_COLUMNS_SQL]
    )
    assert actual == [[set(), {prediction}] for prediction in (0.5, 0, 0.0, "Retail")]
