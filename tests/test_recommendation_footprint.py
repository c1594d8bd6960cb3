"""Tests for recommendation shuffle volume and parity with a Python reference, on synthetic data."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tallystar.models import recommendations
from tests.footprint import measured
from tests.tables import product, sale, write_inputs


def compute_expected_scores(
    orders: list[tuple[str, list[str]]],
) -> dict[str, dict[str, float]]:
    """Compute each customer's score for every product they have not purchased."""
    purchased = defaultdict(set)
    pair_counts = defaultdict(Counter)
    order_counts = Counter()
    for buyer, products in orders:
        purchased[buyer].update(products)
        order_counts.update(products)
        for source, target in permutations(products, 2):
            pair_counts[source][target] += 1
    buyer_counts = Counter(item for products in purchased.values() for item in products)
    scores = {}
    for buyer, history in purchased.items():
        scores[buyer] = {
            item: n / buyer_counts.total()
            for item, n in buyer_counts.items()
            if item not in history
        }
        for source in history:
            candidates = [
                (-n, target)
                for target, n in pair_counts[source].items()
                if n > 1 and target not in history
            ]
            for _, target in sorted(candidates)[:5]:
                scores[buyer][target] += (
                    pair_counts[source][target] / order_counts[source] / len(history)
                )
    return scores


def test_purchases_are_not_shuffled_once_per_neighbour(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recommendations, "GATHERED_PRODUCTS", 30, raising=False)
    rng = random.Random(0)
    ids = [f"P{number:02}" for number in range(40)]
    basket_sizes = [6] * 400 + [1, 20, 25, 30, 31, 37, 40]
    orders = [
        (f"C{number}", rng.sample(ids, size))
        for number, size in enumerate(basket_sizes)
    ]
    orders.append(("loner", ["rare"]))
    sales = [
        sale(order_id=f"O{buyer}", customer_id=buyer, product_id=item)
        for buyer, products in orders
        for item in products
    ]
    products = [product(product_id=item) for item in [*ids, "rare"]]
    data_dir = write_inputs(tmp_path, raw_sales=sales, raw_products=products)
    with measured(spark) as metrics:
        rows = sorted(
            recommendations.product_recommendations(spark, data_dir).collect()
        )

    offers = defaultdict(dict)
    for row in rows:
        offers[row.customer_id][row.product_id] = row.score
    for buyer, scores in compute_expected_scores(orders).items():
        expected_top_scores = pytest.approx(
            sorted(scores.values(), reverse=True)[:5], rel=1e-12
        )
        assert list(offers[buyer].values()) == expected_top_scores
        assert [scores[item] for item in offers[buyer]] == expected_top_scores
    assert 0 < metrics.shuffled_rows < 12 * len(sales)
