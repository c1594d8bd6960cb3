"""Bulk orders use a different counting algorithm from regular orders; the results must match."""

import random
from functools import partial

import pytest

from tallystar.baskets import sql
from tallystar.baskets.affinity import closest_partners
from tallystar.baskets.bundles import find_bundles
from tallystar.baskets.centrality import rank_by_centrality
from tallystar.baskets.orders import Baskets
from tallystar.session import run_concurrently
from tallystar.sources.extracts import read_table
from tallystar.sources.schemas import SALES
from tests.comparison import assert_matches_sql
from tests.tables import create_dataframe, sale, values, write_inputs


def make_order_lines(orders) -> list[dict]:
    return [
        sale(order_id=f"O{order_index}", product_id=f"P{item:02}")
        for order_index, items in enumerate(orders)
        for item in items
    ]


@pytest.fixture(scope="module")
def mixed_orders(tmp_path_factory) -> str:
    rng = random.Random(11)
    orders = [rng.choices(range(10), k=rng.randint(1, 4)) for _ in range(150)]
    orders += [[1, 40, 41, *rng.sample(range(30), 5)] for _ in range(11)]
    orders += [
        range(60),
        range(20, 58),
        range(55, 70),
        [1, 40, 41],
        [69, 70],
        [80],
        [81],
    ]
    ignored_rows = [
        sale(order_id=None),
        sale(product_id=None),
        sale(product_id="P99", quantity=-1),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("orders"),
        raw_sales=make_order_lines(orders) + ignored_rows,
    )


def test_basket_jobs_match_reference_sql_with_bulk_orders(
    spark, mixed_orders, monkeypatch
):
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_ROWS", 20)
    baskets = Baskets.of(read_table(spark, mixed_orders, "raw_sales"), bulk_size=4)
    assert baskets.bulk

    def compare(job, reference_sql: str) -> int:
        return assert_matches_sql(job(baskets), reference_sql, mixed_orders)

    comparisons = [
        partial(compare, closest_partners, sql.PRODUCT_AFFINITY_SQL),
        partial(compare, rank_by_centrality, sql.PRODUCT_ANCHOR_RANK_SQL),
        partial(compare, find_bundles, sql.FREQUENT_PRODUCT_BUNDLES_SQL),
    ]
    assert all(run_concurrently(spark, comparisons))


def test_full_catalog_order_is_not_expanded_into_pairs(spark):
    sales_df = create_dataframe(
        spark, SALES, make_order_lines([range(3000), range(100), range(50, 150)])
    )
    bulk = Baskets.of(sales_df).bulk
    assert bulk.overlaps.count() == 7
    assert values(bulk.partner_counts().groupBy("partners").count()) == [(2999, 3000)]
