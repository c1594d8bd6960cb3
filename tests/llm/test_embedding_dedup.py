"""Test the multi-index and near-duplicate links against brute force, using synthetic vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from tallystar.llm.embedding_dedup import (
    VectorSearchConfig,
    index_vectors,
    find_near_duplicate_vectors,
)
from tallystar.llm.multi_index import MultiIndex
from tests.llm.brute_force import find_similar_vector_groups
from tests.tables import create_dataframe, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(rng.normal(size=(200, 7)), 5, rng)
    vectors = rng.normal(size=(30, 7))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.array_equal(index.nearest_cells(vectors, 25), distances.argsort(axis=1))


def test_matches_brute_force_on_cluster_chain_duplicates_and_invalid_vectors(
    spread_spark,
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.05 * rng.normal(size=(120, 16))
    chain = [[math.cos(step / 5), math.sin(step / 5), *[0] * 14] for step in range(12)]
    valid = [
        *cluster,
        *[cluster[0]] * 30,
        cluster[1] * 1e150,
        *chain,
        *rng.normal(size=(150, 16)),
    ]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [None, *[1.0] * 15],
        [math.nan] * 16,
        [math.inf] * 16,
    ] * 2
    vectors = [*(list(map(float, vector)) for vector in valid), *invalid]
    vectors = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    config = VectorSearchConfig(target_recall=0.999, cell_size=8, tile_size=40)
    groups = find_near_duplicate_vectors(
        create_dataframe(spread_spark, VECTOR_SCHEMA, vectors.items()), config
    )
    assert sorted(values(groups)) == find_similar_vector_groups(vectors)


def test_recall_at_threshold_is_high_with_few_probed_cells(spark):
    rng = np.random.default_rng(2)
    originals, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    near_duplicates = 0.951 * originals + math.sqrt(1 - 0.951**2) * orthogonal
    vectors = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        enumerate(np.concatenate([originals, near_duplicates]).tolist()),
    )
    indexed = index_vectors(vectors, VectorSearchConfig(sample_size=2000, cell_size=32))
    found, total = indexed.measure_recall(F.col("vec_id") % 100 == 0)
    assert total == 80 and found / total >= 0.9
    assert 0.97 <= indexed.links().agg(F.sum("links")).first()[0] / 8000 <= 1
    assert indexed.rows.count() == 8000 and len(indexed.rows.first().cells) < 256 / 10
