"""Test apportionment against sequential Sainte-Lague, and source mixes against their targets."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tallystar.llm.jobs import alternating_weights
from tallystar.llm.mixing import (
    MixSettings,
    allocate_capped_targets,
    plan_mix,
    allocate_sainte_lague,
)
from tests.tables import create_dataframe, values

SETTINGS = MixSettings(
    volume=1.5, max_repeats=2, shards=4, block_words=10, min_blocks=1
)
SIZES = {"B": 100, "a": 3000, "é": 900, None: 0}


@pytest.fixture(scope="module")
def docs(spread_spark):
    twenty_words = "a b\tc\nd " * 5
    texts = [
        (twenty_words, source)
        for source, size in SIZES.items()
        for _ in range(size // 20)
    ]
    texts += [(None, "a"), (" ", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return create_dataframe(
        spread_spark, "doc_id long, text string, source string", rows
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, alternating_weights, SETTINGS)


def test_sainte_lague_allocates_by_highest_quotient():
    assert allocate_sainte_lague(
        np.array([53.0, 24, 23]), 7, np.full(3, 7)
    ).tolist() == [3, 2, 2]
    rng = random.Random(0)
    for _ in range(300):
        weights, caps = (
            np.array([rng.randrange(bound) for _ in range(5)]) for bound in (9, 40)
        )
        total = rng.randrange(90)
        allocated = np.zeros(5, int)
        for _ in range(total):
            quotients = weights / (2 * allocated + 1) * (allocated < caps)
            allocated[quotients.argmax()] += quotients.any()
        assert (
            allocate_sainte_lague(weights, total, caps).tolist() == allocated.tolist()
        )


def test_redistributes_excess_until_no_target_exceeds_cap():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10, 500, 50, 9])
    assert allocate_capped_targets(weights, caps, 120).tolist() == [10, 60, 50, 0]
    assert allocate_capped_targets(weights, caps, 9999).tolist() == [10, 500, 50, 0]


def test_each_source_meets_its_target(mix):
    totals = mix.amounts().groupBy("source", "source_size", "target").sum("taken")
    assert set(values(totals)) == {
        ("B", 100, 200.0, 200),
        ("a", 3000, 4000.0, 4000),
        ("é", 900, 1800.0, 1800),
        (None, 0, 0.0, 0),
    }
    assert all(
        size <= sampled <= 2 * size
        for size, sampled in values(mix.amounts(), "size", "taken")
    )


def test_shards_meet_quotas_with_equal_sized_blocks(mix):
    quotas = {
        (shard, source): count for source, shard, count in values(mix.quotas()) if count
    }
    assert quotas == {
        (shard, s): n for shard in range(4) for s, n in zip("Baé", (5, 100, 45))
    }
    block_sizes, words_per_doc = Counter(), Counter()
    for shard, source, block, doc_id, start, count in values(mix.blocks()):
        assert 0 <= start < start + count <= 20
        block_sizes[shard, source, block] += count
        words_per_doc[doc_id] += count
    assert (
        set(block_sizes.values()) == {10}
        and Counter(block[:2] for block in block_sizes) == quotas
    )
    assert words_per_doc == Counter(dict(values(mix.amounts(), "doc_id", "taken")))


def test_upsampling_repeats_whole_documents(mix, docs):
    assert mix.documents().columns == docs.columns
    counts = Counter(source for (source,) in values(mix.documents(), "source"))
    assert counts == {"B": 10, "a": pytest.approx(200, abs=1), "é": 90}


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    repartitioned = plan_mix(docs.repartition(5), alternating_weights, SETTINGS)
    reseeded = plan_mix(docs, alternating_weights, replace(SETTINGS, seed=1))
    first, second, third = (
        set(values(plan.amounts())) for plan in (mix, repartitioned, reseeded)
    )
    assert first == second != third


def test_excludes_unweighted_sources_and_shrinks_blocks_for_small_targets(docs):
    mix = plan_mix(docs, {"a": 1, "é": 3}, MixSettings(volume=0.025))
    totals = dict(values(mix.amounts().groupBy("source").sum("taken")))
    assert totals == {"B": 0, "a": 25, "é": 75, None: 0}
