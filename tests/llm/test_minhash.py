"""Test MinHash near-duplicate groups against exact all-pairs similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import minhash, signatures
from tallystar.llm.jobs import minhash_dedup
from tallystar.llm.minhash import NearCopies, find_near_duplicate_groups
from tallystar.llm.tables import read_corpus_table
from tests.llm.brute_force import near_copy_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_words,
)
from tests.tables import create_dataframe, values


def make_borderline_duplicates() -> dict[int, str | None]:
    """Build a borderline cluster, a sliding-window chain, and pairs at and just below 80% similarity."""
    base = generate_words(0, 100)
    chain = generate_words(1, 300)
    at_threshold = generate_words(2, 103)
    below_threshold = generate_words(3, 103)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 200, 10)]
    texts += [
        at_threshold,
        at_threshold[:83],
        below_threshold,
        below_threshold[:82],
        ["la"] * 4,
        ["la"] * 900,
        ["la"] * 3,
    ]
    normalization_cases = [
        "One  two",
        "ONE\ntwo",
        "two one",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    return assign_doc_ids([*map(" ".join, texts), *normalization_cases])


@pytest.mark.parametrize("shared", [0, 300, 800, 1000])
def test_jaccard_estimate_is_unbiased_and_hamming_distance_matches_spark(spark, shared):
    word_lists = [generate_words(seed, 1000, vocabulary=10**9) for seed in range(40)]
    texts = [
        " ".join(variant)
        for words in word_lists
        for variant in (words, words[:shared] or ["other"])
    ]
    packed = np.array(signatures.sign_texts(pa.array(texts), 1, 6)[2].to_pylist())
    distances = signatures.hamming_distance(packed[::2], packed[1::2])
    assert packed[0].nbytes == 64
    estimates = signatures.estimate_jaccard(distances)
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.02)
    pairs = create_dataframe(
        spark, "a array<long>, b array<long>", packed.reshape(40, 2, -1).tolist()
    )
    assert values(pairs, signatures.hamming_distance_column("a", "b")) == list(
        zip(distances)
    )


def test_groups_match_brute_force_when_buckets_span_many_blocks(spread_spark):
    texts = make_borderline_duplicates()
    config = NearCopies(shingle_words=4, block_size=5)
    groups = find_near_duplicate_groups(documents(spread_spark, texts), config)
    assert sorted(values(groups)) == near_copy_groups(texts, 4)


def test_links_duplicates_when_first_document_in_bucket_is_unique(spark, monkeypatch):
    def assign_single_bucket(distinct_docs):
        return distinct_docs.selectExpr("doc_id", "0L as bucket", "0L as first_id")

    monkeypatch.setattr(minhash, "_shared_buckets", assign_single_bucket)
    texts = dict(
        enumerate(["unlike all others", *make_borderline_duplicates().values()])
    )
    groups = find_near_duplicate_groups(
        documents(spark, texts), NearCopies(block_size=30)
    )
    assert sorted(values(groups)) == near_copy_groups(texts, 5)


def test_shared_boilerplate_produces_no_comparison_tiles(spark, monkeypatch):
    def tiles_spy(members, *args):
        tiles = original_tiles(members, *args)
        counts.extend([members.count(), tiles.count()])
        return tiles

    original_tiles, counts = minhash._tiles, []
    monkeypatch.setattr(minhash, "_tiles", tiles_spy)
    texts = {
        doc_id: " ".join(generate_words(0, 150) + generate_words(doc_id, 50))
        for doc_id in range(1, 300)
    }
    assert (
        find_near_duplicate_groups(documents(spark, texts)).where("not kept").isEmpty()
    )
    assert counts[0] > 1000 and counts[1] == 0


def test_minhash_dedup_job_matches_brute_force_on_sample(spark, sample_dir):
    texts = dict(
        values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert sorted(values(minhash_dedup(spark, sample_dir))) == near_copy_groups(
        texts, 4
    )
