"""Test repeated-passage removal against a brute-force index of all windows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallystar.llm import de_bruijn
from tallystar.llm.jobs import substring_dedup
from tallystar.llm.tables import read_corpus_table
from tests.llm.brute_force import remove_duplicate_windows, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_words,
)
from tests.tables import create_dataframe, values


@pytest.mark.parametrize("k", [2, 7])
def test_matches_brute_force_on_branches_cycles_and_duplicates(spread_spark, k):
    base = generate_words(0, 60)
    texts = [" ".join(replace_random_words(base, seed, seed % 4)) for seed in range(12)]
    texts += [" ".join(generate_words(seed, 50, vocabulary=3)) for seed in range(12)]
    texts += [
        "la " * 40,
        "la " * 9,
        "do re " * 30,
        "re do " * 8,
        " ".join(generate_words(1, 9) * 3),
    ]
    texts = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "\n\t".join(base[5:30]), " ".join(base).upper()]
    )
    expected = remove_duplicate_windows(texts, k)
    cleaned = de_bruijn.remove_repeated_passages(documents(spread_spark, texts), k)
    actual = {row.doc_id: row for row in cleaned.collect()}
    assert {doc_id: split_words(row.text) for doc_id, row in actual.items()} == expected
    assert all(
        row.n_words - row.n_removed == len(expected[doc_id])
        for doc_id, row in actual.items()
    )


def test_paths_end_at_branch_or_source_change(spark):
    chain = [(node, node + 1, 1, node) for node in range(5)]
    branch = [(3, 8, 2, 0), (8, 9, 3, 1)]
    edges = create_dataframe(
        spark, "head long, tail long, source_id long, position int", chain + branch
    )
    paths = sorted(
        values(de_bruijn.compact_paths(edges), "source_id", "position", "path_start")
    )
    assert [start for *_, start in paths] == [0, 0, 0, 3, 3, 0, 1]


def test_long_passage_yields_single_span_with_source(spark):
    passage = generate_words(0, 30_000)
    texts = {
        1: " ".join(generate_words(1, 7) + passage),
        2: " ".join(generate_words(2, 3) + passage + ["end"]),
    }
    spans = de_bruijn.repeated_passages(documents(spark, texts))
    assert values(spans, "doc_id", "start", "length", "source_id", "source_start") == [
        (2, 3, 30_000, 1, 7)
    ]


def test_removes_only_spans_matching_source_digest_and_preserves_whitespace(
    spark, monkeypatch
):
    candidates = create_dataframe(
        spark, "doc_id long, start int, length int", [(1, 1, 2), (1, 3, 2)]
    )
    candidates = candidates.withColumn("source_digest", F.unhex(F.sha1(F.lit("b c"))))
    monkeypatch.setattr(de_bruijn, "repeated_passages", lambda texts, k: candidates)
    cleaned = de_bruijn.remove_repeated_passages(
        documents(spark, {1: "a\nb  c\td e"}), k=2
    )
    assert values(cleaned, "text", "n_removed") == [("a\n\td e", 2)]


def test_substring_dedup_job_matches_brute_force_on_sample(spark, sample_dir):
    texts = dict(
        values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in remove_duplicate_windows(texts, 50).items()
    }
    assert (
        dict(values(substring_dedup(spark, sample_dir), "doc_id", "kept_sha256"))
        == expected
    )
