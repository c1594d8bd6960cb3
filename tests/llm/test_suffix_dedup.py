"""Test the column-wise suffix index against a naive sort, and dedup against substring counts."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest

from tallystar.llm import bwt
from tallystar.llm.arrays import RaggedArray
from tallystar.llm.bwt import index_suffixes
from tallystar.llm.jobs import suffix_dedup
from tallystar.llm.suffix_dedup import remove_repeated_bytes
from tallystar.llm.tables import read_corpus_table
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_words,
)
from tests.tables import values


@pytest.mark.parametrize(
    "alphabet", [b"a", b"\x00\xff", b"acgt", bytes(range(256))], ids=len
)
@pytest.mark.parametrize(("chunk_cells", "cap"), [(1, 255), (7, 3), (1000, 300)])
def test_index_matches_naive_suffix_sort(tmp_path, alphabet, chunk_cells, cap):
    rng = random.Random(chunk_cells)
    strings = [bytes(rng.choices(alphabet, k=size)) for size in (5, 0, 17, 1, 12, 17)]
    strings += [strings[2], strings[4][3:]]
    longest_first = sorted(
        range(len(strings)), key=lambda string_id: -len(strings[string_id])
    )
    suffixes = sorted(
        (strings[string_id][start:], order, string_id, start)
        for order, string_id in enumerate(longest_first)
        for start in range(len(strings[string_id]) + 1)
    )
    ranks = sorted(
        (*location, rank)
        for rank, (suffix, _, *location) in enumerate(suffixes)
        if suffix
    )
    lcp_lengths = [
        min(len(commonprefix([a[0], b[0]])), cap) for a, b in pairwise(suffixes)
    ]

    index = index_suffixes(
        RaggedArray.from_texts(pa.array(strings)), cap, str(tmp_path), chunk_cells
    )
    assert index.ranks.tolist() == [rank for *_, rank in ranks]
    assert index.common_prefixes.tolist() == [0, *lcp_lengths]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("alphabet", [b"\x00a", bytes(range(256))], ids=len)
@pytest.mark.parametrize("cap", [5, 200, 255, 300])
def test_long_strings_are_indexed_in_few_passes(tmp_path, monkeypatch, alphabet, cap):
    rng = random.Random(cap)
    merge_sizes = []
    original_merge = bwt._merged_chunks
    source = bytes(rng.choices(alphabet, k=400))
    strings = [source[rng.randrange(80) :][: rng.randrange(321)] for _ in range(30)]
    strings += [
        source[:150] + b"!" + source[151:320],
        source[:320],
        source[:320],
        b"a" * 300,
        b"",
    ]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    sorted_suffixes = [b""] * len(strings) + sorted(suffixes)

    def merge_spy(old, size, *args):
        merge_sizes.append(size)
        return original_merge(old, size, *args)

    monkeypatch.setattr(bwt, "_merged_chunks", merge_spy)
    index = index_suffixes(
        RaggedArray.from_texts(pa.array(strings)), cap, str(tmp_path), 1000
    )
    assert sorted(index.ranks) == list(range(len(strings), len(sorted_suffixes)))
    assert [sorted_suffixes[rank] for rank in index.ranks] == suffixes
    lcp_lengths = [
        min(len(commonprefix(pair)), cap) for pair in pairwise(sorted_suffixes)
    ]
    assert index.common_prefixes.tolist() == [0, *lcp_lengths]
    assert 0 < sum(merge_sizes) < 12 * len(sorted_suffixes)


@pytest.mark.parametrize("collection_size", [10_000, 12], ids=["plain", "hot anchors"])
def test_matches_brute_force_on_overlaps_duplicates_and_boilerplate(
    spread_spark, collection_size
):
    base = generate_words(0, 40)
    boilerplate = "tous droits réservés, sans garantie"
    texts = [" ".join(replace_random_words(base, seed, seed % 3)) for seed in range(8)]
    texts += [f"{seed * 7919:x}{boilerplate}{seed * 104729:o}" for seed in range(40)]
    texts += ["".join(generate_words(seed, 60, vocabulary=2)) for seed in range(4)]
    texts += [
        "z" * 20,
        "y" * 21,
        "ab" * 300,
        "0123456789ABCDE",
        "FGHIJ",
        "0123456789ABCDEFGHIJ",
    ]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    cleaned = remove_repeated_bytes(documents(spread_spark, texts), 20, collection_size)
    actual = {row.doc_id: (row.kept, len(row.removed)) for row in cleaned.collect()}
    assert actual == without_repeated_bytes(texts, 20)


def test_suffix_dedup_job_matches_brute_force_on_sample(spark, sample_dir):
    texts = dict(
        values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(cleaned),
            num_spans,
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, (cleaned, num_spans) in without_repeated_bytes(texts, 200).items()
    }
    assert set(values(suffix_dedup(spark, sample_dir))) == expected
