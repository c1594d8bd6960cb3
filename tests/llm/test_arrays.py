"""Test batch-level word hashing, spans and fragments against plain Python equivalents."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.arrays import RaggedArray
from tallystar.llm.batches import slice_bounds
from tallystar.llm.fragments import split_into_fragments
from tallystar.llm.spans import Spans
from tallystar.llm.words import word_hashes
from tests.llm.brute_force import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c ", max_size=40), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    words += ["\x00" * size for size in range(1, 30)]
    assert len(set(word_hashes(pa.array(words)).values)) == len(words)


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 36] * 3 + ["b" * 5000, None, "c"])
    assert list(slice_bounds(texts, 200)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_spans_merge_within_but_not_across_texts():
    spans = Spans(
        *np.array([(1, 0, 2), (0, 4, 2), (0, 1, 1), (0, 3, 1), (0, 4, 1)]).T
    ).merged()
    assert spans.to_lists(3).to_pylist() == [
        [{"start": 1, "length": 1}, {"start": 3, "length": 3}],
        [{"start": 0, "length": 2}],
        [],
    ]
    content = RaggedArray.from_texts(pa.array(["abcdef", "ghi", None]))
    assert spans.cut_from(content).to_binary().to_pylist() == [b"ac", b"i", b""]


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(1, 8))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size
):
    symbols = RaggedArray.from_texts(pa.array(texts))
    window_starts = []
    anchors_by_window = defaultdict(set)
    for start, length, anchor in zip(*split_into_fragments(symbols, 8, anchor_size)):
        assert length <= 16 - anchor_size
        for pos in range(start, start + length - 7):
            window_starts.append(pos)
            anchors_by_window[bytes(symbols.values[pos : pos + 8])].add(anchor)
    assert window_starts == symbols.window_starts(8).values.tolist()
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_fragments_are_independent_of_position_in_batch():
    text = np.random.default_rng(0).bytes(100_000)
    starts, lengths, anchors = split_into_fragments(
        RaggedArray.from_texts(pa.array([text, text])), 200, 80
    )
    for values in (starts % len(text), lengths, anchors):
        assert np.array_equal(*np.split(values, 2))
