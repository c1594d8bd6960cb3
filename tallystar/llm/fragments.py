"""Split texts into fragments to match duplicate windows without emitting one row per window.

Each window of a text selects an anchor: the fixed-length, shorter substring with the minimum hash
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive windows with the same anchor
form a fragment. Identical windows select identical anchors, so a fragment whose anchor is unique
in the corpus contains no duplicate window and can safely be filtered out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallystar.llm.arrays import (
    RaggedArray,
    find_run_starts,
    sliding_reduce,
    window_hashes,
)
from tallystar.llm.batches import BatchColumns, map_batches, slice_text_batches
from tallystar.llm.tables import store
from tallystar.operators.joins import splittable

# Identifies a fragment's content by two 64-bit hashes: of the anchor and of the whole fragment.
CONTENT_KEY = ["anchor", "digest"]

_FRAGMENT_SCHEMA = "doc_id long, start int, length int, anchor long, digest long"
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_CHUNK = 1 << 16


def split_into_fragments(
    symbols: RaggedArray, window_size: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's start offset in ``symbols.values``, length and anchor hash."""
    starts = symbols.window_starts(window_size).values
    runs = [(starts[:0], starts[:0], np.empty(0, np.uint64))]
    for offset in range(0, len(starts), _WINDOWS_PER_CHUNK):
        chunk = starts[offset : offset + _WINDOWS_PER_CHUNK]
        hashes = window_hashes(
            symbols.values[chunk[0] : chunk[-1] + window_size], anchor
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = sliding_reduce(sort_keys, window_size - anchor + 1, np.minimum).take(
            chunk - chunk[0]
        )
        run_starts = find_run_starts(min_keys)
        anchor_positions = (min_keys[run_starts] & _POSITION_MASK).view(np.int64)
        runs.append(
            (offset + run_starts, chunk[0] + anchor_positions, hashes[anchor_positions])
        )
    run_starts, anchor_positions, hashes = map(np.concatenate, zip(*runs))
    merged_runs = find_run_starts(anchor_positions)
    lengths = np.diff(run_starts[merged_runs], append=len(starts)) + window_size - 1
    return starts[run_starts[merged_runs]], lengths, hashes[merged_runs]


def shared_fragments(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], RaggedArray],
    window_size: int,
    anchor: int,
) -> DataFrame:
    """Locate the fragments whose anchor occurs more than once in (``doc_id``, ``text``) rows.

    ``tokenize`` converts texts to bytes or words, the unit of all lengths and start offsets.
    """

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_text_batches(batches):
            symbols = tokenize(batch["text"])
            starts, lengths, anchors = split_into_fragments(
                symbols, window_size, anchor
            )
            content, bounds = symbols.values.data, zip(
                starts.tolist(), (starts + lengths).tolist()
            )
            digests = [xxh3_64_intdigest(content[start:end]) for start, end in bounds]
            rows = symbols.row_of(starts)
            span_columns = (
                batch["doc_id"].take(rows),
                starts - symbols.offsets[rows],
                lengths,
            )
            yield *span_columns, anchors, np.array(digests, np.uint64)

    fragments = store(
        map_batches(texts, extract_fragments, _FRAGMENT_SCHEMA), "fragments"
    )
    repeated = fragments.groupBy("anchor").count().where("count > 1").select("anchor")
    return store(
        fragments.join(splittable(repeated, "anchor"), "anchor"), "shared_fragments"
    )


def distinct_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments by content.

    Each row has a location in the first document containing the fragment, the number of
    occurrences (``copies``) and the highest document id (``last_id``).
    """
    return fragments.groupBy(*CONTENT_KEY).agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("start", "doc_id").alias("start"),
        F.max("length").alias("length"),
        F.count("*").alias("copies"),
        F.max("doc_id").alias("last_id"),
    )


def with_spans(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Join each text to an array of its ``spans``, whose size is bounded by the text length."""
    span = F.struct(*spans.drop("doc_id").columns)
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return texts.join(spans_by_doc, "doc_id", how)
