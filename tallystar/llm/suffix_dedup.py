"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

Texts are split into :mod:`fragments <tallystar.llm.fragments>` and partitioned by anchor, so
identical strings end up in the same collection. Each collection is indexed column by column
(:mod:`tallystar.llm.bwt`), and a long common prefix between adjacent suffixes indicates a repeat.
Fragments are short, so the number of iterations does not depend on the longest document.

Identical fragments are counted and deduplicated before partitioning. A fragment with multiple
copies is already a repeat in full, and is indexed only so that other fragments can match it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.filesystem import StoragePath
from tallystar.llm.arrays import RaggedArray, find_run_starts
from tallystar.llm.batches import (
    BatchColumns,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from tallystar.llm.bwt import index_suffixes
from tallystar.llm.fragments import (
    CONTENT_KEY,
    distinct_fragments,
    shared_fragments,
    with_spans,
)
from tallystar.llm.spans import SPANS_TYPE, Spans
from tallystar.llm.tables import deduplicate_by_id, store
from tallystar.operators.joins import splittable, spread
from tallystar.workspace import resolve_output_folder

# Target collection size, about 4 MB. Collections are split only at anchor boundaries.
FRAGMENTS_PER_COLLECTION = 16_384

_SPAN_COLUMNS = ["doc_id", "start", "length"]


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by anchor so that no anchor is split across batches."""
    buffer = []
    for batch in slice_text_batches(batches):
        buffer.append(batch)
        if sum(map(len, buffer)) > size:
            combined = pa.concat_batches(buffer)
            last_anchor_start = find_run_starts(combined["anchor"].to_numpy())[-1]
            buffer = [combined[last_anchor_start:]]
            yield combined[:last_anchor_start]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_repeats_by_suffix_sort(
    batches: Iterator[pa.RecordBatch], min_bytes: int, size: int, scratch: str
) -> Iterator[BatchColumns]:
    for collection in _rebatch_by_anchor(batches, size):
        strings = RaggedArray.from_texts(collection["text"])
        is_repeat = (
            index_suffixes(strings, min_bytes, scratch).longest_repeats() >= min_bytes
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        rows = strings.row_of(run_starts)
        span_starts = (
            collection["start"].to_numpy()[rows] + run_starts - strings.offsets[rows]
        )
        yield collection["doc_id"].take(
            rows
        ), span_starts, run_ends - run_starts + min_bytes - 1


def find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    collection_size: int,
    scratch: str,
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated substrings.

    ``texts`` must have a unique ``doc_id`` and a binary ``text``. An anchor with more than
    ``collection_size`` distinct fragments is a hot key, too large for one task, so its fragments
    are processed recursively with longer anchors. The recursion ends at the latest when the anchor
    covers the whole window and therefore has a single fragment.
    """
    fragments = shared_fragments(texts, RaggedArray.from_texts, min_bytes, anchor_bytes)
    unique_fragments = store(
        distinct_fragments(fragments).drop("last_id"), "distinct_fragments"
    )
    duplicate_spans = fragments.join(
        unique_fragments.where("copies > 1").select(*CONTENT_KEY), CONTENT_KEY
    ).select(*_SPAN_COLUMNS)

    candidate_anchors = (
        unique_fragments.groupBy("anchor")
        .agg(
            F.min("copies").alias("fewest"),
            (F.count("*") > collection_size).alias("is_hot"),
        )
        .where("fewest = 1")
    )
    candidate_fragments = unique_fragments.join(
        splittable(candidate_anchors, "anchor"), "anchor"
    )
    fragment_texts = (
        with_spans(
            texts, candidate_fragments.select(*_SPAN_COLUMNS, "anchor", "is_hot")
        )
        .select("doc_id", "text", F.inline("spans"))
        .withColumn("text", F.substring("text", F.col("start") + 1, F.col("length")))
        .withColumn("fragment", F.monotonically_increasing_id())
    )
    fragment_texts = store(fragment_texts.drop("length"), "fragment_texts")

    partitioned = spread(
        fragment_texts.where("not is_hot"), "anchor"
    ).sortWithinPartitions("anchor")
    find_repeats = partial(
        _find_repeats_by_suffix_sort,
        min_bytes=min_bytes,
        size=collection_size,
        scratch=scratch,
    )
    matched_spans = store(
        map_batches(partitioned, find_repeats, "doc_id long, start int, length int"),
        "repeats",
    )
    hot_fragments = fragment_texts.where("is_hot")
    if hot_fragments.isEmpty():
        return duplicate_spans.union(matched_spans)

    next_anchor_bytes = min(anchor_bytes + max(min_bytes * 2 // 5, 1), min_bytes)
    hot_texts = hot_fragments.select(F.col("fragment").alias("doc_id"), "text")
    relative_spans = find_repeated_spans(
        hot_texts, min_bytes, next_anchor_bytes, collection_size, scratch
    )
    hot_spans = relative_spans.toDF("fragment", "offset", "length").join(
        hot_fragments.drop("text"), "fragment"
    )
    return duplicate_spans.union(matched_spans).union(
        hot_spans.selectExpr("doc_id", "start + offset", "length")
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> BatchColumns:
    content = RaggedArray.from_texts(texts)
    merged_spans = Spans.from_lists(spans).merged()
    n_texts = len(texts)
    remaining_bytes = merged_spans.cut_from(content).to_binary()
    return (
        remaining_bytes,
        content.lengths,
        merged_spans.covered(n_texts),
        merged_spans.to_lists(n_texts),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    collection_size: int = FRAGMENTS_PER_COLLECTION,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, the ``kept`` bytes (removal may split a character), the original
    ``n_bytes``, ``n_removed`` and the maximal ``removed`` spans. All occurrences are removed,
    including those within one document, and matches never cross document boundaries. Null text is
    treated as empty, and long text is not truncated. Ids are handled by :func:`deduplicate_by_id`,
    other columns are ignored, and empty input returns no rows.

    Tasks write intermediate files under ``scratch_dir``, by default in the shared folder. Each
    collection writes a few hundred files sequentially, so use storage with low file-open latency.
    """
    if min_bytes < 2:
        raise ValueError("a repeat has at least two bytes")
    spark = docs.sparkSession
    scratch = StoragePath(spark, resolve_output_folder(spark, scratch_dir)).uri
    texts = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("binary")))
    spans = find_repeated_spans(
        texts, min_bytes, max(min_bytes * 2 // 5, 1), collection_size, scratch
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}",
    )
    result = with_spans(texts, spans, "left").select(
        "doc_id", remove_spans_udf("text", "spans").alias("cut")
    )
    return result.select("doc_id", "cut.*")
