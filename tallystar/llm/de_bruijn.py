"""Cross-document passage deduplication using a compacted word-level de Bruijn graph.

Each k-gram is an edge from its first k - 1 words to its last k - 1. An edge is repeated if it
occurs in multiple documents, and its source is its position in the earliest one. Joins on the
nodes compact repeated edges into nonbranching paths. A later document's walk along a path forms
a single span, which is verified against the source text before removal.

The graph is built only from distinct :mod:`fragments <tallystar.llm.fragments>` that may contain
a repeat. Every step is either per-document or an aggregation or join that Spark can split.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray, window_hashes
from tallystar.llm.batches import BatchColumns, make_text_udf
from tallystar.llm.fragments import (
    CONTENT_KEY,
    distinct_fragments,
    shared_fragments,
    with_spans,
)
from tallystar.llm.spans import SPANS_TYPE, Spans
from tallystar.llm.tables import deduplicate_by_id, store
from tallystar.llm.words import WORD_PATTERN, split_words, word_hashes
from tallystar.operators.joins import splittable

_EDGE = ["head", "tail"]
_PATH = ["source_id", "path_start"]


def _hash_nodes(texts: pa.Array, k: int) -> BatchColumns:
    words = word_hashes(texts)
    starts = words.window_starts(k - 1)
    return [
        RaggedArray(
            window_hashes(words.values, k - 1)[starts.values], starts.offsets
        ).to_lists()
    ]


def _build_walks(texts: DataFrame, fragments: DataFrame, k: int) -> DataFrame:
    """Return a ``walk`` id and the sequence of ``nodes`` for each distinct fragment."""
    hash_nodes_udf = make_text_udf(partial(_hash_nodes, k=k), "nodes array<long>")
    first_occurrences = with_spans(texts, distinct_fragments(fragments).drop("copies"))
    return (
        first_occurrences.withColumn("nodes", hash_nodes_udf("text")["nodes"])
        .select("doc_id", "nodes", F.inline("spans"))
        .withColumn(
            "nodes", F.slice("nodes", F.col("start") + 1, F.col("length") - k + 2)
        )
        .withColumn("walk", F.monotonically_increasing_id())
    )


def _explode_walk_edges(walks: DataFrame) -> DataFrame:
    """Explode each walk into one row per edge."""
    tails = F.posexplode(F.slice("nodes", 2, F.size("nodes"))).alias("step", "tail")
    return (
        walks.select("*", tails)
        .withColumn("head", F.get("nodes", "step"))
        .drop("nodes")
    )


def find_repeated_edges(walk_edges: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with their ``source_id`` and ``position`` in it."""
    edges = walk_edges.groupBy(*_EDGE).agg(
        F.min("doc_id").alias("source_id"),
        F.min_by(F.col("start") + F.col("step"), "doc_id").alias("position"),
        F.max("last_id").alias("last_id"),
    )
    return edges.where("source_id < last_id").drop("last_id")


def compact_paths(edges: DataFrame) -> DataFrame:
    """Label each edge with the ``path_start`` of its maximal nonbranching path in one source.

    A path continues through a node with one incoming and one outgoing edge if they are adjacent
    in the same source. Every other node is a junction. Edges leaving a junction start new paths,
    and the rest are ordered by source position, so even long paths need no pointer jumping.
    """

    def make_endpoint(node_col: str, direction: int, position: Column) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            F.lit(direction).alias("direction"),
            position.alias("at"),
        )

    position = F.col("position")
    endpoints = F.inline(
        F.array(
            make_endpoint("head", 1, position), make_endpoint("tail", -1, position + 1)
        )
    )
    is_internal_node = (
        (F.count("*") == 2)
        & (F.sum("direction") == 0)
        & (F.min("source_id") == F.max("source_id"))
        & (F.min("at") == F.max("at"))
    )
    junctions = (
        edges.select("source_id", endpoints)
        .groupBy(F.col("node").alias("head"))
        .agg((~is_internal_node).alias("is_junction"))
        .where("is_junction")
    )
    source_window = Window.partitionBy("source_id").orderBy("position")
    latest_start = F.max(F.when(F.col("is_junction"), position))
    return edges.join(splittable(junctions, "head"), "head", "left").select(
        *edges.columns,
        latest_start.over(
            source_window.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("path_start"),
    )


def _find_duplicate_passages(
    fragments: DataFrame, walks: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Return the maximal spans where a document matches a path from an earlier document."""
    fragment_matches = (
        _explode_walk_edges(walks)
        .select(*_EDGE, "walk", "step")
        .join(edges, _EDGE)
        .groupBy("walk", *_PATH, (F.col("position") - F.col("step")).alias("lead"))
        .agg(F.min("step").alias("first"), F.max("step").alias("last"))
        .join(walks.select("walk", *CONTENT_KEY), "walk")
    )
    start = F.col("start")
    doc_matches = (
        fragments.join(fragment_matches, CONTENT_KEY)
        .where("source_id < doc_id")
        .withColumns({name: F.col(name) + start for name in ("first", "last")})
        .select(
            "doc_id", *_PATH, (F.col("lead") - start).alias("lead"), "first", "last"
        )
    )
    alignment_keys = ["doc_id", *_PATH, "lead"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("first")
    running_edge_count = F.sum(F.col("last") - F.col("first") + 1).over(
        alignment_window
    )
    return (
        doc_matches.withColumn("skipped", F.col("last") - running_edge_count)
        .groupBy(*alignment_keys, "skipped")
        .agg(
            F.min("first").alias("start"),
            (F.max("last") - F.min("first") + k).alias("length"),
        )
        .select(
            "doc_id",
            "start",
            "length",
            *_PATH,
            (start + F.col("lead")).alias("source_start"),
        )
    )


def repeated_passages(texts: DataFrame, k: int = 50) -> DataFrame:
    """Find candidate spans of at least ``k`` words repeated from a document with a smaller id.

    Each row has the span's ``start`` and ``length`` in words, its ``source_id`` and
    ``source_start``, and the ``source_digest`` of the source words. ``doc_id`` must be unique.
    """
    fragments = shared_fragments(texts, word_hashes, k, anchor=max(k // 3, 1))
    walks = store(_build_walks(texts, fragments, k), "walks")
    edges = store(find_repeated_edges(_explode_walk_edges(walks)), "edges")
    edges = store(compact_paths(edges), "compacted_edges")

    paths = edges.groupBy(*_PATH).count().withColumnRenamed("source_id", "doc_id")
    words = F.slice("words", F.col("path_start") + 1, F.col("count") + k - 1)
    path_words = (
        with_spans(texts, paths)
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select(F.col("doc_id").alias("source_id"), "words", F.inline("spans"))
        .select(*_PATH, words.alias("words"))
    )
    passage = F.slice(
        "words", F.col("source_start") - F.col("path_start") + 1, F.col("length")
    )
    return (
        store(_find_duplicate_passages(fragments, walks, edges, k), "later_walks")
        .join(path_words, _PATH)
        .withColumn("source_digest", F.unhex(F.sha1(F.array_join(passage, " "))))
        .drop("path_start", "words")
    )


def _remove_verified_passages(texts: pa.Array, passages: pa.ListArray) -> BatchColumns:
    """Remove the candidate passages whose SHA-1 digest matches that of their source."""
    content = RaggedArray.from_texts(texts)
    words = split_words(texts)
    candidates = Spans.from_lists(passages)

    def to_byte_offsets(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        first = words.offsets[spans.rows] + spans.starts
        last = first + spans.lengths - 1
        return words.starts[first], words.starts[last] + words.sizes[last]

    digests = passages.flatten().field("source_digest").to_pylist()
    is_duplicate = [
        sha1(b" ".join(content.values[start:end].tobytes().split())).digest() == digest
        for start, end, digest in zip(*to_byte_offsets(candidates), digests)
    ]
    removed = candidates.where(is_duplicate).merged()
    starts, ends = to_byte_offsets(removed)
    removed_bytes = Spans(
        removed.rows, starts - content.offsets[removed.rows], ends - starts
    )
    deduplicated = removed_bytes.cut_from(content)
    count = len(texts)
    return (
        deduplicated.to_binary(),
        np.diff(words.offsets),
        removed.covered(count),
        removed.to_lists(count),
    )


def remove_repeated_passages(docs: DataFrame, k: int = 50) -> DataFrame:
    """Remove every word covered by a ``k``-gram that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text`` with whitespace preserved, the original ``n_words``,
    ``n_removed`` and the ``removed`` word spans. Matches are computed on the input text, and
    repeats within one document are ignored. Null texts are treated as empty, texts under ``k``
    words are unchanged, and long texts are not truncated. Ids are deduplicated with
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if k < 2:
        raise ValueError("an edge needs at least two words")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    passages = repeated_passages(texts, k).select(
        "doc_id", "start", "length", "source_digest"
    )
    schema = f"kept binary, n_words long, n_removed long, removed {SPANS_TYPE}"
    remove_passages_udf = make_text_udf(_remove_verified_passages, schema)
    return (
        with_spans(texts, store(passages, "passages"), "left")
        .select("doc_id", remove_passages_udf("text", "spans").alias("cut"))
        .select("doc_id", F.col("cut.kept").cast("string").alias("text"), "cut.*")
        .drop("kept")
    )
