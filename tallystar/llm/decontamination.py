"""Detect benchmark contamination in training text with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions. Document seeds are joined to benchmark item seeds. Each hit aligns a
document with an item, and the alignment is then verified word by word.

A Bloom filter of the benchmark seeds prunes nearly all of the corpus before the join, with no
false negatives. Its size is capped, so a very large benchmark only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray, pair_hashes, mix64
from tallystar.llm.batches import (
    BatchColumns,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from tallystar.llm.spans import SPANS_TYPE, Spans
from tallystar.llm.tables import deduplicate_by_id, store
from tallystar.llm.words import WORD_BYTE_MASK, split_words

# The filter has at most 2 ** 22 cells of 64 bits (32 MB). A seed sets four bits of one cell.
_MAX_FILTER_BITS = 22
_BIT_SHIFTS = (0, 6, 12, 18)

_SEEDED_TEXT_SCHEMA = (
    "id long, words array<long>, seed array<long>, position array<int>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for contamination. ASCII case and punctuation are ignored.

    Attributes:
        window: Number of consecutive words of an item that must appear in a document.
        substitutions: Maximum number of substituted words per window.
        min_words: Minimum item length; shorter items are skipped as inconclusive. Any remaining
            item shorter than the window must match exactly and in full.
        masks: Spaced seed masks, validated to detect every qualifying overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 7
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("no mask fits into an item of min_words")


def spaced_seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Return the seed hash at each position where the mask fits."""
    count = max(len(words) - len(mask) + 1, 0)
    selected_words = [
        words[offset : offset + count] for offset, bit in enumerate(mask) if bit == "1"
    ]
    return mix64(reduce(pair_hashes, selected_words) + np.uint64(int(mask, 2)))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    index_bits = min(seeds.count().bit_length() + 2, _MAX_FILTER_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    nonzero_cells = (
        seeds.groupBy(cell).agg(F.bit_or(F.expr(bitmask_sql)).alias("marks")).toArrow()
    )
    cells = np.zeros(1 << index_bits, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["marks"].to_numpy().view(np.uint64)
    )
    return cells


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    bitmasks = cells.take((seeds >> (65 - len(cells).bit_length())).view(np.int64))
    candidates = np.flatnonzero(bitmasks != 0)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            bitmasks[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_text_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapConfig,
    cells: np.ndarray | None = None,
) -> Iterator[BatchColumns]:
    """Yield words and seeds of texts with a seed that passes the optional Bloom filter ``cells``."""
    for batch in slice_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]), WORD_BYTE_MASK).hashes()
        seeds_per_mask = []
        for mask in rule.masks:
            seeds = spaced_seeds(words.values, mask)
            starts = (
                np.arange(len(seeds))
                if cells is None
                else _probe_bloom_filter(seeds, cells)
            )
            starts = starts[
                words.row_of(starts) == words.row_of(starts + len(mask) - 1)
            ]
            seeds_per_mask.append((starts, seeds[starts]))
        starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
        order = np.argsort(starts)
        starts, seeds = starts[order], seeds[order]
        offsets, rows = np.searchsorted(starts, words.offsets), words.row_of(starts)
        list_columns = (
            words,
            RaggedArray(seeds, offsets),
            RaggedArray(starts - words.offsets[rows], offsets),
        )
        columns = [batch["id"], *(values.to_lists() for values in list_columns)]
        yield [values.take(np.unique(rows)) for values in columns]


def _find_matching_spans(
    agreement: pa.Array, widths: pa.Array, rule: OverlapConfig
) -> BatchColumns:
    """Find spans within the substitution limit. ``agreement`` has a "1" for each matching word."""
    match_flags = RaggedArray.from_texts(agreement)
    rows = match_flags.row_numbers()
    starts = np.arange(len(match_flags.values))
    width = widths.to_numpy()[rows]
    in_bounds = starts + width <= match_flags.offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    width = width[in_bounds]
    mismatch_cumsum = np.concatenate([[0], np.cumsum(match_flags.values != ord("1"))])
    is_match = mismatch_cumsum[starts + width] - mismatch_cumsum[
        starts
    ] <= rule.substitutions * (width == rule.window)
    windows = Spans(
        rows[is_match], (starts - match_flags.offsets[rows])[is_match], width[is_match]
    )
    return [windows.merged().to_lists(len(match_flags))]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return verified overlaps as ``doc_id``, ``item_id``, and ``start`` and ``length`` in words.

    ``doc_id`` must be unique. Items with identical text are reported under their smallest
    ``item_id``, which may be null. Null and empty texts never match.
    """
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    texts = store(texts.withColumn("id", F.monotonically_increasing_id()), "benchmark")
    items = store(
        map_batches(
            texts, partial(_extract_text_seeds, rule=rule), _SEEDED_TEXT_SCHEMA
        ),
        "items",
    )

    def explode_seeds(df: DataFrame, *column_names: str) -> DataFrame:
        return df.select("id", F.inline(F.arrays_zip("seed", "position"))).toDF(
            *column_names
        )

    item_seeds = explode_seeds(items, "item", "seed", "item_position")
    extract_candidates = partial(
        _extract_text_seeds, rule=rule, cells=_build_bloom_filter(item_seeds)
    )
    corpus = docs.select(F.col("doc_id").alias("id"), "text")
    candidates = store(
        map_batches(corpus, extract_candidates, _SEEDED_TEXT_SCHEMA), "suspects"
    )
    alignments = (
        explode_seeds(candidates, "doc_id", "seed", "position")
        .join(item_seeds, "seed")
        .select(
            "doc_id",
            "item",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .distinct()
        .join(
            items.select(F.col("id").alias("item"), F.col("words").alias("item_words")),
            "item",
        )
        .join(candidates.select(F.col("id").alias("doc_id"), "words"), "doc_id")
    )

    doc_offset = F.greatest("shift", F.lit(0))
    item_size = F.size("item_words")
    match_flags = F.zip_with(
        F.slice("words", doc_offset + 1, item_size + F.col("shift") - doc_offset),
        F.slice("item_words", doc_offset - F.col("shift") + 1, item_size),
        lambda doc_word, item_word: (doc_word == item_word).cast("int").cast("string"),
    )
    verify_udf = make_text_udf(
        partial(_find_matching_spans, rule=rule), f"spans {SPANS_TYPE}"
    )
    verified = verify_udf(
        F.array_join(match_flags, ""), F.least(item_size, F.lit(rule.window))
    )
    return (
        alignments.where(item_size >= rule.min_words)
        .select(
            "doc_id", "item", doc_offset.alias("origin"), F.inline(verified["spans"])
        )
        .join(texts.select(F.col("id").alias("item"), "item_id"), "item")
        .select(
            "doc_id",
            "item_id",
            (F.col("origin") + F.col("start")).alias("start"),
            "length",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` matched and ``longest_overlap``.

    Ids are deduplicated with :func:`deduplicate_by_id`, and other columns are ignored. Null and
    empty texts are never flagged, and an empty benchmark flags nothing. Texts are not truncated.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("items"),
            F.max("length").alias("longest"),
        )
    )
    return docs.join(overlap_stats, "doc_id", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents not flagged by :func:`flag_contamination`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    return docs.join(store(contaminated_ids, "leaked"), "doc_id", "left_anti")
