"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order into a circular sequence (a ring), which
is split into blocks. The mix's blocks are apportioned to sources as seats, by highest quotient.
Shards are filled in that order, so each has integer quotas close to the weights. A source fills
its quotas with consecutive blocks from a seeded start offset. No word is repeated until all words
of its source have been sampled once, and at most two documents per source are truncated.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import deduplicate_by_id, store
from tallystar.llm.words import WORD_PATTERN
from tallystar.operators.joins import left_join
from tallystar.operators.ordering import apply_distributed_window, running_sum

# Quotas are computed on the driver and broadcast: one value per source and shard, 32 MB at most.
MAX_QUOTAS = 4_000_000

Source = str | None

# A weight per source (0 if missing), or a function that returns weights for the sorted sources.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mix.

    Attributes:
        volume: Word count of the mix, as a multiple of the corpus word count.
        max_repeats: Maximum number of times a word can be sampled.
        shards: Number of output shards, each with approximately the same source proportions.
        block_words: Block size in words. It is halved until ``min_blocks`` blocks fit into the
            target of every source below its cap, which bounds the rounding error.
    """

    volume: float = 1.0
    max_repeats: int = 1
    shards: int = 16
    block_words: int = 1024
    min_blocks: int = 256
    seed: int = 0


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, limits: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index, and allocations are capped at ``limits``. Guaranteed seats are
    allocated in bulk with a single division, leaving only about one seat per party for the loop.
    """
    seats_per_vote = max(seats - len(votes), 0) / (votes.sum() or 1)
    allocated = np.minimum(
        np.floor(votes * seats_per_vote + 0.5).astype(np.int64), limits
    )

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = sorted(
        map(make_heap_entry, np.flatnonzero((votes > 0) & (allocated < limits)))
    )
    for _ in range(seats - allocated.sum()):
        if not heap:
            break
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: the documents, their offsets in their source's ring, and the quotas."""

    docs: DataFrame
    placed: DataFrame
    sources: DataFrame
    block_words: int
    max_repeats: int

    def _stretches(self) -> Column:
        """Return a document's sampled span per pass over its source, relative to the first block."""

        def get_span(epoch: Column) -> Column:
            origin = (
                epoch * F.col("source_size") + F.col("ring_start") - F.col("first_word")
            )
            end = F.least(origin + F.col("size"), "quota_words")
            start = F.greatest(origin, F.lit(0))
            return F.struct(
                origin.alias("origin"), start.alias("start"), end.alias("end")
            )

        spans = F.transform(F.sequence(F.lit(0), F.lit(self.max_repeats)), get_span)
        return F.filter(spans, lambda span: span["start"] < span["end"])

    def amounts(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``."""
        lengths = F.transform(
            self._stretches(), lambda span: span["end"] - span["start"]
        )
        sampled_words = F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        return self.placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``source`` and ``shard``."""
        return self.sources.select(
            "source", F.posexplode("quotas").alias("shard", "blocks")
        )

    def blocks(self) -> DataFrame:
        """Return the document spans per shard and block, as ``n_words`` from word offset ``start``."""
        spans = self.placed.select(
            "doc_id", "source", "shard_ends", F.inline(self._stretches())
        )
        block_words = self.block_words
        block_ids = F.sequence(
            F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}")
        )
        block = F.col("block")
        start = F.greatest("start", block * block_words)
        end = F.least("end", (block + 1) * block_words)
        return spans.withColumn("block", F.explode(block_ids)).select(
            F.size(F.filter("shard_ends", lambda shard_end: shard_end <= block)).alias(
                "shard"
            ),
            "source",
            "block",
            "doc_id",
            (start - F.col("origin")).alias("start"),
            (end - start).alias("n_words"),
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole input rows, each repeated ``round(taken / size)`` times."""
        copies = F.round(F.try_divide("taken", "size")).cast("int")
        sampled_ids = self.amounts().select(
            F.explode(F.array_repeat("doc_id", copies)).alias("doc_id")
        )
        return self.docs.join(sampled_ids, "doc_id")


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan which words to sample from ``docs`` (``doc_id``, ``text``, ``source``).

    Sources are sorted by code point; null is a valid source and sorts last. Null or blank texts
    have size 0 and are never sampled, and long texts span multiple blocks. Ids are deduplicated by
    :func:`deduplicate_by_id`, other columns are ignored, and empty input gives an empty mix. The
    plan is deterministic for a given seed, regardless of partitioning.
    """
    docs = deduplicate_by_id(docs)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = store(docs.select("doc_id", "source", word_count.alias("size")), "sizes")

    max_sources = MAX_QUOTAS // settings.shards
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = (
        totals.orderBy(F.col("source").asc_nulls_last())
        .limit(max_sources + 1)
        .toArrow()
    )
    if len(totals) > max_sources:
        raise ValueError(f"over {max_sources} sources; group them, or use fewer shards")
    allocations, block_words = _apportion(totals, weights, settings)
    sources = docs.sparkSession.createDataFrame(allocations)

    order_by = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"]
    offsets = apply_distributed_window(
        sizes, ["source"], order_by, ring_end=running_sum(F.col("size"))
    )
    offsets = offsets.withColumn("ring_start", F.col("ring_end") - F.col("size"))
    offsets_with_quotas = left_join(
        offsets, F.broadcast(sources), ["source"], match_null_keys=True
    )
    return MixPlan(
        docs, offsets_with_quotas, sources, block_words, settings.max_repeats
    )


def _apportion(
    totals: pa.Table, weights: Weights, settings: MixSettings
) -> tuple[pa.Table, int]:
    """Return the sorted sources with their targets, quotas and start offsets, and the block size."""
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = settings.max_repeats * sizes
    targets = allocate_capped_targets(
        np.array(source_weights, float), caps, settings.volume * sizes.sum()
    )

    block_words = settings.block_words
    min_target = targets[(targets > 0) & (targets < caps)].min(initial=np.inf)
    while block_words > 1 and block_words * settings.min_blocks > min_target:
        block_words //= 2
    # Round up so that a source sampled to its cap includes its final partial block.
    limits = -(-caps // block_words)
    target_blocks = np.where(targets < caps, targets / block_words, limits)
    shard_bounds = (
        np.arange(settings.shards + 1) * round(target_blocks.sum()) // settings.shards
    )
    cumulative_blocks = np.stack(
        [allocate_sainte_lague(target_blocks, bound, limits) for bound in shard_bounds],
        axis=1,
    )

    first_blocks = np.random.default_rng(settings.seed).integers(
        np.maximum(sizes // block_words, 1)
    )
    columns = {
        "target": targets,
        "first_word": first_blocks * block_words,
        "quota_words": np.minimum(cumulative_blocks[:, -1] * block_words, caps),
        "quotas": pa.array(list(np.diff(cumulative_blocks)), pa.list_(pa.int64())),
        "shard_ends": pa.array(list(cumulative_blocks[:, 1:]), pa.list_(pa.int64())),
    }
    return (
        pa.table({"source": totals["source"], "source_size": sizes, **columns}),
        block_words,
    )
