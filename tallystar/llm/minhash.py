"""Near-duplicate document detection with b-bit MinHash.

Documents that share an LSH band are candidates. Candidate pairs are prefiltered by the Jaccard
similarity estimated from their packed signatures, then verified on their full shingle sets. The
result is the connected components of all verified pairs, without enumerating any bucket's pairs:

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compare each bucket's members with its smallest id, which resolves groups of close duplicates.
3. In buckets that still span multiple components, prune members with too many unique shingles,
   which resolves buckets caused by a common passage.
4. Compare the remaining documents in tiles, each a pair of bounded-size blocks. A tile compares
   only documents that are not yet connected, and returns a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm import signatures
from tallystar.llm.arrays import RaggedArray, concat_ranges
from tallystar.llm.batches import BatchColumns, map_groups, make_text_udf
from tallystar.llm.tables import deduplicate_by_id, label_connected_components, store
from tallystar.operators.joins import splittable, spread
from tallystar.operators.ordering import apply_distributed_window, running_sum


@dataclass(frozen=True)
class NearCopies:
    """Similarity threshold and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, as a percentage.
        band_rows: MinHash values per band. With 6, the false negative rate at 80% similarity is
            three in a million; use fewer for a lower ``min_percent``.
        block_size: Maximum documents per block. A document over 512 shingles counts as several.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    block_size: int = 2048

    def is_plausible(self, hamming_distance):
        lower_bound = signatures.similarity_lower_bound(self.min_percent / 100)
        return signatures.estimate_jaccard(hamming_distance) >= lower_bound

    def is_link(self, overlap, size, other_size):
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _min_per_key(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the minimum ``value_col`` per ``key``, prepared for a potentially skewed join."""
    return splittable(df.groupBy(key).agg(F.min(value_col).alias(output_col)), key)


def _compute_shingles(texts: pa.Array, rule: NearCopies) -> BatchColumns:
    return [signatures.shingle_sets(texts, rule.shingle_words).to_lists()]


def _shared_buckets(distinct_docs: DataFrame) -> DataFrame:
    """Return (``bucket``, ``doc_id``, the bucket's ``first_id``) for multi-document buckets."""
    entries = distinct_docs.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return entries.join(splittable(shared.drop("members"), "bucket"), "bucket")


def _link_to_bucket_representative(
    members: DataFrame, candidates: DataFrame, rule: NearCopies
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, col_name: str) -> DataFrame:
        values = candidates.select("doc_id", col_name)
        return pairs.join(values, "doc_id").join(
            values.toDF("first_id", "other"), "first_id"
        )

    id_cols = ["doc_id", "first_id"]
    pairs = members.where("doc_id != first_id").select(*id_cols).distinct()
    distance = signatures.hamming_distance_column("signature", "other")
    prefiltered = (
        join_pair_values(pairs, "signature")
        .where(rule.is_plausible(distance))
        .select(*id_cols)
    )
    set_cols = F.array_intersect("shingles", "other"), "shingles", "other"
    is_match = rule.is_link(*(F.size(values).cast("long") for values in set_cols))
    return join_pair_values(prefiltered, "shingles").where(is_match).select(*id_cols)


def _apply_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str
) -> DataFrame:
    """Replace ``node_col`` with its component label, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(node_col, "label"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("label", node_col)).drop("label")


def _find_isolated_members(
    members: DataFrame, candidates: DataFrame, rule: NearCopies
) -> DataFrame:
    """Find members with too many unique shingles to reach the threshold with any other member."""
    shingle_sets = candidates.join(members.select("doc_id").distinct(), "doc_id")
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("count")
    return (
        shingle_sets.select("doc_id", size, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(c).alias(c) for c in ("doc_id", "n_shingles")],
        )
        .where("holders = 1")
        .groupBy("doc_id", size)
        .count()
        .where(~rule.is_link(max_overlap, size, max_overlap))
        .select("doc_id")
    )


def _blocks(members: DataFrame, candidates: DataFrame, rule: NearCopies) -> DataFrame:
    """Assign each document a ``block``, partitioning by ``home`` to co-locate most related ones."""
    doc_keys = _min_per_key(members, "doc_id", "first_id", "home")
    bucket_keys = _min_per_key(
        members.join(doc_keys, "doc_id"), "bucket", "home", "home"
    )
    keyed_docs = (
        members.join(bucket_keys, "bucket")
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"), F.min("component").alias("component"))
        .join(candidates.select("doc_id", "n_shingles"), "doc_id")
    )
    weight = F.ceil(F.col("n_shingles") / 512)
    cumulative = apply_distributed_window(
        keyed_docs, ["home"], ["component", "doc_id"], filled=running_sum(weight)
    )
    block_index = F.floor((F.col("filled") - 1) / rule.block_size)
    return cumulative.select("doc_id", F.xxhash64("home", block_index).alias("block"))


def _tiles(members: DataFrame, candidates: DataFrame, rule: NearCopies) -> DataFrame:
    """Assign documents to the block pairs (``low``, ``high``) in which they must be compared."""
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
        .select("bucket", F.col("largest.component").alias("main"))
    )
    members = store(
        members.join(splittable(unresolved_buckets, "bucket"), "bucket"),
        "split_buckets",
    )
    members = members.join(
        store(_find_isolated_members(members, candidates, rule), "loners"),
        "doc_id",
        "anti",
    )
    members = members.withColumn("is_main", F.col("component") == F.col("main"))
    members = store(
        members.join(_blocks(members, candidates, rule), "doc_id"), "blocks"
    )

    # Members of a bucket's largest component can skip blocks that contain only that component.
    is_main_values = F.when(F.col("only_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    partner_blocks = (
        members.groupBy("bucket", F.col("block").alias("partner"))
        .agg(F.bool_and("is_main").alias("only_main"))
        .select("bucket", "partner", F.explode(is_main_values).alias("is_main"))
    )
    tile = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    joined = members.join(partner_blocks, ["bucket", "is_main"])
    return joined.select(*tile, "block", "doc_id", "component").distinct()


def _connect_tile(tile: pa.RecordBatch, rule: NearCopies) -> BatchColumns:
    """Return spanning forest edges between the components joined by the tile's verified pairs."""
    labels = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    bands, packed = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    sets = RaggedArray.from_lists(tile["shingles"])
    sizes, (vocabulary, shingle_ids) = sets.lengths, np.unique(
        sets.values, return_inverse=True
    )
    sets = RaggedArray(shingle_ids, sets.offsets)
    in_current_doc = np.zeros(len(vocabulary), bool)
    is_pending = blocks == tile["high"][0].as_py()
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[
            rule.is_plausible(
                signatures.hamming_distance(packed[candidates], packed[row])
            )
        ]
        if len(candidates):
            in_current_doc[sets[row]] = True
            hits = in_current_doc[
                shingle_ids[concat_ranges(sets.offsets[candidates], sizes[candidates])]
            ].astype(np.int64)
            in_current_doc[sets[row]] = False
            overlaps = RaggedArray.from_lengths(hits, sizes[candidates]).sums()
            matches = candidates[rule.is_link(overlaps, sizes[row], sizes[candidates])]
            labels[np.isin(labels, labels[matches])] = labels[row]
    return tile["component"], labels


def _compute_component_labels(
    distinct_docs: DataFrame, texts: DataFrame, rule: NearCopies
) -> list[DataFrame]:
    """Return two label mappings that, applied in order, map each distinct set to its component."""
    members = store(_shared_buckets(distinct_docs), "buckets")
    shingles_udf = make_text_udf(
        partial(_compute_shingles, rule=rule), "set array<long>"
    )
    candidates = distinct_docs.join(members.select("doc_id").distinct(), "doc_id").join(
        texts, "doc_id"
    )
    candidates = candidates.withColumn("shingles", shingles_udf("text")["set"]).drop(
        "text"
    )
    candidates = store(candidates, "candidates")
    initial_labels = label_connected_components(
        _link_to_bucket_representative(members, candidates, rule)
    )

    other_members = members.where("doc_id != first_id").withColumn(
        "component", F.col("doc_id")
    )
    other_members = _apply_component_labels(other_members, initial_labels, "component")
    tiles = _tiles(other_members, candidates, rule).join(candidates, "doc_id")
    connect = partial(_connect_tile, rule=rule)
    keys = ["low", "high"]
    component_edges = map_groups(
        spread(tiles, *keys), keys, connect, "one long, other long"
    )
    return [initial_labels, label_connected_components(component_edges)]


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearCopies = NearCopies()
) -> DataFrame:
    """Group near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the group, and ``kept`` marks that document. Null or
    blank texts have no shingles and match nothing. Texts are never truncated. Ids are deduplicated
    by :func:`deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    compute_signatures = partial(
        signatures.sign_texts, width=rule.shingle_words, band_rows=rule.band_rows
    )
    doc_signatures = texts.withColumn(
        "signed", make_text_udf(compute_signatures, signatures.SIGNATURE_SCHEMA)("text")
    )
    doc_signatures = store(doc_signatures.select("doc_id", "signed.*"), "signatures")

    canonical_ids = _min_per_key(
        doc_signatures.where("n_shingles > 0"), "set_digest", "doc_id", "original_id"
    )
    distinct_docs = doc_signatures.join(
        canonical_ids.select(F.col("original_id").alias("doc_id")), "doc_id"
    )
    groups = doc_signatures.join(canonical_ids, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("original_id", "doc_id").alias("component_id"),
    )
    for labels in _compute_component_labels(
        distinct_docs.drop("set_digest"), texts, rule
    ):
        groups = _apply_component_labels(groups, labels, "component_id")
    is_representative = F.col("doc_id") == F.col("component_id")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, rule: NearCopies = NearCopies()) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicate_groups(docs, rule).where("not kept").select("doc_id")
    )
    return docs.join(store(duplicate_ids, "near_copies"), "doc_id", "left_anti")
