"""Near-duplicate embedding detection using a :mod:`multi-index <tallystar.llm.multi_index>`.

Each distinct vector is assigned to its nearest cell (the ``resident`` role) and probes enough
cells to reach the target recall (the ``visitor`` role). Cosine similarity with the candidates in
those cells is verified in double precision. Large cells are partitioned into tiles of bounded
size, and each tile returns link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray
from tallystar.llm.batches import BatchColumns, map_batches, map_groups
from tallystar.llm.multi_index import MultiIndex
from tallystar.llm.tables import deduplicate_by_id, label_connected_components, store
from tallystar.operators.joins import broadcast_if_small, spread

log = logging.getLogger(__name__)

_TILE_KEY = ["cell", "resident_part", "visitor_part"]
_SAMPLES_PER_CENTROID = 16


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and index settings for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        target_recall: Required recall of a one-way search for pairs at the threshold. Overall
            recall is higher, since pairs are searched both ways and closer ones are easier to find.
        sample_size: Maximum number of vectors used to fit and calibrate the codebooks. Each has
            at most ``sample_size / 16`` centroids, so increase this for over 100 million vectors.
        cell_size: Target mean number of vectors per cell.
        tile_size: Maximum mean number of candidates, and of queries, per tile.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.97
    sample_size: int = 20_000
    cell_size: int = 128
    tile_size: int = 1024
    seed: int = 0


def _is_usable(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _normalize_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    raw_vectors = RaggedArray.from_lists(embeddings)
    vectors = np.zeros((len(raw_vectors), dimensions))
    vectors[np.arange(dimensions) < raw_vectors.lengths[:, None]] = raw_vectors.values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cells"].flatten().to_numpy().reshape(len(batch), -1)


def _cell_probe_mask(cells: np.ndarray, assigned_cells: np.ndarray) -> np.ndarray:
    """Return a mask whose entry ``[i, j]`` is true if ``cells[i]`` contains ``assigned_cells[j]``."""
    unique_cells, inverse = np.unique(assigned_cells, return_inverse=True)
    positions = np.minimum(np.searchsorted(unique_cells, cells), len(unique_cells) - 1)
    rows, probes = np.nonzero(unique_cells[positions] == cells)
    is_probed = np.zeros((len(cells), len(unique_cells)), bool)
    is_probed[rows, positions[rows, probes]] = True
    return is_probed[:, inverse]


def _label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with its component's smallest row index, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _link_tile(
    tile: pa.RecordBatch, dimensions: int, min_cosine: float
) -> BatchColumns:
    """Return the id, link count and component root of each linked vector within a tile."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells = _cells_to_numpy(tile)
    vectors = _normalize_vectors(tile["embedding"], dimensions)
    is_candidate = tile["is_resident"].to_numpy(zero_copy_only=False)
    queries = np.flatnonzero(~is_candidate)
    candidates = np.flatnonzero(is_candidate)
    adjacency = vectors[queries] @ vectors[candidates].T >= min_cosine
    if not adjacency.any():
        return [], [], []
    # If two vectors probe each other's cells, count the pair only when the query id is smaller.
    is_mutual = _cell_probe_mask(cells[candidates], cells[queries, 0]).T
    adjacency &= ~is_mutual | (ids[queries, None] < ids[candidates])
    rows = np.concatenate([queries, candidates])
    roots = np.concatenate(_label_bipartite_components(adjacency))
    degrees = np.concatenate(
        [adjacency @ copies[candidates], copies[queries] @ adjacency]
    )
    return (
        ids[rows[degrees > 0]],
        degrees[degrees > 0],
        ids[queries[roots[degrees > 0]]],
    )


@dataclass(frozen=True)
class IndexedVectors:
    """Distinct valid vectors, with ``vec_id``, ``embedding``, ``copies`` and probed ``cells``."""

    rows: DataFrame
    dimensions: int
    search: VectorSearchConfig

    def links(self) -> DataFrame:
        """Return per-tile ``vec_id``, ``links`` and ``root``. Sum ``links`` by vector for totals."""
        probes = self.rows.select("*", F.posexplode("cells").alias("step", "cell"))
        role_counts = {
            "resident": F.count_if(F.col("step") == 0),
            "visitor": F.count("*"),
        }
        agg_exprs = [
            F.ceil(n / self.search.tile_size).alias(f"{role}_parts")
            for role, n in role_counts.items()
        ]
        partition_counts = store(
            probes.groupBy("cell").agg(*agg_exprs).where("resident_parts > 0"), "cells"
        )
        probes = probes.join(
            broadcast_if_small(partition_counts, partition_counts.count()), "cell"
        )

        def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
            return df.select(
                *self.rows.columns,
                "cell",
                F.lit(role == "resident").alias("is_resident"),
                F.pmod(F.xxhash64("vec_id"), f"{role}_parts").alias(f"{role}_part"),
                F.explode(F.sequence(F.lit(0), F.col(f"{other_role}_parts") - 1)).alias(
                    f"{other_role}_part"
                ),
            )

        candidates = assign_tiles(probes.where("step = 0"), "resident", "visitor")
        tiles = spread(
            candidates.unionByName(assign_tiles(probes, "visitor", "resident")),
            *_TILE_KEY,
        )
        link_tile = partial(
            _link_tile, dimensions=self.dimensions, min_cosine=self.search.min_cosine
        )
        return map_groups(
            tiles, _TILE_KEY, link_tile, "vec_id long, links long, root long"
        )

    def measure_recall(self, queries: Column) -> tuple[int, int]:
        """Return the retrieved and total counts of true links for vectors matching ``queries``.

        Uses brute force, comparing one block of queries at a time against every vector.
        """
        query_vectors = self.rows.where(queries)
        retrieved = 0
        total = 0
        n_blocks = math.ceil(query_vectors.count() / self.search.tile_size)
        for block_id in range(n_blocks):
            block = query_vectors.where(
                F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
            ).toArrow()
            for batch in block.combine_chunks().to_batches():
                count_links = partial(_count_links, batch, self.dimensions, self.search)
                counts = (
                    map_batches(self.rows, count_links, "found long, total long")
                    .groupBy()
                    .sum()
                )
                batch_retrieved, batch_total = counts.first()
                retrieved = retrieved + batch_retrieved
                total = total + batch_total
        return retrieved, total


def _count_links(
    queries: pa.RecordBatch,
    dimensions: int,
    search: VectorSearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    vectors = _normalize_vectors(queries["embedding"], dimensions)
    cells = _cells_to_numpy(queries)
    for batch in batches:
        for rows in pa.table(batch).to_batches(search.tile_size):
            is_match = (
                vectors @ _normalize_vectors(rows["embedding"], dimensions).T
                >= search.min_cosine
            )
            is_match &= (
                queries["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()
            )
            is_probed = (
                _cell_probe_mask(cells, _cells_to_numpy(rows)[:, 0])
                | _cell_probe_mask(_cells_to_numpy(rows), cells[:, 0]).T
            )
            yield [(is_match & is_probed).sum()], [is_match.sum()]


def index_vectors(
    vectors: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> IndexedVectors:
    """Index each distinct valid ``embedding`` under its smallest ``vec_id``. Ids must be unique."""
    distinct_vectors = (
        vectors.where(_is_usable(F.col("embedding")))
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("copies"))
    )
    distinct_vectors = store(distinct_vectors, "distinct_vectors")
    count, dimensions = distinct_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not count:
        return IndexedVectors(
            distinct_vectors.withColumn("cells", F.lit([0])), 1, search
        )

    sample_hash = F.xxhash64(F.lit(search.seed), "vec_id")
    smallest_hashes = (
        distinct_vectors.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(search.sample_size)
    )
    sampled_rows = distinct_vectors.where(
        sample_hash <= smallest_hashes.agg(F.max("draw")).first()[0]
    ).toArrow()
    sample = _normalize_vectors(
        sampled_rows.sort_by("vec_id")["embedding"].combine_chunks(), dimensions
    )
    n_centroids = min(
        math.sqrt(count / search.cell_size), len(sample) / _SAMPLES_PER_CENTROID
    )
    rng = np.random.default_rng(search.seed)
    index = MultiIndex.fit(sample, math.ceil(n_centroids), rng)
    n_probes = index.calibrate(sample, search.min_cosine, search.target_recall, rng)
    log.info(
        "%d vectors each visit %d of %d cells",
        count,
        n_probes,
        math.ceil(n_centroids) ** 2,
    )

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            cells = index.nearest_cells(
                _normalize_vectors(batch["embedding"], dimensions), n_probes
            )
            yield *batch.columns, RaggedArray.from_rows(cells).to_lists()

    indexed = map_batches(
        distinct_vectors,
        add_cells,
        f"{distinct_vectors.schema.toDDL()}, cells array<int>",
    )
    return IndexedVectors(store(indexed, "indexed_vectors"), dimensions, search)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return each vector's ``n_links``, ``component_id`` and ``kept`` flag.

    The smallest id in each connected component identifies it and is marked as kept. Vectors that
    are null, empty or zero, or contain a null or non-finite value, have no links. Identical
    vectors are linked, and shorter ones are zero-padded. Ids are deduplicated with
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    vectors = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    indexed = index_vectors(vectors, search)
    links = store(indexed.links(), "links")
    components = label_connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    degrees = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    embedding_stats = (
        indexed.rows.join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(embedding_stats, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
