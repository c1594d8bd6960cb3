"""Sparse hashed text features for the linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import RaggedArray, concat_ranges, find_run_starts

FEATURES_SCHEMA = "buckets array<int>, amounts array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix storing each text's nonzero hash buckets and their values."""

    buckets: RaggedArray
    amounts: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> SparseRows:
        return cls(
            RaggedArray.from_lists(batch["buckets"]),
            batch["amounts"].flatten().to_numpy(),
        )

    def to_columns(self) -> list[pa.Array]:
        return [
            self.buckets.to_lists(),
            RaggedArray(self.amounts, self.buckets.offsets).to_lists(),
        ]

    def __len__(self) -> int:
        return len(self.buckets)

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.buckets.lengths[rows]
        indices = concat_ranges(self.buckets.offsets[rows], lengths)
        buckets = RaggedArray.from_lengths(self.buckets.values[indices], lengths)
        return SparseRows(buckets, self.amounts[indices])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the per-bucket ``weights``."""
        return RaggedArray(
            weights.take(self.buckets.values) * self.amounts, self.buckets.offsets
        ).sums()

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector of ``width`` buckets."""
        weighted_values = np.repeat(row_weights, self.buckets.lengths) * self.amounts
        return np.bincount(self.buckets.values, weighted_values, width)


def count_hashes(feature_groups: Sequence[RaggedArray], bits: int) -> SparseRows:
    """Count each text's 64-bit feature hashes in ``2 ** bits`` buckets."""
    row_keys = np.arange(len(feature_groups[0]) + 1) << bits
    row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
    keys = np.concatenate(
        [
            np.repeat(row_keys[:-1], hashes.lengths)
            | (hashes.values >> (64 - bits)).astype(row_keys.dtype)
            for hashes in feature_groups
        ]
    )
    keys.sort()
    run_starts = find_run_starts(keys)
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    buckets = (unique_keys & ((1 << bits) - 1)).astype(np.int32)
    offsets = np.searchsorted(unique_keys, row_keys)
    return SparseRows(RaggedArray(buckets, offsets), counts.astype(np.float32))


def hellinger_normalize(counts: SparseRows) -> SparseRows:
    """L1-normalize each row and take the square root, giving rows of unit L2 norm."""
    totals = RaggedArray(counts.amounts, counts.buckets.offsets).sums()
    frequencies = counts.amounts / np.repeat(totals, counts.buckets.lengths)
    return SparseRows(counts.buckets, np.sqrt(frequencies))
