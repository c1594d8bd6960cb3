"""Shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010).

Only the lowest two bits of each MinHash value are stored, so 256 values take 64 bytes. Two such
values collide by chance with probability 1/4, which the similarity estimate corrects for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallystar.llm.arrays import (
    RaggedArray,
    pair_hashes,
    find_run_starts,
    mix64,
    window_hashes,
)
from tallystar.llm.batches import BatchColumns
from tallystar.llm.words import word_hashes

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2

SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, signature array<long>, bands array<long>"
)

_COLLISION_PROBABILITY = 0.5**BITS_PER_HASH
_LOW_BITS_MASK = 0x5555555555555555
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    shingles = window_hashes(words.values, width)
    sets = []
    for row, (start, n_words) in enumerate(
        zip(words.offsets.tolist(), words.lengths.tolist())
    ):
        if n_words < width:
            sets.append(window_hashes(words[row], n_words) + np.uint64(n_words))
        else:
            sorted_shingles = np.sort(shingles[start : start + n_words - width + 1])
            sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
    return RaggedArray.from_lengths(np.concatenate(sets), list(map(len, sets)))


def sign_texts(texts: pa.Array, width: int, band_rows: int) -> BatchColumns:
    """Compute the :data:`SIGNATURE_SCHEMA` columns. LSH band keys use the full MinHash values."""
    sets = shingle_sets(texts, width)
    non_empty = sets.lengths > 0
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    minhashes = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint64)
    minhashes[non_empty] = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        1,
    )
    # Rehash each minimum, because multiplication leaves its low bits correlated with the shingle.
    minhashes = mix64(minhashes << 32 | _MULTIPLIERS)

    shifts = np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)
    low_bits = (minhashes & (1 << BITS_PER_HASH) - 1).reshape(
        len(sets), -1, len(shifts)
    )
    signatures = np.bitwise_or.reduce(low_bits << shifts, axis=2)
    n_bands = NUM_PERMUTATIONS // band_rows
    bands = minhashes[:, :n_bands]
    for row in range(1, band_rows):
        bands = pair_hashes(bands, minhashes[:, row * n_bands : (row + 1) * n_bands])
    digests = [xxh3_128_digest(sets[row]) for row in range(len(sets))]
    list_columns = [
        RaggedArray.from_rows(matrix).to_lists() for matrix in (signatures, bands)
    ]
    return sets.lengths, digests, *list_columns


def estimate_jaccard(distance):
    """Estimate Jaccard similarity from a Hamming distance given as a scalar, array or Column."""
    return (1 - distance / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the two-bit values that differ between packed signatures."""
    diff_bits = (left ^ right).view(np.uint64)
    return np.bitwise_count((diff_bits | diff_bits >> 1) & _LOW_BITS_MASK).sum(axis=-1)


def hamming_distance_column(left_col: str, right_col: str) -> Column:
    """Compute :func:`hamming_distance` between two signature columns."""

    def add_mismatches(acc: Column, diff_bits: Column) -> Column:
        mismatches = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, 1))
        return acc + F.bit_count(mismatches.bitwiseAND(_LOW_BITS_MASK))

    return F.aggregate(
        F.zip_with(left_col, right_col, lambda a, b: a.bitwiseXOR(b)),
        F.lit(0),
        add_mismatches,
    )


def similarity_lower_bound(similarity: float) -> float:
    """Return ``similarity`` minus five standard errors, for a false negative rate of about 1e-6."""
    match_prob = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * similarity
    return similarity - 5 * math.sqrt(
        match_prob * (1 - match_prob) / NUM_PERMUTATIONS
    ) / (1 - _COLLISION_PROBABILITY)
