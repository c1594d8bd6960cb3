"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import GOLDEN_RATIO_64, RaggedArray, concat_ranges, mix64

# Word regex for Spark's built-in functions, and the equivalent byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])

# For matching that ignores punctuation: ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTE_MASK = np.array(
    [bytes([byte]).isalnum() or byte > 127 for byte in range(256)]
)

_UINT64_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_UINT64_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``; ``offsets`` indexes the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word, with one row per text."""
        padded = np.concatenate([self.data, np.zeros(_UINT64_BYTES, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = (
                chunks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, _UINT64_BYTES)]
            )
            return mix64(mix64(content) + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > _UINT64_BYTES)
        tail_counts = (self.sizes[long_words] - 1) // _UINT64_BYTES
        word_idx = np.repeat(long_words, tail_counts)
        offset = _UINT64_BYTES * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offset, self.sizes[word_idx] - offset
        )
        hashes[long_words] += RaggedArray.from_lengths(tail_hashes, tail_counts).sums()
        return RaggedArray(hashes, self.offsets)


def split_words(
    texts: pa.Array, byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> WordSpans:
    """Split texts into maximal runs of bytes allowed by ``byte_mask``. Null texts have no words."""
    content = RaggedArray.from_texts(texts)
    in_word = np.concatenate([[False], byte_mask.take(content.values), [False]])
    boundary = in_word[1:] != in_word[:-1]
    boundary[content.offsets] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])
    return WordSpans(
        content.values, starts, ends - starts, np.searchsorted(starts, content.offsets)
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of whitespace-delimited words, with one row per text."""
    return split_words(texts).hashes()
