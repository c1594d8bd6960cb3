"""Merge and remove spans within a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import RaggedArray, merge_ranges

SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class Spans:
    """Text spans as parallel arrays of row index, start offset within the text, and length."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.ListArray) -> Spans:
        """Build spans from lists of (``start``, ``length``) structs, treating null as empty."""
        spans = span_lists.flatten()
        counts = span_lists.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(span_lists)), counts)
        return cls(
            rows, spans.field("start").to_numpy(), spans.field("length").to_numpy()
        )

    def to_lists(self, n_texts: int) -> pa.ListArray:
        """Convert to a column of type :data:`SPANS_TYPE`. The spans must be sorted by row."""
        spans = pa.StructArray.from_arrays(
            [self.starts, self.lengths], ["start", "length"]
        )
        offsets = np.searchsorted(self.rows, np.arange(n_texts + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)

    def where(self, mask: Sequence[bool]) -> Spans:
        return Spans(self.rows[mask], self.starts[mask], self.lengths[mask])

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans within each text and return them sorted."""
        keys = (self.rows.astype(np.int64) << 32) + self.starts
        starts, ends = merge_ranges(keys, keys + self.lengths)
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends - starts)

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.rows, self.lengths, n_texts).astype(np.int64)

    def cut_from(self, content: RaggedArray) -> RaggedArray:
        """Return the texts with these spans removed. The spans must already be merged."""
        starts = content.offsets[self.rows] + self.starts
        bounds = np.stack([starts, starts + self.lengths], axis=1).ravel()
        segment_lengths = np.diff(bounds, prepend=0, append=len(content.values))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        lengths = content.lengths - self.covered(len(content))
        return RaggedArray.from_lengths(content.values[keep_mask], lengths)
