"""Column-wise construction of a multi-string Burrows-Wheeler transform (BWT) and LCP array.

Based on Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Each iteration inserts one suffix per string. Rewriting the
BWT every time would be quadratic in the string length, so iterations are batched into passes. A
pass looks up insertion positions in a rank directory of the previous file, then merges that file
and the new suffixes into a new file as a stream.

A file stores one cell per suffix, in sorted order. The low byte is the symbol preceding the
suffix; the remaining bits are its capped LCP with the previous suffix.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from tallystar.llm.arrays import RaggedArray
from tallystar.llm.files import resolve_uri

CHUNK_CELLS = 1 << 17

# Columns inserted per pass. Must be a multiple of four.
PASS_COLUMNS = 20

# Sort keys pack a cell's symbol into the high bits and its file position into the low bits.
_SYMBOL_KEYS = np.arange(256, dtype=np.int64) << 40

_LEVELS = 4
_BLOCK = 1 << _LEVELS
_LEVEL_OF = np.array([width.bit_length() - 1 for width in range(_BLOCK + 1)])


@dataclass(frozen=True)
class _Insertions:
    """The sorted suffixes inserted by one pass, with their LCPs to the adjacent suffixes."""

    places: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _batch_searchsorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary search for all targets in lockstep to hide memory latency."""
    indices = np.zeros(len(targets), np.int64)
    span = len(keys) + 1
    while span > 1:
        half = span // 2
        indices += (keys[half - 1 :].take(indices) < targets) * half
        span -= half
    return indices


class _RangeMinimumQuery:
    """Range minimum queries using two sparse-table windows and any blocks between them."""

    def __init__(self, values: np.ndarray):
        windows = np.empty((_LEVELS + 1, len(values)), values.dtype)
        windows[0] = values
        for level in range(_LEVELS):
            row, half = windows[level], 1 << level
            np.minimum(row[:-half], row[half:], out=windows[level + 1, :-half])
        self._windows = windows.ravel()
        self._size = len(values)
        self._blocks = (
            _RangeMinimumQuery(windows[-1, ::_BLOCK])
            if len(values) > 2 * _BLOCK
            else None
        )

    def lower(
        self, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Cap each of ``bounds`` at the minimum of its range, in place, skipping empty ranges."""
        nonempty = np.flatnonzero(starts < ends)
        starts, ends = starts[nonempty], ends[nonempty]
        widths = ends - starts
        levels = _LEVEL_OF.take(widths, mode="clip")
        offsets = levels * self._size
        minima = np.minimum(
            self._windows[offsets + starts],
            self._windows[offsets + ends - (1 << levels)],
        )
        if len(long_ranges := np.flatnonzero(widths > 2 * _BLOCK)):
            inner_blocks = (starts[long_ranges] >> _LEVELS) + 1, ends[
                long_ranges
            ] >> _LEVELS
            minima[long_ranges] = self._blocks.lower(minima[long_ranges], *inner_blocks)
        bounds[nonempty] = np.minimum(bounds[nonempty], minima)
        return bounds


class _RankDirectory:
    """Rank index for finding the insertion positions of new suffixes in a partial BWT.

    By LF mapping, the position of suffix ``cX`` is the rank among all symbols of the ``c``
    preceding ``X``. Its neighbours come from the previous and next occurrences of ``c``, and its
    LCP with each is one plus the minimum LCP in between. The symbols preceding each string's
    longest suffix do not start a stored suffix yet, so their keys represent the empty suffixes.
    """

    def __init__(self, cells: np.ndarray, longest_ranks: np.ndarray, max_lcp: int):
        self.cap = max_lcp
        self.shared = (cells >> 8).astype(np.min_scalar_type(max_lcp))
        self.minima = _RangeMinimumQuery(self.shared)
        symbols = cells.astype(np.uint8)
        symbols[longest_ranks] = 0
        keys = np.argsort(symbols, kind="stable")
        ends = symbols.searchsorted(
            np.arange(256, dtype=np.uint8), "right", sorter=keys
        )
        for key, start, end in zip(_SYMBOL_KEYS[1:], ends, ends[1:]):
            keys[start:end] += key
        keys[len(longest_ranks) : ends[0]] = np.setdiff1d(
            keys[: ends[0]], longest_ranks, assume_unique=True
        )
        keys[: len(longest_ranks)] = -1
        self._keys = keys

    def extend(
        self,
        symbols: np.ndarray,
        gaps: np.ndarray,
        prev_lcp: np.ndarray,
        next_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend ``symbols`` to suffixes and return the updated ``(gaps, prev_lcp, next_lcp)``.

        A suffix's gap is the number of stored suffixes that sort before it. ``prev_lcp`` and
        ``next_lcp`` are its LCPs with its stored predecessor and successor.
        """
        base_keys = _SYMBOL_KEYS.take(symbols)
        new_gaps = _batch_searchsorted(self._keys, base_keys + gaps)
        prev_pos = self._keys[new_gaps - 1] - base_keys
        next_pos = self._keys.take(new_gaps, mode="clip") - base_keys
        has_prev = prev_pos >= 0
        has_next = (gaps <= next_pos) & (next_pos < len(self._keys))
        prev_pos = np.where(has_prev, prev_pos, gaps)
        next_pos = np.where(has_next, next_pos, gaps)
        prev_lcp = self.minima.lower(
            np.minimum(prev_lcp, self.cap - 1), prev_pos + 1, gaps
        )
        next_lcp = self.minima.lower(
            np.minimum(next_lcp, self.cap - 1), gaps + 1, next_pos + 1
        )
        return new_gaps, (prev_lcp + 1) * has_prev, (next_lcp + 1) * has_next


def _stable_sort_by_key(indices: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Stably sort ``indices`` by the 32-bit ``sort_keys`` they point to."""
    keys = sort_keys.take(indices).astype(np.uint64) << 32 | np.arange(
        len(indices), dtype=np.uint64
    )
    keys.sort()
    return indices.take(keys.view(np.int64) & 0xFFFFFFFF)


def _insert_columns(
    directory: _RankDirectory,
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    tail_ranks: np.ndarray,
) -> _Insertions:
    """Compute insertions for the suffixes starting in the first ``PASS_COLUMNS`` columns.

    Strings must be ordered longest first. All 2D arrays are indexed by ``[column, string]``.
    ``tail_ranks`` holds the ranks of the suffixes that are ``PASS_COLUMNS`` symbols shorter (or
    empty), and is overwritten with the ranks of the new suffixes.
    """
    count = len(starts)
    columns = np.arange(-1, 2 * PASS_COLUMNS)[:, None]
    symbols = text.take(starts + columns, mode="clip") * (columns < lengths)
    chars, prefix_lengths = symbols[1:], np.clip(
        lengths - columns[1 : PASS_COLUMNS + 1], 0, PASS_COLUMNS
    )
    gaps = np.concatenate([tail_ranks, tail_ranks[:1]])
    prev_lcp, next_lcp = np.full(
        (2, *gaps.shape), directory.cap, directory.shared.dtype
    )
    prev_lcp[:-1], prev_lcp[-1] = 0, directory.shared[tail_ranks[0]]
    active_ids = np.argsort(tail_ranks[0, lengths > PASS_COLUMNS])
    for column in reversed(range(PASS_COLUMNS)):
        new_ids = np.arange(len(active_ids), np.count_nonzero(prefix_lengths[column]))
        active_ids = np.concatenate([new_ids, active_ids])
        active_ids = active_ids.take(
            np.argsort(chars[column].take(active_ids), kind="stable")
        )
        current = [
            array[column + 1].take(active_ids) for array in (gaps, prev_lcp, next_lcp)
        ]
        extended = directory.extend(chars[column].take(active_ids), *current)
        (
            gaps[column][active_ids],
            prev_lcp[column][active_ids],
            next_lcp[column][active_ids],
        ) = extended

    # Within a gap, derive order and LCPs from the new symbols, breaking ties on the stored tails.
    order = _stable_sort_by_key(
        np.flatnonzero(prefix_lengths), prefix_lengths * count + tail_ranks
    )
    radix_keys = sum(chars[i : i - 4].astype(np.uint32) << 24 - 8 * i for i in range(4))
    for column in reversed(range(0, PASS_COLUMNS, 4)):
        order = _stable_sort_by_key(order, radix_keys[column:])
    gaps, prev_lcp, next_lcp, prefix_lengths = (
        array.take(order) for array in (gaps, prev_lcp, next_lcp, prefix_lengths)
    )
    pairs = np.flatnonzero(gaps[1:] == gaps[:-1])
    left = order[pairs]
    right = order[pairs + 1]
    match_lengths = np.zeros(len(pairs), np.uint8)
    for column in range(0, PASS_COLUMNS, 4):
        differences = radix_keys[column:].take(left) ^ radix_keys[column:].take(right)
        leading_matches = sum((differences < 256**i).view(np.uint8) for i in range(4))
        match_lengths += leading_matches * (match_lengths == column)
    lcp = np.minimum(
        match_lengths, np.minimum(prefix_lengths[pairs], prefix_lengths[pairs + 1])
    )
    ties = np.flatnonzero(lcp == PASS_COLUMNS)
    tail_ranges = tail_ranks.take(left[ties]) + 1, tail_ranks.take(right[ties]) + 1
    lcp[ties] += directory.minima.lower(np.full(len(ties), directory.cap), *tail_ranges)
    prev_lcp[pairs + 1] = next_lcp[pairs] = np.minimum(lcp, directory.cap)

    positions = gaps + np.arange(len(order))
    tail_ranks.put(order, positions)
    return _Insertions(positions, symbols.take(order), prev_lcp, next_lcp)


def _merged_chunks(
    old: BinaryIO,
    size: int,
    insertions: _Insertions,
    cell_type: np.dtype,
    chunk_cells: int,
) -> Iterator[np.ndarray]:
    """Merge ``insertions`` with the existing cells and yield the result in chunks."""
    positions = insertions.places
    next_lcp = insertions.below.astype(cell_type) << 8
    new_cells = insertions.above.astype(cell_type) << 8 | insertions.symbols
    for start in range(0, size, chunk_cells):
        end = min(start + chunk_cells, size)
        first_prev, first, last_prev, last = positions.searchsorted(
            [start - 1, start, end - 1, end]
        )
        new_positions = positions[first:last] - start
        chunk = np.empty(end - start, cell_type)
        is_old = np.ones(end - start, bool)
        chunk[new_positions], is_old[new_positions] = new_cells[first:last], False
        old_bytes = old.read((len(chunk) - len(new_positions)) * chunk.itemsize)
        chunk[is_old] = np.frombuffer(old_bytes, chunk.dtype)
        successors = positions[first_prev:last_prev] + 1 - start
        chunk[successors] = chunk[successors] & 0xFF | next_lcp[first_prev:last_prev]
        yield chunk


@dataclass(frozen=True)
class SuffixIndex:
    """Inverse suffix array and LCP array of a string collection. Empty suffixes sort first.

    Attributes:
        ranks: The rank of the suffix starting at each byte of the collection.
        common_prefixes: For each rank, the capped LCP in bytes with the previous suffix.
    """

    ranks: np.ndarray
    common_prefixes: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return the capped length of the longest repeated substring starting at each byte."""
        lcp = np.pad(self.common_prefixes, (0, 1))
        return np.maximum(lcp[:-1], lcp[1:])[self.ranks]


def index_suffixes(
    strings: RaggedArray, max_lcp: int, scratch: str, chunk_cells: int = CHUNK_CELLS
) -> SuffixIndex:
    """Build a suffix index of byte strings, using a temporary directory under ``scratch``.

    Strings are left-aligned, so shorter strings become active in later iterations.
    """
    longest_first = np.argsort(-strings.lengths, kind="stable")
    starts = strings.offsets[longest_first]
    lengths = strings.lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0) + 1), side="right"
    )
    cell_type = np.min_scalar_type(max_lcp << 8 | 0xFF)
    size = len(starts)
    text = np.pad(strings.values, (0, 1))
    tail_ranks = np.tile(np.arange(size), (PASS_COLUMNS, 1))
    passes = range(0, len(active_counts) - 1, PASS_COLUMNS)

    filesystem, temp_dir = resolve_uri(f"{scratch}/{uuid.uuid4().hex}")

    def read_cells(pass_index: int) -> np.ndarray:
        with filesystem.open_input_file(f"{temp_dir}/{pass_index}") as file:
            return np.frombuffer(file.read(), cell_type)

    filesystem.create_dir(temp_dir)
    try:
        with filesystem.open_output_stream(f"{temp_dir}/0") as initial_file:
            initial_file.write(text[starts + lengths - 1].astype(cell_type))
        for pass_index, column in enumerate(reversed(passes)):
            count = active_counts[column + 1]
            pass_args = (
                starts[:count] + column,
                lengths[:count] - column,
                tail_ranks[:, :count],
            )
            insertions = _insert_columns(
                _RankDirectory(read_cells(pass_index), tail_ranks[0], max_lcp),
                text,
                *pass_args,
            )
            size += len(insertions.places)
            with (
                filesystem.open_input_stream(f"{temp_dir}/{pass_index}") as old_file,
                filesystem.open_output_stream(
                    f"{temp_dir}/{pass_index + 1}"
                ) as new_file,
            ):
                for chunk in _merged_chunks(
                    old_file, size, insertions, cell_type, chunk_cells
                ):
                    new_file.write(chunk)
            filesystem.delete_file(f"{temp_dir}/{pass_index}")
        cells = read_cells(len(passes))
    finally:
        filesystem.delete_dir(temp_dir)
    return SuffixIndex(
        _compute_suffix_ranks(cells & 0xFF, tail_ranks[0], starts, active_counts),
        cells >> 8,
    )


def _compute_suffix_ranks(
    bwt: np.ndarray,
    full_string_ranks: np.ndarray,
    starts: np.ndarray,
    active_counts: np.ndarray,
) -> np.ndarray:
    """Compute suffix ranks by LF mapping each string from its empty suffix back to its start."""
    symbols = bwt + 1
    symbols[full_string_ranks] = 0
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )
    ranks = np.empty(len(symbols) - len(starts), np.int32)
    positions = np.arange(len(starts))
    for column in reversed(range(len(active_counts) - 1)):
        count = active_counts[column + 1]
        positions[:count] = lf_mapping[positions[:count]]
        ranks[starts[:count] + column] = positions[:count]
    return ranks
