"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., ICDE 2006).

Each block holds 128 values in three sections, all little-endian:

* a header with the block's minimum, the bit width and the number of exceptions;
* one 16-byte bit plane per bit of width, holding that bit of each residual (value minus minimum);
* the position and remaining high bits of each residual that exceeds the bit width.
"""

from __future__ import annotations

import numpy as np

from tallystar.llm.arrays import RaggedArray

BLOCK_LENGTH = 128

_PLANE_BYTES = BLOCK_LENGTH // 8
_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high_bits", "<u4")])


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the size in bytes of each block's header, bit planes and exception list."""
    counts = np.stack(
        [np.ones(len(headers), int), headers["width"], headers["exceptions"]], axis=1
    )
    return counts * [_HEADER_DTYPE.itemsize, _PLANE_BYTES, _EXCEPTION_DTYPE.itemsize]


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(np.arange(3, dtype=np.uint8), len(sizes)), sizes.ravel())


def pack_blocks(values: np.ndarray, percentile: int = 90) -> RaggedArray:
    """Encode each block at the smallest bit width that fits ``percentile`` percent of its values.

    ``values`` must not be empty. The final block is padded by repeating the last value.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_LENGTH), "edge").reshape(
        -1, BLOCK_LENGTH
    )
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = (blocks - headers["minimum"][:, None]).astype("<u4", copy=False)
    cutoff_rank = max(-(-BLOCK_LENGTH * percentile // 100), 1)
    headers["width"] = np.frexp(np.sort(residuals, axis=1)[:, cutoff_rank - 1])[1]
    widths = headers["width"][:, None]

    high_bits = residuals >> widths.astype(np.uint32)
    outliers = np.flatnonzero(high_bits != 0)
    exceptions = np.empty(len(outliers), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high_bits"] = (
        outliers % BLOCK_LENGTH,
        high_bits.take(outliers),
    )
    headers["exceptions"] = np.bincount(outliers // BLOCK_LENGTH, minlength=len(blocks))

    planes = np.empty((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte_values = (residuals >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte_values & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )

    sizes = _section_sizes(headers)
    section_ids = _byte_section_ids(sizes)
    packed = np.empty(len(section_ids), np.uint8)
    for section_id, section in enumerate(
        [headers, planes[np.arange(widths.max()) < widths], exceptions]
    ):
        packed[section_ids == section_id] = section.ravel().view(np.uint8)
    return RaggedArray.from_lengths(packed, sizes.sum(axis=1))


def unpack_blocks(blocks: RaggedArray) -> np.ndarray:
    """Decode one or more blocks into a flat array of values."""
    header_bytes = blocks.values[
        blocks.offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)
    ]
    headers = header_bytes.view(_HEADER_DTYPE).ravel()
    sizes = _section_sizes(headers)
    widths = headers["width"]
    if not np.array_equal(sizes.sum(axis=1), blocks.lengths):
        raise ValueError("a block's header disagrees with the index of block starts")
    section_ids = _byte_section_ids(sizes)

    planes = np.zeros((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    stored_planes = blocks.values[section_ids == 1].reshape(-1, _PLANE_BYTES)
    planes[np.arange(widths.max()) < widths[:, None]] = stored_planes
    values = np.repeat(headers["minimum"], BLOCK_LENGTH)
    for bit_offset in range(0, planes.shape[1], 8):
        byte_values = np.zeros(len(values), np.uint8)
        for bit in range(bit_offset, min(bit_offset + 8, planes.shape[1])):
            byte_values |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        values += byte_values.astype(np.uint32) << bit_offset

    exceptions = blocks.values[section_ids == 2].view(_EXCEPTION_DTYPE)
    block_ids = np.repeat(np.arange(len(blocks)), headers["exceptions"])
    values[block_ids * BLOCK_LENGTH + exceptions["place"]] += (
        exceptions["high_bits"] << widths[block_ids]
    )
    return values
