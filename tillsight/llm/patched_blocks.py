"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are stored in independently decodable blocks of 128:

    minimum      uint32
    width        uint8     bit width of each value after the minimum is subtracted
    exceptions   uint8     number of values that need more bits
    high_bytes   uint8     bytes used for the high bits of each exception
    16 * width bytes       the packed low bits of all 128 values, least significant bit first
    per exception          its position (uint8), then its high bits

All numbers are little-endian. A partial final block is padded with its last value.
"""

from __future__ import annotations

import math

import numpy as np

from tillsight.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128
BIT_WIDTH_PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = BIT_WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and block offsets.

    Each block's bit width is chosen to fit at least ``percentile`` percent of its values.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    percentile_value = sorted_blocks[
        :, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    ]
    width = _bit_length(percentile_value - minimum)
    deltas = blocks - minimum[:, None]
    high_bits = deltas >> width[:, None]
    block_idx, position = np.nonzero(high_bits)

    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"], header["width"] = minimum, width
    header["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    header["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8
    exception_bytes = header["exceptions"] * (1 + header["high_bytes"].astype(np.int64))
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _packed_bytes(width) + exception_bytes
    )

    data = np.zeros(offsets[-1], np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets[:-1]] = header[:, None].view(
        np.uint8
    )
    for bits in np.unique(width[width > 0]).tolist():
        same_width_idx = np.flatnonzero(width == bits)
        packed = _pack(deltas[same_width_idx] & np.uint32(2**bits - 1), bits)
        _sliding_windows(data, packed.shape[1])[
            offsets[same_width_idx] + _HEADER_DTYPE.itemsize
        ] = packed
    _, exception_offsets = _locate_exceptions(header, offsets[:-1])
    data[exception_offsets] = position
    exception_bits = high_bits[block_idx, position]
    for byte in range(4):
        has_byte = header["high_bytes"][block_idx] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            exception_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, offsets


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks starting at ``offsets``, including any padding in a final block."""
    header = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width = header["width"]
    blocks = np.zeros((len(offsets), BLOCK_SIZE), "<u4")
    for bits in np.unique(width[width > 0]).tolist():
        same_width_idx = np.flatnonzero(width == bits)
        packed = _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            offsets[same_width_idx] + _HEADER_DTYPE.itemsize
        ]
        blocks[same_width_idx] = _unpack(packed, bits)
    block_idx, exception_offsets = _locate_exceptions(header, offsets)
    exception_bits = np.zeros(len(block_idx), np.uint32)
    for byte in range(4):
        has_byte = header["high_bytes"][block_idx] > byte
        exception_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, data[exception_offsets]] |= exception_bits << width[block_idx]
    blocks += header["minimum"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _packed_bytes(width: np.ndarray) -> np.ndarray:
    return BLOCK_SIZE // 8 * width.astype(np.int64)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i:i + size]``."""
    return np.lib.stride_tricks.as_strided(
        data, (max(len(data) - size + 1, 0), size), (1, 1)
    )


def _locate_exceptions(
    header: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    block_idx = np.repeat(np.arange(len(header)), header["exceptions"])
    entry_idx = (
        np.arange(len(block_idx)) - lengths_to_offsets(header["exceptions"])[block_idx]
    )
    base_offsets = offsets + _HEADER_DTYPE.itemsize + _packed_bytes(header["width"])
    return block_idx, base_offsets[block_idx] + entry_idx * (
        1 + header["high_bytes"][block_idx]
    )


def _pack(blocks: np.ndarray, bits: int) -> np.ndarray:
    words = np.zeros((BLOCK_SIZE * bits // 32 + 1, len(blocks)), "<u4")
    for position, column in enumerate(np.ascontiguousarray(blocks.T)):
        word, shift = divmod(position * bits, 32)
        words[word] |= column << shift
        if shift + bits > 32:
            words[word + 1] |= column >> (32 - shift)
    return np.ascontiguousarray(words[:-1].T).view(np.uint8)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").T)
    columns = np.empty((BLOCK_SIZE, len(packed)), np.uint32)
    for position in range(BLOCK_SIZE):
        word, shift = divmod(position * bits, 32)
        columns[position] = words[word] >> shift
        if shift + bits > 32:
            columns[position] |= words[word + 1] << (32 - shift)
    return (columns & np.uint32(2**bits - 1)).T
