"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as offsets from their minimum, at a bit width that fits most of them. Values
that need more bits store their high bits in an exception list. All numbers are little-endian:

    minimum u32 | width u8 | exceptions u8 | bytes per exception u8
    ``width`` bit planes of 16 bytes: plane k holds bit k of every value
    the position of each exception, u8
    the high bits of each exception
"""

import math

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _rows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view of ``data`` whose row ``i`` is the ``size`` bytes starting at offset ``i``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _unpack_header_sizes(headers: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(
        headers[name].astype(np.int64)
        for name in ("width", "exceptions", "exception_bytes")
    )


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of exception positions and high bits, and a mask of each exception's stored bytes."""
    widths, exception_counts, exception_sizes = _unpack_header_sizes(headers)
    list_starts = starts + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * widths
    byte_mask = np.arange(4) < np.repeat(exception_sizes, exception_counts)[:, None]
    return (
        concat_ranges(list_starts, exception_counts),
        concat_ranges(
            list_starts + exception_counts, exception_counts * exception_sizes
        ),
        byte_mask,
    )


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as one or more blocks, returning the bytes and the block offsets.

    Each block's bit width is chosen to fit ``percentile`` per cent of its values.
    """
    blocks = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    widths, exception_counts, exception_sizes = _unpack_header_sizes(headers)
    block_offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * widths
        + exception_counts * (1 + exception_sizes)
    )
    data = np.empty(block_offsets[-1], np.uint8)
    starts = block_offsets[:-1]
    _rows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(np.uint8).reshape(
        len(blocks), -1
    )
    for bit in range(widths.max()):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, _BIT_PLANE_BYTES
        )
        _rows(data, _BIT_PLANE_BYTES)[
            starts[widths > bit] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
        ] = planes[widths > bit]
    position_offsets, high_byte_offsets, byte_mask = _exception_layout(headers, starts)
    data[position_offsets] = positions
    data[high_byte_offsets] = (
        high_bits[block_indices, positions]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[byte_mask]
    )
    return data, block_offsets


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the one or more blocks at the byte offsets ``starts``. The result includes padding values."""
    headers = _rows(data, _HEADER_DTYPE.itemsize)[starts].view(_HEADER_DTYPE)[:, 0]
    widths, exception_counts, _ = _unpack_header_sizes(headers)
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for low_bit in range(0, widths.max(), 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, widths.max())):
            planes = np.zeros((len(starts), _BIT_PLANE_BYTES), np.uint8)
            planes[widths > bit] = _rows(data, _BIT_PLANE_BYTES)[
                starts[widths > bit] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
            ]
            byte |= np.unpackbits(planes, bitorder="little") << bit - low_bit
        blocks |= byte.reshape(blocks.shape).astype(np.uint32) << low_bit
    position_offsets, high_byte_offsets, byte_mask = _exception_layout(headers, starts)
    high_bytes = np.zeros(byte_mask.shape, np.uint8)
    high_bytes[byte_mask] = data[high_byte_offsets]
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    blocks[block_indices, data[position_offsets]] |= (
        high_bytes.view("<u4")[:, 0] << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).reshape(-1)
