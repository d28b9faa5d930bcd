"""Array helpers for the work that tasks do on Arrow batches of text."""

import ctypes
import platform
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def release_memory() -> None:
    """Give the room of freed arrays back to the system. Arrow and glibc would keep it for as long as Python runs."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``. A heavier element is a slice by itself."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and for every key which of the distinct ones it is."""
    encoded = pa.array(keys).dictionary_encode()
    which = encoded.indices.to_numpy()
    places = np.empty(len(encoded.dictionary), np.int64)
    places[which] = np.arange(len(keys))
    return places, which


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, without a copy, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def cut(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of ``values`` between each two neighbouring bounds, without a copy."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """One list for each of ``count`` rows, from values that are sorted by the row that owns them."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=count)), values
    )


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``count`` rows, the least row that it reaches by the links from ``left`` to ``right``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((further := roots[roots]) != roots).any():
            roots = further
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of an array, taken eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    hashes = (
        mix(eight_bytes_at[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        counts = (lengths[longer] - 1) // 8
        spans = np.repeat(longer, counts)
        skipped = 8 * concat_ranges(np.ones_like(counts), counts)
        chunks = (
            eight_bytes_at[starts[spans] + skipped]
            & _BYTE_MASKS[np.minimum(lengths[spans] - skipped, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix(chunks + skipped.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(counts)[:-1],
        )
    return hashes
