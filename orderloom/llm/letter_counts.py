"""Task-level search for word pairs at edit distance 1: Gram matrix filtering followed by exact verification.

Each word is represented as a vector of letter counts. A substitution moves that vector by a squared distance
of 2, and an insertion by 1. One matrix product computes these distances for an entire block of words, and
only the few candidate pairs within 2 are compared letter by letter.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import chunk_by_weight

# Small blocks share one matrix product of about this many words. Larger arrays are processed in chunks of these sizes.
_WORDS_PER_CHUNK = 256
_DISTANCES_PER_CHUNK = 1 << 20
_LETTERS_PER_CHUNK = 1 << 22


def rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``shorter`` and ``block`` so each batch holds complete blocks with the same ``shorter``."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        lengths = rows["shorter"].to_numpy()
        blocks = rows["block"].to_numpy()
        block_starts = np.flatnonzero(
            np.append(True, (blocks[1:] != blocks[:-1]) | (lengths[1:] != lengths[:-1]))
        )
        for chunk in chunk_by_weight(np.diff(block_starts), _WORDS_PER_CHUNK):
            start = block_starts[chunk.start]
            stop = block_starts[chunk.stop]
            boundaries = [
                start,
                *(start + 1 + np.flatnonzero(np.diff(lengths[start:stop]))),
                stop,
            ]
            yield from (
                rows[batch_start:batch_stop]
                for batch_start, batch_stop in pairwise(boundaries)
            )
        pending = [rows[block_starts[-1] :]]
    yield from pending


def _encode_letters(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of 1-based letter ids with one row per word, and the word lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    _, letter_ids = np.unique(
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True
    )
    letters = np.zeros((len(words), width), np.int32)
    letters[np.arange(width) < lengths[:, None]] = letter_ids + 1
    return letters, lengths


def find_candidates_by_counts(
    letters: np.ndarray, query_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row in ``query_indices`` with every row whose letter counts are within a squared distance of 2."""
    n_bins = letters.max() + 1
    counts = np.bincount(
        (letters + n_bins * np.arange(len(letters))[:, None]).reshape(-1),
        minlength=len(letters) * n_bins,
    )
    counts = counts.reshape(len(letters), n_bins)[:, 1:].astype(np.float64)
    squared_norms = (counts * counts).sum(axis=1)
    for chunk in chunk_by_weight(
        np.full(len(query_indices), len(letters)), _DISTANCES_PER_CHUNK
    ):
        rows = query_indices[chunk]
        left, right = np.nonzero(
            squared_norms[rows, None] + squared_norms - 2 * (counts[rows] @ counts.T)
            <= 2
        )
        yield rows[left], right


def _find_single_edit_positions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first position where each pair of rows differs, or -1 if they are not exactly one edit apart.

    Rows of ``left`` end in a single padding 0. Rows of ``right`` either do too, or are one letter longer.
    """
    differs = left != right
    positions = differs.argmax(axis=1)
    is_longer = right[:, -1] > 0
    differs_shifted = (left[:, :-1] != right[:, 1:]) & (
        np.arange(left.shape[1] - 1) >= positions[:, None]
    )
    return np.where(
        np.where(is_longer, ~differs_shifted.any(axis=1), differs.sum(axis=1) == 1),
        positions,
        -1,
    )


def find_one_edit_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of rows in a ``rebatch_by_block`` batch whose words are one edit apart, exactly once.

    A pair belongs to the block for its shorter word's length whose ``low`` to ``high`` range contains the edit.
    """
    shorter_length = batch["shorter"][0].as_py()
    letters, lengths = _encode_letters(batch["word"].to_pylist(), shorter_length + 1)
    blocks, lows, highs = (batch[name].to_numpy() for name in ("block", "low", "high"))
    for left, right in find_candidates_by_counts(
        letters, np.flatnonzero(lengths == shorter_length)
    ):
        to_verify = np.flatnonzero(
            (blocks[left] == blocks[right])
            & ((left < right) | (lengths[right] > shorter_length))
        )
        for chunk in chunk_by_weight(
            np.full(len(to_verify), shorter_length + 1), _LETTERS_PER_CHUNK
        ):
            left_rows = left[to_verify[chunk]]
            right_rows = right[to_verify[chunk]]
            positions = _find_single_edit_positions(
                letters[left_rows], letters[right_rows]
            )
            is_match = (lows[left_rows] <= positions) & (positions <= highs[left_rows])
            yield left_rows[is_match], right_rows[is_match]
