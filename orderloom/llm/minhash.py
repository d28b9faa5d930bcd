"""Task-level MinHash search: compute signatures, prune each tile's candidate pairs, and verify the rest.

Pruning is sequential and Bayesian (Satuluri and Parthasarathy, 2012). Two signatures are compared one
batch of hashes at a time, and the pair is dropped as soon as the posterior probability that it reaches
the threshold is negligible. Most false positives are pruned after the first batch.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    cut,
    hash_spans,
    mix,
    chunk_by_weight,
    concat_ranges,
    utf8,
)

# A tile covers the pairs between two blocks of a bucket, or the pairs within a single block.
TILE_KEY = ("bucket", "low_block", "high_block")
# The low bits of a bucket id hold its band index.
BAND_BITS = 8

_PAIRS_PER_CHUNK = 1 << 16
_SHINGLES_PER_CHUNK = 1 << 18


def _group_offsets(rows: pa.RecordBatch, columns: Iterable[str]) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in ``columns``."""
    keys = np.stack([rows[name].to_numpy() for name in columns])
    return np.concatenate(
        [
            [0],
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1,
            [len(rows)],
        ]
    )


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile and ``block`` so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = _group_offsets(rows, TILE_KEY)
        shingles_per_tile = np.add.reduceat(rows["n_shingles"].to_numpy(), offsets[:-1])
        for chunk in chunk_by_weight(shingles_per_tile[:-1], _SHINGLES_PER_CHUNK):
            yield rows[offsets[chunk.start] : offsets[chunk.stop]]
        pending = [rows[offsets[-2] :]]
    yield from pending


def _pairs(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs, in chunks of bounded size."""
    tile_offsets = _group_offsets(rows, TILE_KEY)
    block_offsets = _group_offsets(rows, [*TILE_KEY, "block"])
    is_single_block = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    right_starts = np.where(
        is_single_block,
        np.arange(len(rows)) + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts
    for chunk in chunk_by_weight(pair_counts, _PAIRS_PER_CHUNK):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), pair_counts[chunk]
        ), concat_ranges(right_starts[chunk], pair_counts[chunk])


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words has a single shingle containing all of them. Shingles are stored as 64-bit hashes.

    A signature keeps one byte from each of ``bands * band_hashes`` min-hashes. With the defaults, a pair
    exactly at the threshold has a 1 in 190,000 chance of sharing no band, and more similar pairs far less.
    A pair is pruned once the posterior probability that it reaches the threshold falls below
    ``miss_probability``, divided evenly among the batches of ``batch_hashes`` hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_hashes: int = 6
    batch_hashes: int = 40
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.bands <= 1 << BAND_BITS
            and 0 < self.percent <= 100
            and 0 <= self.miss_probability < 1
        ):
            raise ValueError(
                "Expected 1 to 256 bands, a percentage from 1 to 100 and a probability below 1."
            )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches needed to avoid pruning.

        With a uniform prior and ``m`` matches out of ``n``, the match rate is Beta(m + 1, n - m + 1). The
        probability that it is at least ``rate`` equals that of at most ``m`` successes in ``n + 1`` trials.
        """
        n_hashes = self.bands * self.band_hashes
        similarity = self.percent / 100
        # Bytes from different hashes collide with probability 1/256.
        rate = min(similarity + (1 - similarity) / 256, 1 - 1e-12)
        batch_ends = [*range(self.batch_hashes, n_hashes, self.batch_hashes), n_hashes]

        def binomial_pmf(successes: int, trials: int) -> float:
            log_comb = math.log(math.comb(trials, successes))
            return math.exp(
                log_comb
                + successes * math.log(rate)
                + (trials - successes) * math.log1p(-rate)
            )

        def compute_min_matches(n_compared: int) -> int:
            posteriors = accumulate(
                binomial_pmf(matches, n_compared + 1) for matches in range(n_compared)
            )
            return sum(
                posterior < self.miss_probability / len(batch_ends)
                for posterior in posteriors
            )

        return {batch_end: compute_min_matches(batch_end) for batch_end in batch_ends}

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
        data, text_offsets = utf8(pc.ascii_lower(texts))
        non_space = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = non_space[1:] & non_space[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, text_offsets)
        width = self.shingle_words

        # Pad each text with zeros so that a short text still forms one full shingle.
        word_hashes = np.insert(
            hash_spans(data, starts, ends), np.repeat(word_offsets[1:], width), 0
        )
        window_hashes = word_hashes[:-width]
        for step in range(1, width):
            window_hashes = (
                window_hashes ^ window_hashes >> 29
            ) * GOLDEN_RATIO_64 + word_hashes[step : step - width]
        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        shingles = mix(
            window_hashes[
                concat_ranges(word_offsets[:-1] + width * np.arange(len(texts)), counts)
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def shingle_lists(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return ``shingle_sets`` as an Arrow array with one list per text."""
        shingles, offsets = self.shingle_sets(texts)
        return (pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),)

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        n_hashes = self.bands * self.band_hashes
        starts = offsets[:-1][sizes > 0]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[sizes > 0] = np.stack(
            [np.add.reduceat(values, starts) for values in (shingles, mix(shingles))],
            axis=1,
        )

        values = shingles.astype(np.uint32) | 1
        permuted = np.empty(len(shingles), np.uint32)
        multipliers = (
            mix(GOLDEN_RATIO_64 * np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(texts), n_hashes), np.uint8)
        signatures[sizes > 0] = mix(np.array(min_hashes, np.uint64)).T.astype(np.uint8)
        row_offsets = np.arange(len(texts) + 1)
        return (
            sizes,
            cut(digests.reshape(-1), 2 * row_offsets),
            cut(signatures.reshape(-1), n_hashes * row_offsets),
        )

    def survivors(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that have different labels and pass pruning. ``rows`` must hold complete tiles.

        A pair that shares several bands is evaluated only in the first of them.
        """
        labels = rows["label"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        bands = rows["bucket"].to_numpy() & (1 << BAND_BITS) - 1
        data, _ = utf8(rows["signature"])
        band_starts = np.arange(0, len(data), self.band_hashes)
        keys_by_band = (
            hash_spans(data, band_starts, band_starts + self.band_hashes)
            .reshape(len(rows), -1)
            .T.copy()
        )
        hash_batches = np.split(
            data.reshape(len(rows), -1), list(self.least_matches)[:-1], axis=1
        )

        for left, right in _pairs(rows):
            is_similar_size = 100 * np.minimum(
                sizes[left], sizes[right]
            ) >= self.percent * np.maximum(sizes[left], sizes[right])
            is_candidate = is_similar_size & (labels[left] != labels[right])
            for band, keys in enumerate(keys_by_band[: bands.max()]):
                left = left[is_candidate]
                right = right[is_candidate]
                is_candidate = (keys[left] != keys[right]) | (bands[left] <= band)
            matches = np.zeros(len(left), np.int64)
            for batch, min_matches in zip(hash_batches, self.least_matches.values()):
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate] + (batch[left] == batch[right]).sum(
                    axis=1
                )
                is_candidate = matches >= min_matches
            yield left[is_candidate], right[is_candidate]

    def links(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates on their full shingle sets and map each merged label to the smallest in its component.

        Pairs whose labels are already connected are skipped, so a group of duplicates takes linear time.
        """
        shingles, offsets = self.shingle_sets(rows["text"])
        sizes = np.diff(offsets)
        labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))
        for left, right in self.survivors(rows):
            query_rows, group_starts = np.unique(left, return_index=True)
            for row, candidates in zip(query_rows, np.split(right, group_starts[1:])):
                candidates = candidates[
                    roots[label_indices[candidates]] != roots[label_indices[row]]
                ]
                if not len(candidates):
                    continue
                query_shingles = shingles[offsets[row] : offsets[row + 1]]
                candidate_shingles = shingles[
                    concat_ranges(offsets[candidates], sizes[candidates])
                ]
                is_shared = (
                    query_shingles.take(
                        np.searchsorted(query_shingles, candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                n_shared = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matched_rows = candidates[
                    100 * n_shared
                    >= self.percent * (sizes[row] + sizes[candidates] - n_shared)
                ]
                if len(matched_rows):
                    merge_mask = np.zeros(len(roots), bool)
                    merge_mask[roots[label_indices[matched_rows]]] = merge_mask[
                        roots[label_indices[row]]
                    ] = True
                    roots[merge_mask[roots]] = merge_mask.argmax()
        is_relabelled = roots != np.arange(len(labels))
        return labels[is_relabelled], labels[roots[is_relabelled]]
