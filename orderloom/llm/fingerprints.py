"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to one cell in each row of a small table. Subtracting the tables of two
versions cancels all shared paragraphs, regardless of their number. The difference is decoded by peeling:
a cell with a single digest reveals it, and removing that digest from its other cells exposes further ones.

A paragraph is a non-blank line. Repeated paragraphs count once per occurrence; order is ignored.
"""

import base64
from collections import Counter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import build_list_array, mix
from orderloom.llm.frames import apply_text_udf, expand_struct

ROWS = 3
DEFAULT_WIDTH = 8
WIDTH_GROWTH_FACTOR = 4

# All three sums wrap on overflow, which does not affect the difference between two tables.
_CELL_DTYPE = np.dtype([("count", "u1"), ("digest", "<u8"), ("check", "<u4")])
_DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>"


def paragraph_digests(text_bytes: bytes) -> list[int]:
    """Return the XXH3 digest of each paragraph, seeded with its number of previous occurrences."""
    line_counts = Counter(
        line for line in text_bytes.split(b"\n") if line and not line.isspace()
    )
    return [
        xxhash.xxh3_64_intdigest(line, seed)
        for line, count in line_counts.items()
        for seed in range(count)
    ]


class _Digests(NamedTuple):
    """Paragraph digests (``values``) for a batch of texts, each with the index of its text (``owners``)."""

    owners: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        digests = [
            paragraph_digests(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_digests) for text_digests in digests]
        )
        return cls(
            text_indices,
            np.array(
                [digest for text_digests in digests for digest in text_digests],
                np.uint64,
            ),
        )

    @classmethod
    def union(cls, parts: list[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))

    def among(self, text_indices: np.ndarray) -> Self:
        """Select the digests of the texts at the ascending ``text_indices``, reindexing those texts from 0."""
        is_selected = np.isin(self.owners, text_indices)
        return _Digests(
            np.searchsorted(text_indices, self.owners[is_selected]),
            self.values[is_selected],
        )

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.owners, minlength=n_texts)

    def by_text(self, n_texts: int) -> pa.Array:
        signed = self.values.view(np.int64)
        return build_list_array(
            pa.array(signed[np.lexsort((signed, self.owners))]), self.owners, n_texts
        )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix(digests).astype(np.uint32)


def _update_tables(tables: np.ndarray, digests: _Digests, operation: np.ufunc) -> None:
    """Add each digest to, or subtract it from, its text's table in place."""
    width = tables.shape[2]
    deltas = {
        "count": np.uint8(1),
        "digest": digests.values,
        "check": _checksum(digests.values),
    }
    for row in range(ROWS):
        columns = (mix(digests.values + np.uint64(ROWS * width + row)) % width).astype(
            np.int64
        )
        for field, delta in deltas.items():
            operation.at(
                tables.reshape(-1)[field],
                (digests.owners * ROWS + row) * width + columns,
                delta,
            )


def _build_sketches(digests: _Digests, n_texts: int, width: int) -> np.ndarray:
    tables = np.zeros((n_texts, ROWS, width), _CELL_DTYPE)
    _update_tables(tables, digests, np.add)
    return tables


def _peel(old: np.ndarray, new: np.ndarray) -> tuple[_Digests, _Digests, np.ndarray]:
    """Subtract the tables and return the removed digests, the added digests, and a mask of pairs that failed to decode."""
    tables = np.empty_like(old)
    for field in _CELL_DTYPE.names:
        tables[field] = old[field] - new[field]
    removed, added = [], []
    for _ in range(ROWS * tables.shape[2]):
        for row in range(ROWS):
            for recovered, sign, inverse_op in (
                (removed, np.positive, np.subtract),
                (added, np.negative, np.add),
            ):
                text_indices, columns = np.nonzero(sign(tables["count"][:, row]) == 1)
                cells = tables[text_indices, row, columns]
                is_pure = _checksum(sign(cells["digest"])) == sign(cells["check"])
                recovered.append(
                    _Digests(text_indices[is_pure], sign(cells["digest"][is_pure]))
                )
                _update_tables(tables, recovered[-1], inverse_op)
        if not any(len(part.owners) for part in removed[-ROWS:] + added[-ROWS:]):
            break
    failed = tables.view(np.uint8).any(axis=(1, 2))
    sides = map(_Digests.union, (removed, added))
    return (
        *(
            _Digests(*(column[~failed[side.owners]] for column in side))
            for side in sides
        ),
        failed,
    )


def _encode_fingerprints(tables: np.ndarray, paragraph_counts: np.ndarray) -> list[str]:
    counts = paragraph_counts.astype("<u4")
    return [
        base64.b64encode(count.tobytes() + table.tobytes()).decode()
        for count, table in zip(counts, tables)
    ]


def _build_diff(old_counts: np.ndarray, removed: _Digests, added: _Digests) -> tuple:
    n_texts = len(old_counts)
    intersection_sizes = old_counts - removed.counts(n_texts)
    union_sizes = old_counts + added.counts(n_texts)
    similarity = np.divide(
        intersection_sizes, union_sizes, out=np.ones(n_texts), where=union_sizes > 0
    )
    return similarity, removed.by_text(n_texts), added.by_text(n_texts)


def add_fingerprints(docs_df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``n_paragraphs`` and a Base64 ``fingerprint`` of each full ``text``, without a shuffle.

    A fingerprint's length depends only on ``width``, and it can usually recover up to ``2 * width`` changed paragraphs.
    Equal texts have equal fingerprints, and null text is treated as empty. No other column is read; existing
    columns with the output names are overwritten. Empty input gives an empty result.
    Texts are never truncated or split, so each must fit in a task's memory.
    """

    def fingerprint(texts: pa.Array) -> tuple:
        digests = _Digests.of(texts)
        counts = digests.counts(len(texts))
        return counts, _encode_fingerprints(
            _build_sketches(digests, len(texts), width), counts
        )

    return expand_struct(
        docs_df,
        apply_text_udf(fingerprint, "n_paragraphs bigint, fingerprint string", "text"),
    )


def compare_fingerprints(
    old: str | Column, new: str | Column, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two stored fingerprints of the given ``width`` without reading their texts.

    Returns a struct with ``likeness``, ``removed`` and ``added``, as in ``compare_texts``. If the difference is
    too large to decode, ``likeness`` is null and the lists are empty. A null fingerprint represents an empty text.
    """
    fingerprint_dtype = np.dtype(
        [("paragraphs", "<u4"), ("table", _CELL_DTYPE, (ROWS, width))]
    )

    def parse(fingerprints: pa.Array) -> np.ndarray:
        payloads = [
            base64.b64decode(encoded) or bytes(fingerprint_dtype.itemsize)
            for encoded in fingerprints.to_pylist()
        ]
        if any(len(payload) != fingerprint_dtype.itemsize for payload in payloads):
            raise ValueError(f"A fingerprint was not made with width {width}.")
        return np.frombuffer(b"".join(payloads), fingerprint_dtype)

    def compare(*fingerprints: pa.Array) -> tuple:
        before, after = map(parse, fingerprints)
        removed, added, failed = _peel(before["table"], after["table"])
        similarity, *changes = _build_diff(before["paragraphs"], removed, added)
        return pa.array(similarity, mask=failed), *changes

    return apply_text_udf(compare, _DIFF_SCHEMA, old, new)


def compare_texts(
    old: str | Column, new: str | Column, width: int = DEFAULT_WIDTH
) -> Column:
    """Fingerprint two versions of a text and decode their difference, retrying with wider tables until it succeeds.

    Returns a struct with ``old_fingerprint`` and ``new_fingerprint``, built at the requested width so each depends
    only on its own text, and the ``width`` at which decoding succeeded. It also holds the sorted ``removed`` and
    ``added`` digests, and ``likeness``, the Jaccard similarity of the two versions' paragraphs.
    Null text is treated as empty, and two texts without paragraphs have a ``likeness`` of 1.
    """

    def compare(old_texts: pa.Array, new_texts: pa.Array) -> tuple:
        n_texts = len(old_texts)
        versions = (_Digests.of(old_texts), _Digests.of(new_texts))
        tables = [_build_sketches(version, n_texts, width) for version in versions]
        fingerprints = [
            _encode_fingerprints(table, version.counts(n_texts))
            for table, version in zip(tables, versions)
        ]
        widths, pending, removed, added = (
            np.full(n_texts, width),
            np.arange(n_texts),
            [],
            [],
        )
        while True:
            batch_removed, batch_added, failed = _peel(*tables)
            removed.append(
                _Digests(pending[batch_removed.owners], batch_removed.values)
            )
            added.append(_Digests(pending[batch_added.owners], batch_added.values))
            pending = pending[failed]
            if not len(pending):
                break
            widths[pending] = next_width = WIDTH_GROWTH_FACTOR * tables[0].shape[2]
            tables = [
                _build_sketches(version.among(pending), len(pending), next_width)
                for version in versions
            ]
        changes = _build_diff(
            versions[0].counts(n_texts), _Digests.union(removed), _Digests.union(added)
        )
        return *fingerprints, widths, *changes

    return apply_text_udf(
        compare,
        f"old_fingerprint string, new_fingerprint string, width int, {_DIFF_SCHEMA}",
        old,
        new,
    )
