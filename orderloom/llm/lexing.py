"""Batch tokenization for the taggers, with offsets measured in code points.

A token is a run of letters and digits, or any other single non-whitespace character, such as an ideograph.
"""

import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import lengths_to_offsets, hash_spans, build_list_array

SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8
_TOKENS_PER_CHUNK = 1 << 14


def _classify_char(char: str) -> int:
    if char.isspace():
        return SPACE
    if char.isdecimal():
        return DIGIT
    if unicodedata.category(char)[0] not in "LM" or unicodedata.name(
        char, ""
    ).startswith("CJK"):
        return SYMBOL
    return UPPER if char.isupper() else LOWER


def _lowercase_and_classify(
    code_points: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase form and character class of each code point."""
    lowercase = np.fromiter(
        (ord(chr(code_point).lower()[0]) for code_point in code_points), np.uint32
    )
    return lowercase, np.fromiter(
        (_classify_char(chr(code_point)) for code_point in code_points), np.uint8
    )


# Lookup tables for the Basic Multilingual Plane (BMP). Other characters are rare, so they are classified on demand.
_LOWER_CASE, _CLASSES = _lowercase_and_classify(range(1 << 16))


class Tokens:
    """Tokens for a batch of texts, which are concatenated with a newline after each."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        bmp_codes = code_points.astype(np.uint16)
        non_bmp_indices = np.flatnonzero(code_points >= len(_CLASSES))
        self.chars = _LOWER_CASE[bmp_codes]
        self.classes = _CLASSES[bmp_codes]
        non_bmp_codes, inverse = np.unique(
            code_points[non_bmp_indices], return_inverse=True
        )
        self.chars[non_bmp_indices], self.classes[non_bmp_indices] = (
            values[inverse] for values in _lowercase_and_classify(non_bmp_codes)
        )
        in_word = self.classes & (LOWER | UPPER | DIGIT) > 0
        non_space = self.classes != SPACE
        continues_token = np.zeros(len(code_points) + 1, bool)
        continues_token[1:-1] = in_word[1:] & in_word[:-1]
        self.starts = np.flatnonzero(non_space & ~continues_token[:-1])
        self.ends = np.flatnonzero(non_space & ~continues_token[1:]) + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each lowercased token."""
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), _TOKENS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _TOKENS_PER_CHUNK)
            offset = self.starts[chunk_start]
            starts = self.starts[chunk] - offset
            ends = self.ends[chunk] - offset
            hashes[chunk] = hash_spans(
                self.chars[offset : offset + ends[-1]], starts, ends
            )
        return hashes

    def follow(self, delimiters: str) -> np.ndarray:
        """Return a mask of the tokens that come first in a line or first after any character in ``delimiters``."""
        delimiter_positions = np.flatnonzero(
            reduce(
                np.logical_or, (self.chars == ord(char) for char in f"\n{delimiters}")
            )
        )
        follows_delimiter = np.zeros(len(self.starts) + 1, bool)
        follows_delimiter[0] = follows_delimiter[
            np.searchsorted(self.starts, delimiter_positions, "right")
        ] = True
        return follows_delimiter[:-1]

    def within(self, text_index: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a span of the given text."""
        low, high = np.clip(
            self.text_starts[text_index] + np.array([start, end]),
            *self.text_starts[text_index : text_index + 2],
        )
        return slice(
            np.searchsorted(self.ends, low, "right"), np.searchsorted(self.starts, high)
        )

    def spans(
        self, in_span: np.ndarray, begins_span: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first token, text index, start and end of each ``in_span`` run, splitting at ``begins_span``."""
        continues_span = np.zeros(len(in_span) + 1, bool)
        continues_span[1:-1] = in_span[1:] & in_span[:-1] & ~begins_span[1:]
        first_tokens = np.flatnonzero(in_span & ~continues_span[:-1])
        last_tokens = np.flatnonzero(in_span & ~continues_span[1:])
        text_offsets = self.text_starts[self.owners[first_tokens]]
        return (
            first_tokens,
            self.owners[first_tokens],
            self.starts[first_tokens] - text_offsets,
            self.ends[last_tokens] - text_offsets,
        )


def iter_labelled_spans(spans_by_text: Iterable[Sequence | None]) -> Iterable[tuple]:
    """Yield ``(text_index, span)`` for each labelled span, skipping spans that are null or have a null field."""
    spans = (
        (text_index, span)
        for text_index, text_spans in enumerate(spans_by_text)
        for span in text_spans or ()
    )
    return (
        (text_index, span)
        for text_index, span in spans
        if span and None not in tuple(span)
    )


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: int
) -> pa.Array:
    """Build one list of ``(start, end)`` structs per text, where ``texts`` is the number of texts."""
    return build_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        text_indices,
        texts,
    )
