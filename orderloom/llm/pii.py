"""PII detection and redaction using regex patterns and a conditional random field (CRF) over word shapes.

The patterns match standard formats. The CRF uses only the shape of each token, such as "four digits with
no preceding space", and the shapes of its neighbours. This lets it learn formats the patterns miss from
a small labelled dataset: local phone numbers, obfuscated email addresses and IPv6 addresses.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.arrays import GOLDEN_RATIO_64, distinct, mix
from orderloom.llm.crf import CRF, OUTSIDE_TAG, TokenSequences
from orderloom.llm.frames import (
    apply_text_udf,
    broadcast_per_worker,
    text_of,
    expand_struct,
)
from orderloom.llm.lexing import DIGIT, SYMBOL, Tokens, iter_labelled_spans
from orderloom.llm.pii_examples import CONTEXT_KEYWORDS, TOP_LEVEL_DOMAINS
from orderloom.llm.pii_patterns import VALIDATORS, PII_KINDS, find_pattern_spans

# A token's features are the shape unigrams, bigrams and trigrams within this many tokens on either side.
_CONTEXT_WINDOW = 3
# Each of these words gets its own shape code.
_CUE_WORDS = Tokens(
    [
        "at",
        "dot",
        *TOP_LEVEL_DOMAINS,
        *(word for words in CONTEXT_KEYWORDS.values() for word in words),
    ]
).hashes()
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind:string, start:bigint, end:bigint, found_by:string>>"
)

Span = tuple[str, int, int, str]


def _encode_token_shapes(tokens: Tokens) -> np.ndarray:
    """Hash each token's character classes, whether a space precedes it, and one extra feature into a shape code.

    The extra feature is the length for numbers, the token hash for symbols and cue words, and zero otherwise.
    """
    char_classes = np.bitwise_or.reduceat(tokens.classes, tokens.starts)
    token_hashes = tokens.hashes()
    no_space_before = tokens.starts == np.roll(tokens.ends, 1)
    extra_features = np.select(
        [
            char_classes == DIGIT,
            char_classes == SYMBOL,
            np.isin(token_hashes, _CUE_WORDS),
        ],
        [
            np.minimum(tokens.ends - tokens.starts, 20).astype(np.uint64),
            token_hashes,
            token_hashes,
        ],
    )
    return mix(extra_features << 5 | char_classes << 1 | no_space_before)


def _build_sequences(tokens: Tokens) -> TokenSequences:
    """Build one CRF sequence per line. Features never cross line boundaries."""
    is_line_start = tokens.follow("")
    padded_indices = np.arange(len(is_line_start)) + _CONTEXT_WINDOW * np.cumsum(
        is_line_start
    )
    padded_shapes = np.zeros(
        len(is_line_start) + _CONTEXT_WINDOW * (is_line_start.sum() + 1), np.uint64
    )
    padded_shapes[padded_indices] = _encode_token_shapes(tokens)

    def hash_ngrams(indices: np.ndarray, offset: int, size: int) -> np.ndarray:
        return reduce(
            lambda acc, shape: acc * GOLDEN_RATIO_64 + shape,
            (padded_shapes[indices + offset + i] for i in range(size)),
        )

    unique_indices, context_ids = distinct(
        hash_ngrams(padded_indices, -_CONTEXT_WINDOW, 2 * _CONTEXT_WINDOW + 1)
    )
    ngram_specs = [
        (offset, size)
        for size in (1, 2, 3)
        for offset in range(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 2 - size)
    ]
    templates = [
        hash_ngrams(padded_indices[unique_indices], offset, size)
        for offset, size in ngram_specs
    ]
    return TokenSequences.of(
        [*templates, np.zeros(len(unique_indices), np.uint64)],
        context_ids,
        is_line_start,
    )


@dataclass(frozen=True)
class PiiModel:
    """A BIO tagger for PII. Tag ``2k + 1`` begins a span of ``kinds[k]`` and tag ``2k + 2`` continues it."""

    tagger: CRF
    kinds: tuple[str, ...]

    def _tagged_spans(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, str, int, int]]:
        tokens = Tokens(texts)
        tags = self.tagger.best_tags(_build_sequences(tokens))
        kind_ids = (tags - 1) // 2
        is_span_start = (
            (tags % 2 == 1) | (kind_ids != np.roll(kind_ids, 1)) | tokens.follow("")
        )
        first_tokens, text_indices, starts, ends = tokens.spans(
            tags != OUTSIDE_TAG, is_span_start
        )
        return zip(
            text_indices.tolist(),
            (self.kinds[kind_id] for kind_id in kind_ids[first_tokens]),
            starts.tolist(),
            ends.tolist(),
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern spans plus valid tagger spans that do not overlap them, sorted by kind and start."""
        spans_by_text = [
            [(*span, "pattern") for span in find_pattern_spans(text)] for text in texts
        ]
        pattern_masks = [bytearray(len(text)) for text in texts]
        for spans, mask in zip(spans_by_text, pattern_masks):
            for _, start, end, _ in spans:
                mask[start:end] = b"\1" * (end - start)
        for text_index, kind, start, end in self._tagged_spans(texts):
            if not any(pattern_masks[text_index][start:end]) and VALIDATORS.get(
                kind, bool
            )(texts[text_index][start:end]):
                spans_by_text[text_index].append((kind, start, end, "model"))
        return [
            sorted(spans, key=lambda span: (self.kinds.index(span[0]), span[1]))
            for spans in spans_by_text
        ]


def fit_pii(
    examples: list[Row], penalty: float = 0.1, iterations: int = 60
) -> PiiModel:
    """Fit a PII model to rows of ``text`` and labelled ``spans``."""
    tokens = Tokens([row.text for row in examples])
    spans = list(iter_labelled_spans(row.spans for row in examples))
    kinds = (*PII_KINDS, *sorted({span.kind for _, span in spans} - set(PII_KINDS)))
    tags = np.full(len(tokens.starts), OUTSIDE_TAG)
    for text_index, span in spans:
        span_tags = tags[tokens.within(text_index, span.start, span.end)]
        span_tags[:] = 2 * kinds.index(span.kind) + 2
        span_tags[:1] -= 1
    return PiiModel(
        CRF.train(
            _build_sequences(tokens), tags, 2 * len(kinds) + 1, penalty, iterations
        ),
        kinds,
    )


def train_pii(
    examples: DataFrame, max_examples: int = 5000, max_chars: int = 1000
) -> PiiModel:
    """Train a model on a DataFrame of ``text`` and ``spans`` (``kind``, and ``start`` and ``end`` in code points).

    ``pii_examples.generate_synthetic_examples`` returns such a DataFrame; add your own rows to cover more
    formats or kinds. Training uses at most ``max_examples`` distinct rows, sampled by hash from those with
    at most ``max_chars`` characters. Null texts and spans are treated as empty. With no examples, only the
    patterns apply.
    """
    eligible_df = (
        examples.select(text_of().alias("text"), "spans")
        .where(F.length("text") <= max_chars)
        .distinct()
    )
    return fit_pii(
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``found_by``, without a shuffle.

    ``found_by`` is "pattern" or "model". A model span is reported only if it overlaps no pattern span
    and passes the validator for its kind, such as the Luhn check for card numbers.

    The result depends only on a row's ``text``, so duplicate rows get identical results. A null text has
    no spans. An existing ``pii_spans`` column is replaced. Empty input returns an empty result. Texts are
    never truncated, so each must fit in a task's memory.
    """
    get_model = broadcast_per_worker(docs.sparkSession, model)
    return expand_struct(
        docs,
        apply_text_udf(
            lambda texts: [get_model().find(texts.to_pylist())], _SPANS_SCHEMA, "text"
        ),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Texts without spans, including nulls,
    are unchanged, as are all other columns regardless of their names. Duplicate rows are kept and redacted
    identically. Empty input returns an empty result. Texts are never truncated, so each must fit in a
    task's memory.
    """
    get_model = broadcast_per_worker(docs.sparkSession, model)

    def redact_batch(batch: pa.Array) -> list[list[str | None]]:
        texts = batch.to_pylist()
        return [
            [
                _redact_text(text, spans) if spans else None
                for text, spans in zip(texts, get_model().find(texts))
            ]
        ]

    return docs.withColumn(
        "text",
        F.coalesce(
            apply_text_udf(redact_batch, "changed string", "text")["changed"], "text"
        ),
    )
