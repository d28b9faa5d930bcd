"""Toxic span detection and toxicity scoring with a linear-chain conditional random field (CRF).

The CRF tags each token in a sentence as toxic or non-toxic, using the word, its prefixes and suffixes,
and its bigrams as features. It is trained on token-level labels. For documents with only a document-level
label, tokens are weakly labelled as toxic if their word or prefix is significantly overrepresented in
toxic documents. Forward-backward marginals over whole sentences give the toxic span offsets, and their
sum over the most toxic passage determines the score.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.arrays import GOLDEN_RATIO_64, distinct, mix, release_memory
from orderloom.llm.crf import CRF, TokenSequences, minimize
from orderloom.llm.frames import (
    large_literal,
    apply_text_udf,
    broadcast_per_worker,
    text_of,
    expand_struct,
)
from orderloom.llm.lexing import Tokens, iter_labelled_spans, build_span_lists
from orderloom.workspace import materialize

TOXIC = 1
DEFAULT_THRESHOLD = 0.7

_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 4)
_SENTENCE_TERMINATORS = ".!?。！？"
# Minimum training count for a bigram to become a phrase. One of its words must also have been tagged toxic.
_MIN_PHRASE_COUNT = 3
# Cap on a cue's count per document, and the minimum number of toxic documents it must appear in.
_CUE_REPEATS, _CUE_DOCUMENTS = 3, 3
# Minimum lift of a cue in toxic text, and its minimum log-likelihood ratio against the base rate.
_CUE_LIFT, _CUE_EVIDENCE = 12, 12
# Score a text by its most toxic window of this many tokens, so false positives don't accumulate in long texts.
# Only marginals above the background level are summed, in fixed point (1e-6) so batching can't affect the sum.
_PASSAGE_TOKENS, _BACKGROUND = 1000, 0.1
_SPANS_SCHEMA = "array<struct<start:bigint, end:bigint>>"


def _hash_bigrams(word_hashes: np.ndarray, is_sentence_start: np.ndarray) -> np.ndarray:
    """Hash each word with its predecessor, and append one padding entry. Sentence boundaries hash to 0."""
    return np.pad(
        (word_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[1:]) * ~is_sentence_start[1:],
        1,
    )[: len(word_hashes) + 1]


def _find_frequent_phrases(tokens: Tokens, tags: np.ndarray) -> np.ndarray:
    word_hashes = tokens.hashes()
    toxic_word_indices = np.flatnonzero(
        pc.is_in(word_hashes, pa.array(word_hashes[tags == TOXIC]))
    )
    bigrams = _hash_bigrams(word_hashes, tokens.follow(_SENTENCE_TERMINATORS))[
        np.union1d(toxic_word_indices, toxic_word_indices + 1)
    ]
    bigrams, counts = np.unique(bigrams, return_counts=True)
    return bigrams[counts >= _MIN_PHRASE_COUNT]


def _build_sequences(tokens: Tokens, phrases: np.ndarray) -> TokenSequences:
    """Build one CRF sequence per sentence, with no length limit.

    The feature templates are the word, its prefixes, its suffixes, its left and right bigrams
    (if they are in ``phrases``), and a bias term.
    """
    word_hashes = tokens.hashes()
    is_sentence_start = tokens.follow(_SENTENCE_TERMINATORS)
    bigrams = _hash_bigrams(word_hashes, is_sentence_start)
    bigrams *= pc.is_in(bigrams, pa.array(phrases)).to_numpy(zero_copy_only=False)
    unique_indices, inverse = distinct(
        (word_hashes * GOLDEN_RATIO_64 + bigrams[:-1]) * GOLDEN_RATIO_64 ^ bigrams[1:]
    )
    starts = tokens.starts[unique_indices]
    ends = tokens.ends[unique_indices]
    templates = [word_hashes[unique_indices]]
    for affix_lengths, origin, direction in (
        (_PREFIXES, starts, 1),
        (_SUFFIXES, ends - 1, -1),
    ):
        affix_hashes = np.zeros(len(unique_indices), np.uint64)
        for step in range(max(affix_lengths)):
            affix_hashes = affix_hashes * GOLDEN_RATIO_64 + tokens.chars.take(
                origin + direction * step, mode="clip"
            ) * (step < ends - starts)
            if step + 1 in affix_lengths:
                templates.append(affix_hashes)
    return TokenSequences.of(
        [
            *templates,
            bigrams[unique_indices],
            bigrams[unique_indices + 1],
            np.zeros(len(unique_indices), np.uint64),
        ],
        inverse,
        is_sentence_start,
    )


def _group_near_duplicates(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Map each text to a representative with the same label and trigram MinHash, likely a near-duplicate."""
    word_hashes = tokens.hashes()
    min_hashes = np.full(len(is_toxic), np.iinfo(np.uint64).max)
    in_same_doc = tokens.owners[:-2] == tokens.owners[2:]
    np.minimum.at(
        min_hashes,
        tokens.owners[2:][in_same_doc],
        mix(mix(mix(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:])[
            in_same_doc
        ],
    )
    unique_indices, inverse = distinct(min_hashes << 1 | is_toxic)
    return unique_indices[inverse]


def _mark_cue_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Flag tokens whose word or prefix is a toxicity cue. Near-duplicate documents count as one."""
    is_cue = np.zeros(len(tokens.starts), bool)
    if is_toxic.all() or not is_toxic.any():
        return is_cue
    token_docs = _group_near_duplicates(tokens, is_toxic)[tokens.owners]
    sequences = _build_sequences(tokens, np.zeros(0, np.uint64))
    for template in sequences.features[: 1 + len(_PREFIXES)]:
        unique_indices, inverse = distinct(template)
        token_features = inverse[sequences.kinds].astype(np.int64)
        doc_feature_keys, counts = np.unique(
            token_docs * len(unique_indices) + token_features, return_counts=True
        )
        doc_indices, feature_ids = np.divmod(
            doc_feature_keys, max(1, len(unique_indices))
        )
        capped_counts, in_toxic_doc = (
            np.minimum(counts, _CUE_REPEATS),
            is_toxic[doc_indices],
        )
        toxic_counts, clean_counts = (
            np.bincount(feature_ids[mask], capped_counts[mask], len(unique_indices))
            for mask in (in_toxic_doc, ~in_toxic_doc)
        )
        base_rate = (toxic_counts.sum() + 1) / (capped_counts.sum() + 2)
        log_likelihood_ratio = sum(
            count
            * np.log(np.maximum(count, 1) / ((toxic_counts + clean_counts) * rate))
            for count, rate in (
                (toxic_counts, base_rate),
                (clean_counts, 1 - base_rate),
            )
        )
        has_min_lift = toxic_counts / base_rate >= _CUE_LIFT * clean_counts / (
            1 - base_rate
        )
        has_min_support = (
            np.bincount(feature_ids[in_toxic_doc], minlength=len(unique_indices))
            >= _CUE_DOCUMENTS
        )
        is_cue |= (
            has_min_lift & has_min_support & (log_likelihood_ratio >= _CUE_EVIDENCE)
        )[token_features]
    return is_cue


def _build_document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: a bias, and the most toxic passage's log expected toxic count and log length."""
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.rint(1e6 * marginals * (marginals > _BACKGROUND)))]
    )
    window_ends = np.minimum(
        np.arange(len(marginals)) + _PASSAGE_TOKENS,
        np.cumsum(tokens.counts)[tokens.owners],
    )
    expected_counts = np.zeros(len(tokens.counts))
    lengths = np.minimum(tokens.counts, _PASSAGE_TOKENS)
    np.maximum.at(
        expected_counts,
        tokens.owners,
        (prefix_sums[window_ends] - prefix_sums[:-1]) / 1e6,
    )
    return np.stack(
        [
            np.ones(len(expected_counts)),
            np.log1p(expected_counts),
            np.log1p(lengths / 100),
        ],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on document features and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[is_toxic].sum()
            + penalty * (weights @ weights) / 2
        )
        return loss, (_sigmoid(logits) - is_toxic) @ features + penalty * weights

    return minimize(objective, features.shape[1], iterations=100)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger, its phrase vocabulary, and the calibration weights that map marginals to a score."""

    tagger: CRF
    phrases: np.ndarray
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity score and its spans of tokens with a toxic probability above 0.5."""
        tokens = Tokens(texts.to_pylist())
        marginals = self.tagger.marginals(_build_sequences(tokens, self.phrases))[TOXIC]
        _, *spans = tokens.spans(marginals > 0.5, tokens.follow(""))
        return _sigmoid(
            _build_document_features(tokens, marginals) @ self.calibration
        ), build_span_lists(*spans, len(texts))


def fit_toxicity(
    examples: list[Row], penalty: float = 1.0, iterations: int = 60
) -> ToxicityModel:
    """Fit a model on rows of ``text``, ``toxic`` and ``spans`` (null if there are no token-level labels)."""
    tokens = Tokens([row.text for row in examples])
    is_toxic = np.array([row.toxic for row in examples], bool)
    needs_weak_labels = is_toxic & np.array(
        [row.spans is None for row in examples], bool
    )
    tags = (
        _mark_cue_tokens(tokens, is_toxic) & needs_weak_labels[tokens.owners]
    ).astype(np.int8)
    for doc_index, span in iter_labelled_spans(row.spans for row in examples):
        tags[tokens.within(doc_index, span.start, span.end)] = TOXIC
    phrases = _find_frequent_phrases(tokens, tags)
    sequences = _build_sequences(tokens, phrases)
    tagger = CRF.train(sequences, tags, 2, penalty, iterations)
    # Run inference on a copy, so the tagger's large lookup table isn't retained or serialized to executors.
    marginals = replace(tagger).marginals(sequences)[TOXIC]
    return ToxicityModel(
        tagger,
        phrases,
        _calibrate(_build_document_features(tokens, marginals), is_toxic),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> DataFrame:
    """Sample whole labelled documents by ID hash (``draw``), giving each class half of each limit."""
    has_spans = dict(labels.dtypes).get("spans", "").startswith("array<struct<")
    spans = F.col("spans") if has_spans else F.lit(None).cast(_SPANS_SCHEMA)
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic"),
            F.max(spans).alias("spans"),
        )
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    toxic_labels, clean_labels = (
        doc_labels.where(condition).orderBy("draw").limit(max_documents // 2)
        for condition in ("toxic", "NOT toxic")
    )
    candidates = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_labels.union(clean_labels)), "doc_id")
        .groupBy("draw", "toxic", "spans")
        .agg(F.max(text_of()).alias("text"))
    )
    remaining_chars = {True: max_chars // 2, False: max_chars // 2}
    selected_hashes = []
    for id_hash, is_toxic, num_chars in sorted(
        candidates.select("draw", "toxic", F.length("text")).collect()
    ):
        if num_chars <= remaining_chars[is_toxic]:
            remaining_chars[is_toxic] -= num_chars
            selected_hashes.append(id_hash)
    return candidates.where(
        F.array_contains(large_literal(selected_hashes, "array<bigint>"), F.col("draw"))
    )


def _batches_to_examples(batches: Iterable[pa.RecordBatch]) -> list[Row]:
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()),
        key=lambda row: row["draw"],
    )
    return [
        Row(
            **row
            | {"spans": row["spans"] and [Row(**span) for span in row["spans"] if span]}
        )
        for row in rows
    ]


def _fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a model on the output of ``_sample_labelled_docs`` and yield its pickled arrays as a single row."""
    serialized_model = pickle.dumps(
        astuple(fit_toxicity(_batches_to_examples(batches)))
    )
    release_memory()
    yield pa.record_batch({"arrays": [serialized_model]})


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chars: int = 6_000_000,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs``, joined on ``doc_id`` to the ``toxic`` flag (1 or 0) in ``labels``.

    ``labels`` may include token-level labels in ``spans``, an array of ``start`` and ``end`` code point offsets.
    Training uses at most ``max_documents`` whole documents and ``max_chars`` characters in total. It needs about
    35 bytes of memory per character, so it runs on an executor and only the model is collected to the driver.

    Null labels, null IDs and labels with no matching document are ignored. Conflicting labels resolve to
    toxic, and duplicate IDs resolve to the lexicographically greatest text. With no labels, every score is 0.5.
    """
    sample = _sample_labelled_docs(docs, labels, max_documents, max_chars)
    model_rows = sample.coalesce(1).mapInArrow(_fit_sample, "arrays binary").collect()
    if not model_rows:
        return fit_toxicity([])
    tagger_fields, phrases, calibration = pickle.loads(model_rows[0].arrays)
    return ToxicityModel(CRF(*tagger_fields), phrases, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (code point offsets, end exclusive) without a shuffle.

    Results depend only on a row's ``text``, so duplicate rows get identical results. Null text is treated
    as empty; empty text has no spans and scores like a text with no toxic tokens. Existing columns with the
    output names are overwritten. Empty input returns an empty result. Texts are never truncated, so each
    must fit in a task's memory.
    """
    get_model = broadcast_per_worker(docs.sparkSession, model)
    predictions = apply_text_udf(
        lambda texts: get_model().judge(texts),
        f"toxicity double, toxic_spans {_SPANS_SCHEMA}",
        "text",
    )
    return expand_struct(docs, predictions)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged.

    Null text is scored as empty, and long texts are not truncated. Duplicate rows are all kept or all dropped.
    Other columns pass through regardless of name. Empty input returns an empty result.
    """
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("row.*")
