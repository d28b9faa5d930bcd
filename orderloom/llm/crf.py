"""A linear-chain conditional random field (Lafferty et al., 2001) over hashed features.

Sequences are processed in batches: step ``t`` of a recursion handles token ``t`` of every sequence. For long
sequences, forward-backward uses an equivalent prefix scan over the tokens' transfer matrices instead.
Tag 0 means "outside any span", and each sequence is implicitly padded with that tag at both ends.
Score arrays have one row per tag and one column per token.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    chunk_by_weight,
    concat_ranges,
)

OUTSIDE_TAG = 0
FEATURE_BITS = 22
_TOKENS_PER_CHUNK = 1 << 17
# Up to this sequence length, the step-by-step recursion is faster than the prefix scan.
_SHORT_CHAIN = 256


class TokenSequences(NamedTuple):
    """A batch of token sequences. Tokens with identical features share a type (``kinds``) and a feature column."""

    features: np.ndarray
    kinds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, templates: list[np.ndarray], token_types: np.ndarray, is_start: np.ndarray
    ) -> Self:
        """Build from each template's 64-bit value per type, each token's type, and a mask of sequence starts."""
        salts = GOLDEN_RATIO_64 * np.arange(1, len(templates) + 1, dtype=np.uint64)
        features = [
            (mix(keys + salt) >> 64 - FEATURE_BITS).astype(np.int32)
            for keys, salt in zip(templates, salts)
        ]
        return cls(
            np.stack(features),
            token_types,
            np.diff(np.flatnonzero(np.append(is_start, True))),
        )


class _TimeSteps:
    """Time-major token layout, ordered by position in the sequence and then by descending sequence length."""

    def __init__(self, lengths: np.ndarray):
        offsets = lengths_to_offsets(lengths)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sorted_starts = self.firsts[np.argsort(-lengths, kind="stable")]
        self.tokens = sorted_starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.places = np.empty_like(self.tokens)
        self.places[self.tokens] = np.arange(len(self.tokens))
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        # For each step after the first: slices of the previous tokens whose sequences continue, and the current tokens.
        self.moves = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]

    def arrange(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Reorder scores to the time-major layout and add each sequence's start and end transitions."""
        scores = scores.take(self.tokens, axis=1)
        scores[:, : len(self.firsts)] += transitions[OUTSIDE_TAG][:, None]
        scores[:, self.places[self.lasts]] += transitions[:, OUTSIDE_TAG][:, None]
        return scores


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: _TimeSteps
) -> tuple[np.ndarray, ...]:
    """Return the tag marginals of each token, the expected transition counts, and log Z."""
    scores = steps.arrange(scores, transitions)
    max_scores = scores.max(axis=0)
    exp_transitions = np.exp(transitions)
    potentials = np.exp(scores - max_scores)
    scales = potentials.sum(axis=0)
    forward = potentials / scales
    backward = np.ones_like(potentials)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in steps.moves:
        unnormalized = exp_transitions.T @ forward[:, prev] * potentials[:, curr]
        scales[curr] = unnormalized.sum(axis=0)
        forward[:, curr] = unnormalized / scales[curr]
    for prev, curr in reversed(steps.moves):
        weighted_backward = potentials[:, curr] * backward[:, curr] / scales[curr]
        backward[:, prev] = exp_transitions @ weighted_backward
        expected_counts += forward[:, prev] @ weighted_backward.T
    marginals = (forward * backward).take(steps.places, axis=1)
    expected_counts = expected_counts * exp_transitions
    expected_counts[OUTSIDE_TAG] += marginals[:, steps.firsts].sum(axis=1)
    expected_counts[:, OUTSIDE_TAG] += marginals[:, steps.lasts].sum(axis=1)
    return marginals, expected_counts, np.log(scales).sum() + max_scores.sum()


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product of the matrices along the last axis, normalized to sum to 1."""
    rows = matrices[0].copy()
    if rows.shape[1] > 1:
        pair_products = np.einsum(
            "ijn,jkn->ikn", matrices[:, :, :-1:2], matrices[:, :, 1::2]
        )
        rows[:, 1::2] = _prefix_products(pair_products / pair_products.sum(axis=(0, 1)))
        rows[:, 2::2] = np.einsum("in,ijn->jn", rows[:, 1:-1:2], matrices[:, :, 2::2])
    return rows / rows.sum(axis=0)


def _forward_backward_scan(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Compute ``_forward_backward`` in O(log n) steps, joining sequences with separators fixed to the outside tag."""
    offsets = lengths_to_offsets(lengths)
    max_scores = scores.max(axis=0)
    exp_transitions = np.exp(transitions)
    separators = offsets + np.arange(len(offsets))
    potentials = np.insert(np.exp(scores - max_scores), offsets, 0, axis=1)
    potentials[OUTSIDE_TAG, separators] = 1
    forward = _prefix_products(exp_transitions[:, :, None] * potentials)[:, :-1]
    weighted_backward = _prefix_products(
        exp_transitions.T[:, :, None] * potentials[:, ::-1]
    )[:, -2::-1]
    propagated = exp_transitions.T @ forward
    weighted_backward = weighted_backward / (propagated * weighted_backward).sum(axis=0)
    log_z = (
        np.log((propagated * potentials[:, 1:]).sum(axis=0)).sum() + max_scores.sum()
    )
    return (
        np.delete(propagated * weighted_backward, separators[1:] - 1, axis=1),
        forward @ weighted_backward.T * exp_transitions,
        log_z,
    )


def _chunk_sequences(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, Callable[..., tuple]]]:
    """Yield the token indices of each chunk of whole sequences, with the forward-backward variant for their length."""
    starts = lengths_to_offsets(lengths)
    for sequence_indices in (
        np.flatnonzero(lengths <= _SHORT_CHAIN),
        np.flatnonzero(lengths > _SHORT_CHAIN),
    ):
        for chunk in chunk_by_weight(lengths[sequence_indices], _TOKENS_PER_CHUNK):
            chunk_lengths = lengths[sequence_indices[chunk]]
            if chunk_lengths[0] <= _SHORT_CHAIN:
                infer = partial(_forward_backward, steps=_TimeSteps(chunk_lengths))
            else:
                infer = partial(_forward_backward_scan, lengths=chunk_lengths)
            yield concat_ranges(starts[sequence_indices[chunk]], chunk_lengths), infer


def _count_transitions(
    tags: np.ndarray, offsets: np.ndarray, n_tags: int
) -> np.ndarray:
    path = np.insert(tags, offsets, OUTSIDE_TAG)
    counts = np.zeros((n_tags, n_tags))
    np.add.at(counts, (path[:-1], path[1:]), 1)
    return counts


def _tie_features(columns: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's parameter index, and the factor that scales each parameter to its features' weight.

    Features unique to one token type would learn equal weights anyway, so they are tied to one parameter.
    The scale factor preserves the L2 penalty, giving the same fit with far fewer parameters in memory.
    """
    type_by_feature = np.empty(count, np.int32)
    type_by_feature[columns] = np.arange(columns.shape[1])
    keys = np.where(
        np.bincount(columns.reshape(-1)) == 1,
        count + type_by_feature,
        np.arange(count, dtype=np.int32),
    )
    _, param_indices, group_sizes = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return param_indices.astype(np.int32), group_sizes**-0.5


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, steps: _TimeSteps
) -> np.ndarray:
    best_scores = steps.arrange(scores, transitions)
    for prev, curr in steps.moves:
        best_scores[:, curr] += (
            best_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    tags = best_scores.argmax(axis=0)
    for prev, curr in reversed(steps.moves):
        tags[prev] = (best_scores[:, prev] + transitions[:, tags[curr]]).argmax(axis=0)
    return tags[steps.places]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    iterations: int,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, starting from zero. ``objective`` returns the value and gradient."""
    x, history = np.zeros(size), deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while not (trial := objective(x + direction))[0] <= value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) <= 1e-20:
            break
        history.append(
            (direction.astype(np.float32), (trial[1] - gradient).astype(np.float32))
        )
        x, (value, gradient) = x + direction, trial
    return x


@dataclass(frozen=True)
class CRF:
    """A trained CRF: weights for the features seen in training (one row per tag) and for tag transitions."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        n_tags: int,
        penalty: float,
        iterations: int,
    ) -> Self:
        """Maximize the log-likelihood of ``tags`` minus an L2 term: ``penalty`` times half the squared weights."""
        features = np.unique(sequences.features)
        columns, offsets = np.searchsorted(features, sequences.features).astype(
            np.int32
        ), lengths_to_offsets(sequences.lengths)
        param_indices, scale_factors = _tie_features(columns, len(features))
        columns = param_indices[columns]
        chunks = [
            (sequences.kinds[tokens], tags[tokens], infer)
            for tokens, infer in _chunk_sequences(sequences.lengths)
        ]
        observed_counts = _count_transitions(tags, offsets, n_tags)

        def unpack(params: np.ndarray) -> list[np.ndarray]:
            return np.split(params.reshape(n_tags, -1), [len(scale_factors)], axis=1)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(params)
            loss = (
                penalty * (params @ params) / 2 - (observed_counts * transitions).sum()
            )
            gradient = penalty * params
            feature_grad, transition_grad = unpack(gradient)
            transition_grad -= observed_counts
            scores = np.stack(
                [
                    sum(map((tag_weights * scale_factors).take, columns))
                    for tag_weights in weights
                ]
            )
            score_grad = np.zeros_like(scores)
            for token_types, true_tags, infer in chunks:
                marginals, expected_counts, log_z = infer(
                    scores.take(token_types, axis=1), transitions
                )
                loss += log_z - scores[true_tags, token_types].sum()
                transition_grad += expected_counts
                for tag in range(n_tags):
                    np.add.at(
                        score_grad[tag],
                        token_types,
                        marginals[tag] - (true_tags == tag),
                    )
            for tag, template in product(range(n_tags), columns):
                np.add.at(
                    feature_grad[tag],
                    template,
                    score_grad[tag] * scale_factors[template],
                )
            return loss, gradient

        weights, transitions = unpack(
            minimize(objective, n_tags * (len(scale_factors) + n_tags), iterations)
        )
        return cls(
            features,
            (weights * scale_factors).astype(np.float32).take(param_indices, axis=1),
            transitions.copy(),
        )

    @cached_property
    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """The row index of each feature hash, and the weight table it indexes. Row 0 is for unseen features."""
        rows = np.zeros(1 << FEATURE_BITS, np.int32)
        rows[self.features] = np.arange(1, len(self.features) + 1)
        return rows, np.pad(self.weights.T, ((1, 0), (0, 0))).astype(
            np.float32, order="C"
        )

    def scores_by_kind(self, sequences: TokenSequences) -> np.ndarray:
        rows, weights = self._lookup
        return sum(
            weights.take(rows[template], axis=0) for template in sequences.features
        ).T.astype(np.float64, order="C")

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Compute the probability of each tag at each token with the forward-backward algorithm."""
        type_scores = self.scores_by_kind(sequences)
        marginals = np.empty((len(type_scores), len(sequences.kinds)))
        for tokens, infer in _chunk_sequences(sequences.lengths):
            marginals[:, tokens] = infer(
                type_scores.take(sequences.kinds[tokens], axis=1), self.transitions
            )[0]
        return marginals

    def best_tags(self, sequences: TokenSequences) -> np.ndarray:
        """Decode the most likely tags of each sequence with the Viterbi algorithm.

        If a token favors tag 0 by more than any adjacent transitions could offset, every best path assigns
        it that tag. Such tokens are pruned, and the recursion runs only over the segments between them.
        """
        scores = self.scores_by_kind(sequences)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE_TAG]]).max(axis=0) + (
            transitions - transitions[[OUTSIDE_TAG]]
        ).max(axis=1)
        candidate_tokens = np.flatnonzero(
            (scores + max_gain[:, None] > scores[OUTSIDE_TAG]).any(axis=0)[
                sequences.kinds
            ]
        )
        is_start = (np.diff(candidate_tokens, prepend=-2) > 1) | np.isin(
            candidate_tokens, lengths_to_offsets(sequences.lengths)
        )
        segment_steps = _TimeSteps(np.diff(np.flatnonzero(np.append(is_start, True))))
        tags = np.full(len(sequences.kinds), OUTSIDE_TAG)
        tags[candidate_tokens] = _viterbi(
            scores.take(sequences.kinds[candidate_tokens], axis=1),
            transitions,
            segment_steps,
        )
        return tags
