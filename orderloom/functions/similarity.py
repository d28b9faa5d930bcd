"""Fuzzy name matching with a 0-100 weighted ratio.

Spark has no longest common subsequence (LCS) function, so each pair is scored here in Python.
Candidate pairs are generated by ``operators.similarity``.

Every metric is kept as a fraction ``(LCS length, total length)`` and divided only once, so
scores that are equal as fractions are equal as doubles and tie-breaking is deterministic.
"""

import bisect
import re
from collections.abc import Iterable, Sequence
from functools import partial
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import WHITE_SPACE

# Weights for token matching, partial (substring) matching, and partial matching against a much
# longer name, followed by the length ratios at which the two partial weights apply.
TOKEN_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
LONG_PARTIAL_WEIGHT = 0.6
PARTIAL_LENGTH_RATIO = 1.5
LONG_PARTIAL_LENGTH_RATIO = 8

# Scale factor for each weighted metric: score = scale * LCS length / total length.
SCORE_SCALES = SimpleNamespace(
    whole=200,
    tokens=round(200 * TOKEN_WEIGHT),
    partial=round(200 * PARTIAL_WEIGHT),
    partial_tokens=round(200 * PARTIAL_WEIGHT * TOKEN_WEIGHT),
    remote=round(200 * LONG_PARTIAL_WEIGHT),
    remote_tokens=round(200 * LONG_PARTIAL_WEIGHT * TOKEN_WEIGHT),
)

# Comparison tolerance, smaller than any nonzero difference between a score and a cutoff.
SCORE_EPSILON = 1e-9

MEASURES = ("ratio", "partial_ratio", "token_ratio", "partial_token_ratio")

EquivalentPairs = Sequence[tuple[str, str]]
Ratio = tuple[int, int]
_NO_MATCH: Ratio = (0, 1)
_FULL_MATCH: Ratio = (1, 2)

split_words = re.compile(f"[^{WHITE_SPACE}]+").findall


class Comparator:
    """Defines character and word equality for name matching. The base class uses exact equality."""

    def echoes(self, text: str, other: str) -> list[int]:
        """For each character of ``other``, return a bitmask of the matching positions in ``text``."""
        char_masks: dict[str, int] = {}
        for position, character in enumerate(text):
            char_masks[character] = char_masks.get(character, 0) | 1 << position
        return [char_masks.get(character, 0) for character in other]

    def twins(self, a: list[str], b: list[str]) -> EquivalentPairs:
        """Return the pairs of equivalent words from ``a`` and ``b``."""
        return [(word, word) for word in set(a) & set(b)]

    def in_order(self, words: Iterable[str], twins: EquivalentPairs = ()) -> list[str]:
        """Sort the words. For each pair in ``twins``, the first word takes the sort position of the second."""
        return sorted(words)


EXACT_COMPARATOR = Comparator()


def _max_ratio(*ratios: Ratio) -> Ratio:
    return max(ratios, key=lambda share: share[0] / share[1])


def _ratio_to_score(share: Ratio, points: int = SCORE_SCALES.whole) -> float:
    return points * share[0] / share[1]


def _lcs_length(match_masks: Iterable[int], length: int) -> int:
    """Compute the bit-parallel LCS length (Hyyrö, 2004) from ``match_masks`` over a text of the given length."""
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, match_masks):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


def _full_ratio(a: str, b: str, sense: Comparator) -> Ratio:
    if len(a) > len(b):
        a, b = b, a
    return (
        (_lcs_length(sense.echoes(a, b), len(a)), len(a) + len(b)) if a else _NO_MATCH
    )


def _best_window_ratio(shorter: str, longer: str, sense: Comparator) -> Ratio:
    if shorter in longer:
        return _FULL_MATCH if shorter else _NO_MATCH
    size = len(shorter)
    masks = sense.echoes(shorter, longer)
    best_ratio = _NO_MATCH
    best_value = 0.0
    # A window can always slide or shrink until its open end is a matching character without lowering its ratio.
    match_positions = [pos for pos, mask in enumerate(masks) if mask]
    windows = [
        (bisect.bisect_left(match_positions, pos + size) - i, pos, pos + size)
        for i, pos in enumerate(match_positions)
    ]
    windows += [
        (i + 1, 0, pos + 1) for i, pos in enumerate(match_positions) if pos < size
    ]
    for match_count, start, end in sorted(windows, reverse=True):
        if match_count / (size + match_count) <= best_value:
            break
        window = masks[start:end]
        if match_count / (size + len(window)) > best_value:
            best_ratio = _max_ratio(
                best_ratio, (_lcs_length(window, size), size + len(window))
            )
            best_value = best_ratio[0] / best_ratio[1]
    return best_ratio


def _partial_ratio(a: str, b: str, sense: Comparator) -> Ratio:
    if len(a) == len(b):
        return _max_ratio(
            _best_window_ratio(a, b, sense), _best_window_ratio(b, a, sense)
        )
    return (
        _best_window_ratio(a, b, sense)
        if len(a) < len(b)
        else _best_window_ratio(b, a, sense)
    )


def _join_sorted_tokens(
    sense: Comparator, *token_groups: Iterable[str], twins: EquivalentPairs = ()
) -> str:
    return " ".join(
        token for group in token_groups for token in sense.in_order(group, twins)
    )


def _token_ratio(a: list[str], b: list[str], sense: Comparator) -> Ratio:
    token_pairs = sense.twins(a, b)
    common_a = {left for left, _ in token_pairs}
    common_b = {right for _, right in token_pairs}
    join_a = partial(_join_sorted_tokens, sense, twins=token_pairs)
    join_b = partial(_join_sorted_tokens, sense)
    combined_a = join_a(common_a, set(a) - common_a)
    combined_b = join_b(common_b, set(b) - common_b)
    pairs = {
        (join_a(a), join_b(b)),
        (combined_a, combined_b),
        (combined_a, join_b(common_b)),
        (join_a(common_a), combined_b),
    }
    return _max_ratio(*(_full_ratio(*pair, sense) for pair in pairs))


def _partial_token_ratio(a: list[str], b: list[str], sense: Comparator) -> Ratio:
    if sense.twins(a, b):
        return _FULL_MATCH
    pairs = {
        (_join_sorted_tokens(sense, a), _join_sorted_tokens(sense, b)),
        (_join_sorted_tokens(sense, set(a)), _join_sorted_tokens(sense, set(b))),
    }
    return _max_ratio(*(_partial_ratio(*pair, sense) for pair in pairs))


def is_abbreviation(a: str, b: str, sense: Comparator = EXACT_COMPARATOR) -> bool:
    """Return whether ``a`` has at least two characters and is a proper subsequence of ``b``."""
    return 1 < len(a) < len(b) and _lcs_length(sense.echoes(a, b), len(a)) == len(a)


def weighted_ratio(a: str, b: str, sense: Comparator = EXACT_COMPARATOR) -> float:
    """Score the similarity of two names from 0 to 100. By default, case, script and whitespace are significant.

    Names of similar length are compared in full and with their tokens sorted. Otherwise the
    shorter name is also compared with substrings of the longer one, at a reduced weight.
    """
    if not a or not b:
        return 0.0
    min_len, max_len = sorted((len(a), len(b)))
    a_tokens = split_words(a)
    b_tokens = split_words(b)
    has_space = a_tokens != [a] or b_tokens != [b]
    if max_len < PARTIAL_LENGTH_RATIO * min_len:
        score = (
            _ratio_to_score(
                _token_ratio(a_tokens, b_tokens, sense), SCORE_SCALES.tokens
            )
            if has_space
            else 0.0
        )
    else:
        is_long_partial = max_len > LONG_PARTIAL_LENGTH_RATIO * min_len
        score = _ratio_to_score(
            _partial_ratio(a, b, sense),
            SCORE_SCALES.remote if is_long_partial else SCORE_SCALES.partial,
        )
        token_scale = (
            SCORE_SCALES.remote_tokens
            if is_long_partial
            else SCORE_SCALES.partial_tokens
        )
        if has_space and score < _ratio_to_score(_FULL_MATCH, token_scale):
            score = max(
                score,
                _ratio_to_score(
                    _partial_token_ratio(a_tokens, b_tokens, sense), token_scale
                ),
            )
    return (
        max(score, _ratio_to_score(_full_ratio(a, b, sense)))
        if score < _ratio_to_score((min_len, min_len + max_len))
        else score
    )


def select_top_matches(
    name: str,
    candidates: Iterable[tuple[str, int, float]],
    count: int,
    floor: float,
    sense: Comparator = EXACT_COMPARATOR,
) -> list[tuple[int, float]]:
    """Return the position and score of the top ``count`` candidates that score at least ``floor``.

    Each candidate is a name, its position and an upper bound on its score. Candidates must be sorted by
    descending upper bound, then by position, so scoring can stop at the first one that cannot qualify.
    """
    top_matches: list[tuple[float, int]] = []
    for candidate, position, upper_bound in candidates:
        if upper_bound < floor or (
            len(top_matches) >= count
            and (-upper_bound, position) >= top_matches[count - 1]
        ):
            break
        score = weighted_ratio(name, candidate, sense)
        if score >= floor and (-score, position) not in top_matches:
            bisect.insort(top_matches, (-score, position))
            del top_matches[count:]
    return [(position, -negated_score) for negated_score, position in top_matches]


def measures(a: str, b: str) -> tuple[float, ...]:
    """Return the four unweighted component metrics of the score, in the order of ``MEASURES``."""
    name_args = (a, b, EXACT_COMPARATOR)
    token_args = (split_words(a), split_words(b), EXACT_COMPARATOR)
    return tuple(
        map(
            _ratio_to_score,
            (
                _full_ratio(*name_args),
                _partial_ratio(*name_args),
                _token_ratio(*token_args),
                _partial_token_ratio(*token_args),
            ),
        )
    )


def similarity_score(
    a: Column | str, b: Column | str, sense: Comparator = EXACT_COMPARATOR
) -> Column:
    """Compute ``weighted_ratio`` for two columns; a null name scores 0."""

    @F.pandas_udf("double")
    def score(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            map(partial(weighted_ratio, sense=sense), left, right), dtype="float64"
        )

    # Prevents the optimizer from evaluating the UDF twice, once for a filter and once for the projection.
    return score.asNondeterministic()(a, b)


def similarity_measures(a: Column | str, b: Column | str) -> Column:
    """Compute ``measures`` for two non-null columns and return them as a struct."""

    @F.pandas_udf(", ".join(f"{name} double" for name in MEASURES))
    def compute_measures(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measures, left, right), columns=MEASURES)

    return compute_measures(a, b)


def scale_score(score: Column) -> Column:
    """Rescale a 0-100 score to 0-1, rounding its exact binary value to two decimals: 85.5 gives 0.85.

    ``round`` and ``bround`` use the shortest decimal representation instead and would give 0.86.
    """
    return F.format_number(score / 100, 2).cast("double")
