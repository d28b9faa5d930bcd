"""SQL expressions that bound similarity scores by character overlap, used to prune the posting list join.

Every metric has the form scale * matching characters / combined length, and a common subsequence is
never longer than the character overlap. This gives the minimum overlap a pair needs to reach ``floor``,
and an upper bound on its score. Below, ``a`` is the probe side and ``b`` is the indexed side.
"""

from pyspark.sql import DataFrame

from orderloom.functions.similarity import (
    PARTIAL_LENGTH_RATIO,
    SCORE_SCALES,
    LONG_PARTIAL_LENGTH_RATIO,
)
from orderloom.functions.text import TOKEN

PROFILE_COLUMNS = ("folded", "words", "length", "core", "bits_1", "bits_2", "word_bits")

# Band reserved for word posting lists. Character posting lists use their minimum ``core`` length as the band.
WORD_BAND = 0


def _character_bitmap_sql(seed: int) -> str:
    """Return SQL for a bitmap with one bit per character. The carry from ``+`` moves a repeat to the next free bit."""
    return f"""aggregate(split(folded, ''), 0L,
        (bits, c) -> (bits | (bits + shiftleft(1L, pmod(hash(c, {seed}), 62)))) & {2**62 - 1}L)"""


def with_profile(names: DataFrame) -> DataFrame:
    """Add the ``PROFILE_COLUMNS``.

    ``folded`` is the name with each whitespace character replaced by a space. ``core`` is the length of the
    distinct words joined by single spaces, the shortest form in which a name is compared. ``words`` lists
    those words if there is more than one. The bitmap columns encode the name's characters and words.
    """
    return names.selectExpr(
        "*",
        r"regexp_replace(name, r'\p{IsWhite_Space}', ' ') AS folded",
        f"array_distinct(regexp_extract_all(name, r'{TOKEN}', 0)) AS distinct_words",
    ).selectExpr(
        "* EXCEPT (distinct_words)",
        "if(size(distinct_words) > 1, distinct_words, array()) AS words",
        "length(name) AS length",
        "if(size(distinct_words) = 0, length(name), length(array_join(distinct_words, ' '))) AS core",
        f"{_character_bitmap_sql(1)} AS bits_1",
        f"{_character_bitmap_sql(2)} AS bits_2",
        "aggregate(distinct_words, 0L, (bits, word) -> bits | shiftleft(1L, hash(word))) AS word_bits",
    )


_MIN_LENGTH = "least(a.length, b.length)"
_MIN_CORE_LENGTH = "least(a.core, b.core)"
_LENGTHS_SIMILAR = (
    f"greatest(a.length, b.length) < {PARTIAL_LENGTH_RATIO}D * {_MIN_LENGTH}"
)
_LENGTHS_FAR_APART = (
    f"greatest(a.length, b.length) > {LONG_PARTIAL_LENGTH_RATIO}D * {_MIN_LENGTH}"
)
_MAY_SHARE_A_WORD = "(a.word_bits & b.word_bits) != 0"
_PARTIAL_WEIGHT = (
    f"if({_LENGTHS_FAR_APART}, {SCORE_SCALES.remote}D, {SCORE_SCALES.partial}D)"
)
_SHARED_WORD_SCORE = f"if({_LENGTHS_FAR_APART}, {SCORE_SCALES.remote_tokens / 2}D, {SCORE_SCALES.partial_tokens / 2}D)"

# Two upper bounds on character overlap: a cheap bitwise one, and one that scans ``b.name``.
_OVERLAP_BOUND_BY_BITMAP = """least(
    a.reach,
    a.length - greatest(bit_count(a.bits_1 & ~b.bits_1), bit_count(a.bits_2 & ~b.bits_2)),
    b.length - greatest(bit_count(b.bits_1 & ~a.bits_1), bit_count(b.bits_2 & ~a.bits_2)))"""
_OVERLAP_BOUND_BY_TEXT = "b.length - length(translate(b.name, a.onward, ''))"
OVERLAP_UPPER_BOUND = f"least({_OVERLAP_BOUND_BY_BITMAP}, {_OVERLAP_BOUND_BY_TEXT})"

_MIN_REQUIRED_OVERLAP = f"""a.floor * least(
    (a.length + b.length) / {SCORE_SCALES.whole}D,
    CASE WHEN NOT {_LENGTHS_SIMILAR} THEN {_MIN_CORE_LENGTH} / ({_PARTIAL_WEIGHT} - a.floor)
         WHEN {_MAY_SHARE_A_WORD} THEN {_MIN_CORE_LENGTH} / ({SCORE_SCALES.tokens} - a.floor)
         ELSE (a.core + b.core) / {SCORE_SCALES.tokens}D END)"""

# Prefix filter: keep a probe only if it has enough characters remaining to match some name in the band.
_MAX_WEIGHT = f"if(size(words) > 0, {SCORE_SCALES.tokens}, {SCORE_SCALES.partial})"
PROBE_FILTER = (
    f"reach >= least(core, band) * floor / greatest({_MAX_WEIGHT} - floor, 100)"
)

# Names of dissimilar length get a fixed score for sharing a word, however short it is. Word posting
# lists exist only for that case. Character posting lists cover all other cases and, to avoid
# duplicates, emit a pair only from the list of its rarest shared character.
CANDIDATE_FILTER = f"""CASE
    WHEN a.band = {WORD_BAND} THEN NOT {_LENGTHS_SIMILAR} AND {_SHARED_WORD_SCORE} >= a.floor
    WHEN {_OVERLAP_BOUND_BY_BITMAP} >= {_MIN_REQUIRED_OVERLAP}
    THEN {_OVERLAP_BOUND_BY_TEXT} >= {_MIN_REQUIRED_OVERLAP} AND translate(b.name, a.rarer, '') = b.name END"""

# Upper bound on a pair's score, given its number of ``shared`` characters.
SCORE_UPPER_BOUND = f"""if(a.band = {WORD_BAND}, {_SHARED_WORD_SCORE}, greatest(
    {SCORE_SCALES.whole}D * shared / (a.length + b.length),
    CASE WHEN NOT {_LENGTHS_SIMILAR} THEN greatest(
           {_PARTIAL_WEIGHT} * shared / (shared + {_MIN_LENGTH}),
           2 * {_SHARED_WORD_SCORE} * shared / (shared + greatest(shared, {_MIN_CORE_LENGTH})))
         WHEN {_MAY_SHARE_A_WORD} THEN {SCORE_SCALES.tokens}D * shared / (shared + greatest(shared, {_MIN_CORE_LENGTH}))
         ELSE {SCORE_SCALES.tokens}D * shared / (greatest(shared, a.core) + greatest(shared, b.core)) END))"""
