"""Test spelling variant grouping against a brute-force all-pairs comparison. All test words are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest

from orderloom.llm import spelling_variants
from orderloom.llm.letter_counts import find_candidates_by_counts
from orderloom.llm.spelling_variants import (
    group_spellings,
    extract_words,
    find_one_edit_neighbors,
    normalize_spelling,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
)


def reference_tokenize(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall("[a-z\xc0-\xff]+", lowered)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def reference_groups(words, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    # Prefilter candidates: for words of three or more letters, one edit preserves the first or the last letter.
    neighbors = {
        word: [
            other
            for other in counts
            if (len(word) < 3 or word[0] == other[:1] or word[-1] == other[-1:])
        ]
        for word in counts
    }
    neighbors = {
        word: [other for other in others if is_one_edit_apart(word, other)]
        for word, others in neighbors.items()
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def make_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


def test_resolves_preferred_forms_ties_and_roots(spark):
    counts = {
        "Colour": 3,
        "colors": 3,
        "color": 6,
        "dolor": 12,
        "color\xe9": 12,
        "\xc9olor": 5,
        "cloor": 3,
        "colr": 9,
    }
    text = "-".join(
        word for word, n in {**counts, "coloir": 2}.items() for _ in range(n)
    )
    assert sorted(
        group_spellings(
            extract_words(spark.createDataFrame([(1, text, None)], DOCUMENTS_SCHEMA))
        ).collect()
    ) == [
        ("cloor", None, "cloor", 3, 0, None),
        ("color", "color\xe9", "color\xe9", 6, 5, 12),
        ("colors", "color\xe9", "color\xe9", 3, 2, 12),
        ("color\xe9", None, "color\xe9", 12, 2, None),
        ("colour", "color", "color\xe9", 3, 1, 6),
        ("dolor", None, "dolor", 12, 2, None),
        ("\xc9olor", "dolor", "dolor", 5, 2, 12),
    ]


@pytest.mark.parametrize("block_words", [2048, 5])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, configure, block_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    words = [
        "".join(rng.choices("ab\xff😀", [5, 3, 1, 1], k=rng.randint(0, 9)))
        for _ in range(2000)
    ]
    groups_df = group_spellings(
        make_words_df(spark, [*words, None]), 0, 1, block_words=block_words
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        reference_groups(words, 0, 1)
    )


def test_long_variant_chain_resolves_to_root(spark):
    words = [
        word for step in range(11) for word in ["chain" + "x" * step] * (3 << step)
    ]
    assert to_multiset(
        group_spellings(make_words_df(spark, words)).collect()
    ) == to_multiset(reference_groups(words))


def test_common_prefix_does_not_skew_block_sizes(spark):
    words = [
        "internationalis" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    vocabulary_df = make_words_df(spark, words).selectExpr("word", "1L AS n")
    block_sizes = [
        row["count"]
        for row in spelling_variants._assign_blocks(vocabulary_df, 100)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert max(block_sizes) <= 100 and sum(block_sizes) <= 12 * len(words)
    assert to_multiset(
        find_one_edit_neighbors(vocabulary_df, 100).groupBy("word").count().collect()
    ) == to_multiset((word, 4 * 7) for word in words)


def test_gram_matrix_filter_keeps_only_pairs_within_squared_distance_two():
    letters = np.random.default_rng(2).integers(0, 5, (1500, 6))
    counts = (letters[:, :, None] == np.arange(1, 5)).sum(axis=1)
    candidate_pairs = np.hstack(
        list(map(np.stack, find_candidates_by_counts(letters, np.arange(1500))))
    )
    assert np.array_equal(
        candidate_pairs, np.nonzero(((counts[:, None] - counts) ** 2).sum(axis=2) <= 2)
    )


def test_edge_case_rows(spark):
    long_words = " ".join(
        ["x" * 30_000] * 5 + ["x" * 15_000 + "y" + "x" * 15_000] * 3 + ["GRÖSSE×"] * 3
    )
    rows = [*EDGE_CASE_ROWS, (12, long_words, None)]
    groups_df = group_spellings(
        extract_words(
            with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        )
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        reference_groups(
            word for _, text, _ in rows for word in reference_tokenize(text)
        )
    )


def test_dominance_must_exceed_one(spark):
    with pytest.raises(ValueError, match="commoner"):
        group_spellings(make_words_df(spark, []), dominance=1)


def test_normalize_spelling_uses_roots_and_preserves_case_and_other_text(spark):
    expected_by_input = {
        "colour " * 24: "colour " * 24,
        "color\n" * 7: "colour\n" * 7,
        "Kolor, KOLOR... 😀kolor7 discolor colors": "Colour, COLOUR... 😀colour7 discolor colors",
        "größer " * 6 + "Größr größr-größr": "größer " * 6 + "Größer größer-größer",
    }
    docs = spark.createDataFrame(
        [(i, text, "web") for i, text in enumerate(expected_by_input)], DOCUMENTS_SCHEMA
    )
    normalized_df = normalize_spelling(docs, group_spellings(extract_words(docs)))
    assert to_multiset(normalized_df.collect()) == to_multiset(
        (i, text, "web") for i, text in enumerate(expected_by_input.values())
    )


def test_normalize_spelling_edge_case_rows(spark):
    roots = {
        word: word[::-1]
        for _, text, _ in EDGE_CASE_ROWS
        for word in reference_tokenize(text)[:9]
        if word.isascii()
    }
    groups_df = spark.createDataFrame(
        [*roots.items(), (None, "lost"), ("naïve", None)], "word string, root string"
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    ).withColumnRenamed("slot", "roots")
    rows = docs.collect()
    normalized_df = normalize_spelling(docs, groups_df)

    def reference_normalize(text):
        return text and re.sub(
            "[A-Za-z\xc0-\xff]+", lambda match: roots.get(match[0], match[0]), text
        )

    assert normalized_df.dtypes == docs.dtypes
    assert (
        to_multiset(normalized_df.collect())
        == to_multiset((row[0], reference_normalize(row[1]), *row[2:]) for row in rows)
        != to_multiset(rows)
    )
    assert to_multiset(
        normalize_spelling(docs, groups_df.limit(0)).collect()
    ) == to_multiset(rows)
    assert normalize_spelling(docs.limit(0), groups_df).collect() == []
