"""Test fingerprint comparison against a reference set difference of paragraphs."""

import pytest
from pyspark.errors import PythonException

from orderloom.llm.fingerprints import (
    DEFAULT_WIDTH,
    add_fingerprints,
    compare_fingerprints,
    compare_texts,
    paragraph_digests,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def reference_diff(old, new):
    before, after = (
        to_multiset(
            [line] for line in (text or "").encode().split(b"\n") if line.strip()
        )
        for text in (old, new)
    )
    similarity = (
        (before & after).total() / (before | after).total() if before or after else 1.0
    )
    before, after = (
        {d - (d >> 63 << 64) for d in paragraph_digests((text or "").encode())}
        for text in (old, new)
    )
    return similarity, sorted(before - after), sorted(after - before)


VERSION_PAIRS = [
    (None, None),
    (None, "\n \n"),
    ("", "one"),
    ("a\nb", "b\n\na\n"),
    ("a\na\na\nb", "a\nb\nb"),
    (lines(range(5000)), lines(range(2, 5001))),
    (lines(range(3000)), lines(range(2000, 6000))),
    (lines(range(256 * 24)), None),
    *((lines(range(size)), lines(range(size // 3, 2 * size))) for size in range(1, 60)),
]


@pytest.fixture(scope="module")
def compared(spark):
    versions_df = spark.createDataFrame(VERSION_PAIRS, "old string, new string")
    return versions_df.select(compare_texts("old", "new").alias("change")).select(
        "change.*"
    )


def test_compare_texts_matches_reference_diff(compared):
    rows = compared.collect()
    assert [(row.likeness, row.removed, row.added) for row in rows] == [
        reference_diff(*pair) for pair in VERSION_PAIRS
    ]


def test_width_scales_with_diff_size_not_text_size(compared):
    small_edit, rewrite = compared.collect()[5:7]
    assert small_edit.width == DEFAULT_WIDTH and 3 * rewrite.width > 5000
    assert len(small_edit.old_fingerprint) == len(rewrite.new_fingerprint)


def test_stored_fingerprints_decode_small_diffs_and_return_null_similarity_for_large_diffs(
    compared,
):
    for row in compared.withColumn(
        "stored", compare_fingerprints("old_fingerprint", "new_fingerprint")
    ).collect():
        expected = (
            (row.likeness, row.removed, row.added)
            if row.width == DEFAULT_WIDTH
            else (None, [], [])
        )
        assert tuple(row.stored) == expected


def test_fingerprints_at_reported_width_decode_same_diff(spark, compared):
    rows = compared.collect()
    for width in {row.width for row in rows}:
        cases = [
            (pair, row) for pair, row in zip(VERSION_PAIRS, rows) if row.width == width
        ]
        old_df = add_fingerprints(
            spark.createDataFrame(
                [pair for pair, _ in cases], "text string, new string"
            ),
            width,
        )
        paired_df = add_fingerprints(
            old_df.selectExpr("fingerprint AS old", "new AS text"), width
        )
        diffs = paired_df.select(
            compare_fingerprints("old", "fingerprint", width)
        ).collect()
        assert [tuple(change) for (change,) in diffs] == [
            (row.likeness, row.removed, row.added) for _, row in cases
        ]


def test_width_mismatch_raises(compared):
    with pytest.raises(PythonException, match="width 16"):
        compared.select(
            compare_fingerprints("old_fingerprint", "new_fingerprint", 16)
        ).collect()


def test_edge_case_fingerprints_match_iff_paragraphs_match(odd_docs):
    rows = add_fingerprints(odd_docs).select("text", "fingerprint").collect()
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and len(pairs) == len(dict(pairs)) == len(
        {row.fingerprint for row in rows}
    )


def test_empty_table(no_docs):
    assert add_fingerprints(no_docs).collect() == []
