"""Tests for the approximate, cross-catalog and phonetic variants of fuzzy matching."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.functions.similarity import is_abbreviation, weighted_ratio
from orderloom.functions.sounds import PhoneticComparator
from orderloom.operators import spelling
from orderloom.operators.similarity import Limits
from orderloom.operators.spelling import match_phonetically
from orderloom.plans import match
from orderloom.sinks.outputs import Outputs
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.plain.rows import count, group_rows_by, index_rows_by
from tests.plain.values import score

CHARS_BY_SYLLABLE = dict(
    gan="乾甘柑",
    qian="乾前千錢",
    tiao="調條",
    diao="調吊掉",
    jia="茄假",
    qie="茄切且",
    da="大",
    dai="大岱",
    a="啊",
)
READINGS_BY_CHAR = {
    c: [syllable for syllable in CHARS_BY_SYLLABLE if c in CHARS_BY_SYLLABLE[syllable]]
    for c in "".join(CHARS_BY_SYLLABLE.values())
}


def run_phonetic_match(spark, query_names, catalog_names, limits=None):
    catalog_df = spark.createDataFrame(
        [(1, pos, f"P{pos}", name) for pos, name in enumerate(catalog_names)],
        ["catalog_id", "catalog_pos", "product_id", "name"],
    )
    names_df = spark.createDataFrame(
        [(1, name) for name in query_names], ["catalog_id", "name"]
    )
    readings_df = spark.createDataFrame(
        [(c, reading) for c in READINGS_BY_CHAR for reading in READINGS_BY_CHAR[c]],
        ["symbol", "reading"],
    )
    matches = match_phonetically(names_df, catalog_df, readings_df, limits).collect()
    return {
        row.name: (row.matched_name, row.matched_by, pytest.approx(row.score))
        for row in matches
    }


def test_approximate_matching_misses_only_low_scoring_matches(
    spark, input_dir, expected
):
    no_match = {"matched_name": None, "product_id": None, "score": 0.0}
    expected_rows = [
        row if row["score"] >= 80 else row | no_match for row in expected.best_candidate
    ]
    assert_same_rows(
        collect_as_dicts(match.approx_fuzzy_match(spark, input_dir)), expected_rows
    )


def test_pooled_matching_finds_best_name_across_catalogs(spark, input_dir, expected):
    catalog_rows_by_name = group_rows_by(expected.catalog_names, "name")
    rows = match.approx_pooled_match(spark, input_dir).collect()
    assert sorted(row.name for row in rows) == sorted(
        {item["name"] for item in expected.write_review_queue} - {None}
    )
    assert any(row.suggestion for row in rows)
    for name, suggestion, actual_score, catalog_count in rows:
        best_score = max(score(name, candidate) for candidate in catalog_rows_by_name)
        if best_score < 80:
            assert (suggestion, actual_score, catalog_count) == (None, None, None)
        else:
            assert (score(name, suggestion), actual_score, catalog_count) == (
                best_score,
                float(best_score),
                len(catalog_rows_by_name[suggestion]),
            )


def test_matches_homophones_and_abbreviations(spark):
    catalog_names = [
        "高山菜",
        "高麗菜",
        "生椒",
        "生薑",
        "台南豬",
        "台灣黑毛豬五花肉",
        "Frozen Pickle",
        "清江菜",
        "青江菜",
    ]
    expected_matches = {
        "高立菜": ("高麗菜", "sound"),
        "高丽菜": ("高麗菜", "sound"),
        "生江": ("生薑", "sound"),
        "台豬肉": ("台灣黑毛豬五花肉", "abbreviation"),
        "FRZ PKL": ("Frozen Pickle", "abbreviation"),
        "青江菜": ("青江菜", "spelling"),
        "青姜菜": ("青江菜", "sound"),
        None: ("高山菜", "spelling"),
    }
    catalog_df = spark.createDataFrame(
        [(1, pos, f"P{pos}", name) for pos, name in enumerate(catalog_names)],
        ["catalog_id", "catalog_pos", "product_id", "name"],
    )
    names_df = spark.createDataFrame(
        [(1, name) for name in expected_matches] + [(2, "豆")], ["catalog_id", "name"]
    )
    chars_by_reading = {"li": "立麗丽", "jiang": "江薑姜", "qing": "青清", "jing": "青"}
    readings_df = spark.createDataFrame(
        [
            (c, reading)
            for reading in chars_by_reading
            for c in chars_by_reading[reading]
        ],
        ["symbol", "reading"],
    )
    matches = {
        row.name: row
        for row in match_phonetically(names_df, catalog_df, readings_df).collect()
    }
    assert {
        name: (matches[name].matched_name, matches[name].matched_by)
        for name in expected_matches
    } == expected_matches
    assert matches["青江菜"].score == 100 > matches["高立菜"].score > 90
    assert (matches["豆"].matched_name, matches["豆"].score, matches[None].score) == (
        None,
        0,
        0,
    )


def test_phonetic_matching_uses_all_readings_of_a_character(spark):
    # The product names and their mistranscriptions are synthetic.
    catalog_names = [
        "豆皮",
        "豆乾",
        "鏡翹麵皮",
        "鏡翹麵條",
        "岱茄",
        "特級乾燥香菇",
        "甘草",
    ]
    expected_matches = {
        "豆甘": ("豆乾", "sound", 90),
        "豆前": ("豆乾", "sound", 90),
        "鏡翹麵調": ("鏡翹麵條", "sound", 95),
        "大假": ("岱茄", "sound", 80),
        "特柑菇": ("特級乾燥香菇", "abbreviation", 79),
        # Both 前 and 甘 share a reading with 乾, but not with each other.
        "前草": ("甘草", "spelling", 50),
    }
    assert (
        run_phonetic_match(spark, expected_matches, catalog_names) == expected_matches
    )


@given(st.text("ab甘 \t", max_size=20), st.text("ab甘 \t", max_size=9))
def test_phonetic_score_equals_spelling_score_without_readings(a, b):
    assert weighted_ratio(a, b, PhoneticComparator({})) == weighted_ratio(a, b)


def test_phonetic_score_ignores_token_order_and_does_not_treat_letters_as_readings():
    assert (
        weighted_ratio("前大 假條", "茄調 乾岱", PhoneticComparator(READINGS_BY_CHAR))
        == 95
    )
    assert weighted_ratio("a", "啊", PhoneticComparator(READINGS_BY_CHAR)) == 0


def has_shared_reading(name, other, readings):
    return any(
        set(readings.get(a, ())) & set(readings.get(b, ()))
        for a in name
        for b in other
        if a != b
    )


@pytest.mark.parametrize(
    "limits", [Limits(), Limits(catalog=16, slice=90)], ids=["whole", "in shards"]
)
def test_phonetic_matching_agrees_with_brute_force(spark, limits):
    rng = random.Random(0)
    comparator = PhoneticComparator(READINGS_BY_CHAR)
    # Use random strings as synthetic names.
    random_strings = (
        "".join(
            rng.choices(
                [*READINGS_BY_CHAR, *"ab𩸽  \t"], k=rng.choice([1, 2, 3, 4, 6, 9, 20])
            )
        )
        for _ in range(400)
    )
    names = list(dict.fromkeys(filter(None, map(str.strip, random_strings))))
    catalog_names = names[:60]
    query_names = names[55:]

    def iter_candidates(name):
        spelling_match = max(
            catalog_names, key=lambda candidate: weighted_ratio(name, candidate)
        )
        phonetic_match = max(
            catalog_names,
            key=lambda candidate: weighted_ratio(name, candidate, comparator),
        )
        abbreviation_match = min(
            (
                candidate
                for candidate in catalog_names
                if is_abbreviation(name, candidate, comparator)
            ),
            key=len,
            default=None,
        )
        yield spelling_match, "spelling", weighted_ratio(name, spelling_match)
        for matched_by, candidate in [
            ("sound", spelling_match),
            ("sound", phonetic_match),
            ("abbreviation", abbreviation_match),
        ]:
            if candidate and (
                matched_by == "abbreviation"
                or has_shared_reading(name, candidate, READINGS_BY_CHAR)
            ):
                spelling_score = weighted_ratio(name, candidate)
                phonetic_score = weighted_ratio(name, candidate, comparator)
                phonetic_score = (
                    max(phonetic_score, 75 + 25 * len(name) / len(candidate))
                    if matched_by == "abbreviation"
                    else phonetic_score
                )
                yield candidate, matched_by, spelling_score + 0.8 * max(
                    phonetic_score - spelling_score, 0
                )

    expected_matches = {
        name: max(
            iter_candidates(name),
            key=lambda x: (x[2], x[1], -catalog_names.index(x[0])),
        )
        for name in query_names
    }
    assert (
        run_phonetic_match(spark, query_names, catalog_names, limits)
        == expected_matches
    )


def test_rejects_readings_table_over_row_limit(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_READINGS", 5)
    with pytest.raises(ValueError, match="at most 5 rows"):
        run_phonetic_match(spark, ["豆甘"], ["豆乾"])


def test_phonetic_matching_never_lowers_scores_and_reports_match_method(
    spark, input_dir, expected, tmp_path
):
    key_columns = "doc_id", "row_pos", "sub_pos"
    rows = collect_as_dicts(match.match_homophones(spark, input_dir, str(tmp_path)))
    phonetic = index_rows_by(rows, *key_columns)
    baseline = index_rows_by(expected.fuzzy_match, *key_columns)
    assert len(rows) == len(baseline) and len(group_rows_by(rows, "matched_by")) == 3
    rows_by_symbol = group_rows_by(expected.delivered("char_readings"), "symbol")
    readings = {
        symbol: [row["reading"] for row in symbol_rows]
        for symbol, symbol_rows in rows_by_symbol.items()
    }
    products = index_rows_by(expected.catalog_names, "catalog_id", "name")
    for key, row in phonetic.items():
        name = row["original_input"]
        matched_name = row["matched_name"]
        assert baseline[key]["match_score"] <= row["match_score"] <= 1
        if row["matched_by"] == "spelling":
            assert row.items() <= (baseline[key] | {"matched_by": "spelling"}).items()
            continue
        assert baseline[key]["score"] < 100
        assert (
            products[baseline[key]["catalog_id"], matched_name]["product_id"]
            == row["product_id"]
        )
        assert (
            has_shared_reading(name, matched_name, readings)
            if row["matched_by"] == "sound"
            else len(matched_name) > len(name)
        )

    reviewed_items = (
        item
        for item in expected.apply_review_decisions
        if item["state"] in ("confirmed", "corrected")
    )
    reviewed_product_ids = {
        key: item["product_id"]
        for key, item in index_rows_by(reviewed_items, *key_columns).items()
    }
    error_counts = [
        sum(
            matches[key]["product_id"] != reviewed_product_ids[key]
            for key in reviewed_product_ids
        )
        for matches in (phonetic, baseline)
    ]
    recorded_totals = (
        Outputs(spark, str(tmp_path))["match/listening_gain"]
        .read()
        .groupBy()
        .sum()
        .first()
    )
    assert list(recorded_totals) == [len(reviewed_product_ids), *error_counts]


def test_phonetic_matching_reduces_reviews_for_dictated_names(
    spark, input_dir, expected
):
    key_columns = "doc_id", "row_pos", "sub_pos"
    baseline = index_rows_by(
        map(expected.matcher.match, expected.delivered("dictated_lines")), *key_columns
    )
    phonetic_rows = collect_as_dicts(match.match_dictated_names(spark, input_dir))
    assert len(phonetic_rows) == len(baseline)
    assert all(
        row["match_score"] >= baseline[key]["match_score"]
        for key, row in index_rows_by(phonetic_rows, *key_columns).items()
    )
    assert count(phonetic_rows, needs_review=True) < 0.6 * count(
        baseline.values(), needs_review=True
    )
