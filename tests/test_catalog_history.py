"""Tests for matching against catalog versions, compared with materializing each version in full."""

import random
from datetime import timedelta

from orderloom.operators.catalog_history import build_catalog_history
from orderloom.operators.lines import deduplicate_and_cast_lines
from orderloom.schemas import INPUT_TABLES
from tests.awkward import NOON
from tests.comparing import count_shuffled_rows
from tests.plain.jobs import BruteForceMatcher


def history_of(spark, base_rows, files):
    """Build the history of one catalog, where document ``n`` arrives just after the first ``n`` update files."""
    timestamps = [NOON + timedelta(minutes=i) for i in range(len(files) + 1)]
    events = [(i, 1, timestamp) for i, timestamp in enumerate(timestamps)]
    rows = [
        (file_id, 1, pos, *row)
        for file_id, file in enumerate(files, 1)
        for pos, row in enumerate(file)
    ]
    return build_catalog_history(
        spark.createDataFrame(
            events, "doc_id bigint, catalog_id bigint, received_at timestamp"
        ),
        spark.createDataFrame(
            [(1, pos, *row) for pos, row in enumerate(base_rows, 1)],
            INPUT_TABLES["catalog_rows"].schema,
        ),
        spark.createDataFrame(
            events[1:], "file_id bigint, catalog_id bigint, uploaded_at timestamp"
        ),
        spark.createDataFrame(
            rows, f"file_id bigint, {INPUT_TABLES['catalog_rows'].schema}"
        ),
    )


def test_each_version_matches_like_a_standalone_catalog(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("甲乙丙丁戊", k=rng.randint(1, 4))) for _ in range(25)]
    base_rows = [
        ("P0", None),
        (None, names[0]),
        *((f"P{rng.randrange(8)}", rng.choice(names)) for _ in range(10)),
    ]
    files = [
        [(f"P{rng.randrange(16)}", rng.choice(names)) for _ in range(3)]
        for _ in range(32)
    ]
    query_names = [*dict.fromkeys(names), "己", "", None]
    expected = {}
    for version in range(len(files) + 1):
        latest_names = dict(row for file in files[:version] for row in file)
        rows = [(code, latest_names.get(code, name)) for code, name in base_rows]
        rows += sorted(
            row for row in latest_names.items() if row[0] not in dict(base_rows)
        )
        catalog = [
            dict(catalog_id=1, catalog_pos=pos, product_id=row[0], name=row[1])
            for pos, row in enumerate(rows)
        ]
        for best in map(
            BruteForceMatcher(catalog).match,
            (dict(catalog_id=1, name=name) for name in query_names),
        ):
            expected[version, best["name"]] = (
                best["matched_name"],
                best["product_id"],
                best["score"],
            )

    lines_df = spark.createDataFrame(list(expected), "catalog_id bigint, name string")
    matches_df = history_of(spark, base_rows, files).match(lines_df)
    assert {
        row[:2]: (row.matched_name, row.product_id, row.score)
        for row in matches_df.collect()
    } == expected


def test_history_of_500_versions_indexes_only_base_rows_and_changes(spark):
    base_rows = [(f"P{i}", f"name {i}") for i in range(2000)]
    current_names, files = dict(base_rows[:40]), []
    for i in range(500):
        if i % 25 == 0:
            current_names[f"P{i // 25}"] = f"new name {i}"
        files.append(list(current_names.items()))
    # Each of the 20 changes splits a row's version range in two, adding at most one period of each length.
    assert (
        2000 + 20 <= history_of(spark, base_rows, files).rows.count() <= 2000 + 20 * 9
    )


def test_shuffled_rows_per_name_do_not_grow_with_version_count(spark):
    def count_shuffled_rows_per_name(num_versions):
        # Product n is renamed in every 2 ** n-th file, which populates periods of every length.
        files = [
            [(f"P{n}", f"name {n} {version >> n}") for n in range(6)]
            for version in range(1, num_versions)
        ]
        history = history_of(spark, [("Q", "unchanged")], files)
        names_df = spark.range(100 * num_versions).selectExpr(
            f"id % {num_versions} AS catalog_id", "'name ' || id AS name"
        )
        return count_shuffled_rows(spark, lambda: history.match(names_df).collect()) / (
            100 * num_versions
        )

    assert count_shuffled_rows_per_name(64) < 1.2 * count_shuffled_rows_per_name(4)


def test_deduplication_shuffles_lines_once_and_keys_once_more(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (i % 3, 20 * i, 1, 1, "1", None, "name", "2×3", None, None, str(i), NOON)
        for i in range(1000)
    ]
    raw_lines_df = spark.createDataFrame(
        rows + rows[::10], INPUT_TABLES["raw_lines"].schema
    )
    documents_df = spark.createDataFrame(
        [(0, 70), (1, 71), (9, 79)], "doc_id bigint, file_id bigint"
    )
    actual = []
    lines_df = deduplicate_and_cast_lines(raw_lines_df, documents_df).select(
        "price", "idx", "quantity", "file_id"
    )
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(lines_df.collect()))
        < 2.2 * 1100
    )
    assert sorted(actual) == [
        (i, i // 3, 6, 70 + i % 3) for i in range(1000) if i % 3 < 2
    ]
