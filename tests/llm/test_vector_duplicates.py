"""Test near-duplicate embedding detection against a brute-force all-pairs comparison. All vectors are synthetic."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import crowds, jobs, statements, vector_duplicates
from orderloom.llm.arrays import label_connected_components
from orderloom.llm.projections import NO_CLUSTER, SINGLE_CELL_GRID, CollisionCounting
from orderloom.llm.vector_duplicates import (
    drop_duplicate_vectors,
    find_duplicate_vectors,
)
from tests.llm.corpora import EMBEDDINGS_SCHEMA, to_multiset, with_conflicting_columns

HIGH_RECALL_STRATEGY = CollisionCounting(recall=1 - 1e-7, cell_rows=8)


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, sample another with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def sample_cluster(rng, count, cosine_range, dimensions=32):
    centre = unit(rng.standard_normal(dimensions))
    return sample_vectors_at_cosine(
        rng, np.tile(centre, (count, 1)), rng.uniform(*cosine_range, (count, 1))
    )


def make_embeddings_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    ).repartition(3)


def brute_force_groups(matrix):
    adjacency, labels = unit(matrix) @ unit(matrix).T >= 0.9, np.arange(len(matrix))
    while (
        (min_labels := np.where(adjacency, labels, len(matrix)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def mixed():
    """Return a shuffled mix of unrelated vectors, tight and loose clusters, a chain, and exact and scaled copies."""
    rng = np.random.default_rng(1)
    chain = [unit(rng.standard_normal(32))]
    for _ in range(30):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.91))
    clusters = sample_cluster(rng, 60, (0.99, 1)), sample_cluster(rng, 80, (0.9, 0.97))
    matrix = np.vstack([rng.standard_normal((300, 32)), *clusters, chain])
    return rng.permutation(
        np.vstack([matrix, matrix[::5], 3 * matrix[::9], np.tile(matrix[-1], (40, 1))])
    )


@pytest.mark.parametrize("block_rows", [1024, 12])
def test_links_and_groups_match_brute_force(spark, mixed, block_rows):
    assert HIGH_RECALL_STRATEGY.grid(len(mixed)).tables > 1
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, mixed), HIGH_RECALL_STRATEGY, block_rows=block_rows
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_groups(mixed))


def test_job_and_sql_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    matrix = rng.permutation(
        np.vstack([rng.standard_normal((200, 32)), sample_cluster(rng, 30, (0.98, 1))])
    )
    make_embeddings_df(spark, matrix).write.parquet(f"{tmp_path}/embeddings.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
        "embeddings"
    )
    sql_rows = connection.sql(statements.DUPLICATE_EMBEDDING_GROUPS).fetchall()
    assert (
        to_multiset(jobs.group_duplicate_embeddings(spark, str(tmp_path)).collect())
        == to_multiset(sql_rows)
        == to_multiset(brute_force_groups(matrix))
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.standard_normal((4000, 64)))
    cosines = np.repeat([[0.9 + 1e-9], [0.9 - 1e-9]], 2000, axis=0)
    result_df = find_duplicate_vectors(
        make_embeddings_df(
            spark,
            np.vstack([originals, sample_vectors_at_cosine(rng, originals, cosines)]),
        )
    )
    linked_rows = result_df.where("n_links > 0").collect()
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 4000 < 2000
        for row in linked_rows
    )
    assert len(linked_rows) / 4000 >= 0.985


@pytest.mark.parametrize(
    ("threshold", "rows"), [(0.9, 10**6), (0.97, 10**9), (0.8, 10**5)]
)
def test_calibration_holds_for_large_tables(threshold, rows):
    strategy = CollisionCounting(threshold)
    rng = np.random.default_rng(4)
    originals = unit(rng.standard_normal((1500, 48)))
    sides = originals, sample_vectors_at_cosine(rng, originals, threshold)
    sketches, cells = zip(
        *(strategy.sketch(pa.array(list(side)), strategy.grid(rows)) for side in sides)
    )
    sketches = [
        np.frombuffer(b"".join(side.to_pylist()), np.int8).reshape(1500, -1)
        for side in sketches
    ]
    passes_filter = strategy.collisions(*sketches) >= strategy.least_collisions
    shares_cell = np.equal(*(side.to_pylist() for side in cells)).any(axis=1)
    assert np.mean(shares_cell & passes_filter.diagonal()) >= 0.98
    assert np.mean(passes_filter & ~np.eye(1500, dtype=bool)) < 0.005


@pytest.mark.parametrize("others", [1, 255, 256, 700])
def test_collisions_count_projections_within_window(others):
    strategy = CollisionCounting()
    rng = np.random.default_rng(others)
    queries, candidates = (
        rng.integers(-128, 128, (count, 64)) for count in (40, others)
    )
    expected = (abs(queries[:, None] - candidates) <= strategy.window).sum(axis=2)
    assert (
        strategy.collisions(queries.astype(np.int8), candidates.astype(np.int8))
        == expected
    ).all()


def test_small_table_uses_single_cell_grid():
    assert [CollisionCounting().grid(row_count) for row_count in (0, 1, 500)] == [
        SINGLE_CELL_GRID
    ] * 3


def test_skips_pairwise_comparison_within_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(5)
    captured_tiles = []
    original_tiles_fn = vector_duplicates._tiles
    cluster = sample_cluster(rng, 1500, (0.99, 1))
    border_vectors = sample_vectors_at_cosine(rng, cluster[:20], 0.91)
    matrix = rng.permutation(
        np.vstack([rng.standard_normal((1500, 32)), cluster, border_vectors])
    )
    monkeypatch.setattr(
        vector_duplicates,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles_fn(*args))
        or captured_tiles[0],
    )
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, matrix), HIGH_RECALL_STRATEGY, block_rows=50
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_groups(matrix))
    tile_sizes = [
        row["count"]
        for row in captured_tiles[0]
        .groupBy("cell", "low_block", "high_block")
        .count()
        .collect()
    ]
    assert (
        max(tile_sizes) < 150
        and sum(tile_sizes)
        < 2 * len(matrix) * HIGH_RECALL_STRATEGY.grid(len(matrix)).tables
    )


def test_detects_dense_clusters_that_are_small_relative_to_table(spark, monkeypatch):
    rng = np.random.default_rng(7)
    captured_nodes = []
    original_tiles_fn = vector_duplicates._tiles
    matrix = np.vstack(
        [
            *(sample_cluster(rng, 120, (0.99, 1)) for _ in range(25)),
            rng.standard_normal((600, 32)),
        ]
    )
    # A single table-wide sample of this size would average less than one vector per cluster.
    monkeypatch.setattr(crowds, "SAMPLE_ROWS", 24)
    monkeypatch.setattr(
        vector_duplicates,
        "_tiles",
        lambda nodes, block_rows: captured_nodes.append(nodes)
        or original_tiles_fn(nodes, block_rows),
    )
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, matrix), CollisionCounting(cell_rows=8), block_rows=12
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_groups(matrix))
    members = (
        captured_nodes[0]
        .where(f"crowd != {NO_CLUSTER}")
        .selectExpr("first_id DIV 120", "crowd")
        .collect()
    )
    assert (
        sum(size for _, size in to_multiset(members).most_common(25)) >= 0.99 * 25 * 120
    )


def test_vectors_on_opposite_edges_of_dense_cluster_are_linked():
    angles = math.acos(0.9) / 2 * np.array([-1.0001, -0.9999, 0, 0.9999, 1.0001])
    vectors = [
        [math.cos(angle), math.sin(angle), *[0.0] * (i % 2)]
        for i, angle in enumerate(angles)
    ]
    centres = [[2.0] + [0.0] * (len(vector) - 1) for vector in vectors]
    in_cluster = CollisionCounting().in_crowd(pa.array(vectors), pa.array(centres))
    assert (
        in_cluster.tolist() == [False, True, True, True, False]
        and np.dot(vectors[1], vectors[3]) >= 0.9
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (1, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
        (2, [0.0, -1.0]),
        (3, None),
        (4, None),
    ]
    expected_rows += [(5, [None, 1.0]), (5, [1.0, None]), (None, [])]
    duplicate_rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [0.1, 1.0]), (3, None)]
    df = with_conflicting_columns(
        spark.createDataFrame(duplicate_rows + expected_rows, EMBEDDINGS_SCHEMA)
    )
    deduplicated_df = drop_duplicate_vectors(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(repr(row[:2]) for row in deduplicated_df.collect()) == sorted(
        map(repr, expected_rows)
    )
    assert drop_duplicate_vectors(df.limit(0)).collect() == []


def test_edge_case_rows(spark):
    cases = [
        ((1, None), (0, 1)),
        ((2, []), (0, 2)),
        ((3, [0.0, 0.0, 0.0]), (0, 3)),
        ((4, [0.0, -0.0, 0.0]), (0, 4)),
        ((5, [3.0, 1.0, None]), (0, 5)),
        ((6, [3.0, 1.0, math.nan]), (0, 6)),
        ((7, [math.inf, 1.0, 0.0]), (0, 7)),
        ((8, [math.inf, 1.0, 0.0]), (0, 8)),
        ((9, [3.0, 1.0]), (0, 9)),
        # The cosine similarity of the next two vectors is exactly 0.9.
        ((10, [3.0, 1.0, 0.0]), (1, 10)),
        ((11, [3.0, 0.0, 1.0]), (1, 10)),
        ((12, [0.0, -1e300, 1e300]), (3, -(2**63))),
        ((12, [0.0, -1e300, 1e300]), (3, -(2**63))),
        ((None, [0.0, -1.0, 1.0]), (3, -(2**63))),
        ((-(2**63), [0.0, -5e-324, 5e-324]), (3, -(2**63))),
        ((12, [-1.0, 0.0, 0.0]), (0, 12)),
        ((None, None), (0, None)),
        ((13, [1.0] * 20_000), (1, 13)),
        ((14, [2.0] * 20_000), (1, 13)),
    ]
    result_df = find_duplicate_vectors(
        with_conflicting_columns(
            spark.createDataFrame([row for row, _ in cases], EMBEDDINGS_SCHEMA)
        )
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (row[0], n_links, component_id, row[0] == component_id)
        for row, (n_links, component_id) in cases
    )


def test_connected_components_are_labelled_by_minimum_index():
    order = np.random.default_rng(6).permutation(200)
    roots = label_connected_components(
        201, np.delete(order[:-1], 99), np.delete(order[1:], 99)
    )
    assert roots[[*order, 200]].tolist() == [order[:100].min()] * 100 + [
        order[100:].min()
    ] * 100 + [200]


@pytest.mark.parametrize(
    "settings", [{"threshold": 1}, {"recall": 1}, {"projections": 256}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="Expected"):
        CollisionCounting(**settings)
