"""Near-duplicate detection for embeddings, using collision counting on sorted projections.

1. Deduplicate identical vectors into a single node with a copy count.
2. Assign each node's sketch of one-byte projections to one cell per LSH table; see ``projections``.
3. Count collisions per tile: a whole cell, or a pair of blocks if the cell is too large for one task.
4. Join the full vectors only to nodes in a candidate pair, and verify those pairs exactly.

Pairs are never shuffled: each tile emits a node's link count and one edge that preserves connectivity.
A very large group of near-duplicates would still take quadratic time, so members of such a dense cluster
are linked without pairwise checks and are compared only with vectors outside it; see ``crowds``.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.crowds import assign_dense_clusters
from orderloom.llm.frames import ddl_to_arrow_schema, build_record_batch, expand_struct
from orderloom.llm.projections import NO_CLUSTER, CollisionCounting, LshGrid
from orderloom.operators.components import reduce_to_stars
from orderloom.operators.skew import join_skewed, deduplicate_by_key, get_task_count
from orderloom.workspace import materialize

DEFAULT_METHOD = CollisionCounting()
# Target nodes per block, and how many blocks a near-duplicate group must fill to count as a dense cluster.
BLOCK_ROWS, CROWD_BLOCKS = 1024, 4
_SKETCHES_PER_TASK = 500_000

_TILE_KEY = ("cell", "low_block", "high_block")
_SKETCH_SCHEMA = "sketch binary, cells array<bigint>"
_EDGES_SCHEMA = "node bigint, other bigint, n_links bigint"


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash used to identify exact duplicate vectors."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), F.size(vector), vector).alias(half)
            for half in ("high", "low")
        )
    )


def _sketch_vectors(
    vectors: DataFrame, method: CollisionCounting, grid: LshGrid
) -> DataFrame:
    """Replace the ``vector`` column with the ``_SKETCH_SCHEMA`` columns."""
    schema = ddl_to_arrow_schema(_SKETCH_SCHEMA)

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch(batch: pa.Array) -> pa.Array:
        return build_record_batch(schema, *method.sketch(batch, grid)).to_struct_array()

    return materialize(expand_struct(vectors, sketch("vector")).drop("vector"))


def _deduplicate_vectors(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct valid, nonzero vector. Duplicates are partially aggregated before the shuffle."""
    by_digest = sketches.where("size(cells) > 0").groupBy("digest")
    deduplicated = by_digest.agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        *(
            F.first(column).alias(column)
            for column in ddl_to_arrow_schema(_SKETCH_SCHEMA).names
        ),
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _join_vectors(rows: DataFrame, nodes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each row to the ``vector`` of its ``node``."""
    node_digests = nodes.select("node", "digest").join(rows, "node", "left_semi")
    node_vectors = join_skewed(
        vectors.select("digest", "vector"), node_digests, ["digest"], "inner"
    ).drop("digest")
    return rows.join(deduplicate_by_key(node_vectors, ["node"]), "node")


def _tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Assign each cell's nodes to tiles so every pair is compared once.

    Pairs within the cell's largest dense cluster are skipped.
    """
    members = nodes.selectExpr(
        "node",
        "copies",
        "crowd",
        "sketch",
        "cells",
        "posexplode(cells) AS (table_no, cell)",
    )
    cluster_by_size = F.when(F.col("crowd") != NO_CLUSTER, F.struct("count", "crowd"))
    cell_sizes = members.groupBy("cell", "crowd").count().groupBy("cell")
    cell_sizes = cell_sizes.agg(
        F.sum("count").alias("size"), F.max(cluster_by_size).alias("largest")
    )
    large_cells = cell_sizes.where(F.col("size") > block_rows).selectExpr(
        "cell",
        "largest.crowd AS largest_crowd",
        f"ceil((size - coalesce(largest.count, 0)) / {block_rows}) AS open_blocks",
        f"ceil(coalesce(largest.count, 0) / {block_rows}) AS crowd_blocks",
    )
    with_block_counts = join_skewed(members, materialize(large_cells), ["cell"]).fillna(
        {"open_blocks": 1, "crowd_blocks": 0}
    )
    with_cluster_flag = with_block_counts.where("open_blocks > 0").selectExpr(
        "*", "crowd = largest_crowd AS in_crowd"
    )
    block_pairs = with_cluster_flag.selectExpr(
        "*",
        "if(in_crowd, open_blocks + pmod(hash(node), crowd_blocks), pmod(hash(node), open_blocks)) AS block",
        "explode(sequence(0L, open_blocks + if(in_crowd, 0, crowd_blocks) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "cell",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        *("block", "node", "copies", "crowd", "sketch"),
        "slice(cells, 1, table_no) AS earlier_cells",
    )


def _find_edges(
    tiles: DataFrame,
    attach_vectors: Callable[[DataFrame], DataFrame],
    method: CollisionCounting,
    tasks: int,
) -> DataFrame:
    """Find candidate pairs by counting collisions in each tile, then join their vectors and verify them."""
    schema = ddl_to_arrow_schema(_EDGES_SCHEMA)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*method.candidates(tile)))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        return pa.table(build_record_batch(schema, *method.links(tile)))

    candidates = (
        tiles.repartition(tasks, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(filter_candidates, tiles.schema)
    )
    candidate_vectors = attach_vectors(materialize(candidates))
    return materialize(
        candidate_vectors.repartition(tasks, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_pairs, _EDGES_SCHEMA)
    )


def _build_intra_cluster_edges(nodes: DataFrame) -> DataFrame:
    members = nodes.where(F.col("crowd") != NO_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return join_skewed(members, clusters, ["crowd"], "inner").selectExpr(
        "node", "other", "size - copies AS n_links"
    )


def find_duplicate_vectors(
    rows: DataFrame,
    method: CollisionCounting = DEFAULT_METHOD,
    column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows whose vector in ``column`` was found to meet the similarity threshold;
    pairs below the threshold are never linked. ``component_id`` is the minimum ``vec_id`` in the row's connected
    component, and ``kept`` is true if that is the row's own ID. ``block_rows`` only affects performance.

    Vectors that are null, empty or zero, or contain null or non-finite elements, are never linked. Nor are
    vectors of different lengths. Duplicate rows are treated like any other exact match, and every row whose
    ID equals its component ID is kept. A null ``vec_id`` sorts last. Other columns are ignored. Empty input
    returns an empty result. Each task holds the vectors of two blocks in memory.
    """
    vector = rows[f"`{column}`"]
    vectors = rows.select(
        "vec_id", vector.alias("vector"), _hash_vector(vector).alias("digest")
    )
    num_vectors = vectors.count()
    grid = method.grid(num_vectors)
    sketches = _sketch_vectors(vectors, method, grid)
    num_sketches = num_vectors * grid.tables
    nodes = _deduplicate_vectors(sketches)
    tasks = max(get_task_count(rows.sparkSession), num_sketches // _SKETCHES_PER_TASK)
    attach_vectors = partial(_join_vectors, nodes=nodes, vectors=vectors)
    nodes = assign_dense_clusters(
        nodes, attach_vectors, method, grid, CROWD_BLOCKS * block_rows
    )
    edges = _find_edges(_tiles(nodes, block_rows), attach_vectors, method, tasks).union(
        _build_intra_cluster_edges(nodes)
    )

    stars = reduce_to_stars(edges.where("node != other").select("node", "other"))
    labelled = nodes.join(stars, "node", "left").withColumn(
        "label", F.coalesce("parent", "node")
    )
    component_ids = labelled.groupBy("label").agg(F.min("first_id").alias("head_id"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = join_skewed(
        labelled.join(link_counts, "node", "left"), component_ids, ["label"]
    ).selectExpr("digest", "head_id", "coalesce(n_links, 0) + copies - 1 AS n_links")
    return (
        join_skewed(sketches, node_results, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(head_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def drop_duplicate_vectors(
    rows: DataFrame,
    method: CollisionCounting = DEFAULT_METHOD,
    column: str = "embedding",
) -> DataFrame:
    """Keep the row with the minimum ``vec_id`` in each component found by ``find_duplicate_vectors``.

    Rows with the same ``vec_id`` and vector collapse to one. Otherwise, a row with no links is kept even
    if its ID is null or duplicated. Other columns pass through regardless of name. Empty input returns
    an empty result.
    """
    vector = rows[f"`{column}`"]
    # xxhash64 skips null elements, so hash the null mask separately.
    content_hash = F.struct(
        _hash_vector(vector).alias("entries"),
        F.xxhash64(F.transform(vector, F.isnull)).alias("gaps"),
    )
    dedup_key = F.struct(
        F.isnull("vec_id").alias("is_last"), "vec_id", content_hash.alias("content")
    )
    keyed_rows = rows.select(
        F.struct("*").alias("row"), dedup_key.alias("vec_id"), vector.alias("embedding")
    )
    retained_keys = (
        find_duplicate_vectors(keyed_rows, method)
        .where("kept")
        .select("vec_id")
        .distinct()
    )
    return (
        deduplicate_by_key(keyed_rows, ["vec_id"])
        .join(retained_keys, "vec_id", "left_semi")
        .select("row.*")
    )
