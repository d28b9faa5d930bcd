"""Detect dense clusters ("crowds") of near-duplicate embeddings, whose members need no pairwise comparison.

All vectors within half the threshold angle of a centroid match each other. A cluster large enough to slow
the search makes its LSH buckets (``cells``) oversized, so centroids are estimated from those buckets. This
finds the cluster however small a fraction of the table it is, without collecting data to the driver.

A cluster that spans buckets yields several centroids. Each is a candidate in its own bucket of every hash
table, and all nodes prefer the same one, so the nodes still end up in a single cluster.

Clustering is only an optimization. An unassigned vector is compared with the rest of its buckets as usual.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import ddl_to_arrow_schema, build_record_batch
from orderloom.llm.projections import NO_CLUSTER, CollisionCounting, LshGrid
from orderloom.operators.skew import join_skewed
from orderloom.workspace import materialize

# Maximum number of vectors sampled per bucket to estimate its centroids.
SAMPLE_ROWS = 1000
_MIN_CLUSTER_SIZE = 3
# Run another pass only if the last one assigned at least this fraction of the nodes in oversized buckets.
_MIN_CLUSTER_FRACTION = 0.2

_CENTROIDS_SCHEMA = "weight double, centre array<double>, cells array<bigint>"


def _find_centroids(
    vectors_df: DataFrame, method: CollisionCounting, grid: LshGrid
) -> DataFrame:
    """Estimate the centroids in each ``home`` bucket, with their ``cells``. Larger clusters get a higher ``rank``."""
    schema = ddl_to_arrow_schema(_CENTROIDS_SCHEMA)

    def estimate_centroids(sample: pa.Table) -> pa.Table:
        clusters = method.crowd_centres(
            sample["vector"].combine_chunks(), _MIN_CLUSTER_SIZE
        )
        if not clusters:
            return schema.empty_table()
        sizes, centroids = zip(*clusters)
        weights = [size * sample["count"][0].as_py() / len(sample) for size in sizes]
        return pa.table(
            build_record_batch(
                schema, weights, centroids, method.sketch(pa.array(centroids), grid)[1]
            )
        )

    # Spark also applies window limits of up to 1,000 rows before the shuffle.
    sample_rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.xxhash64("node"))
    )
    sample_df = vectors_df.withColumn("drawn", sample_rank).where(
        F.col("drawn") <= SAMPLE_ROWS
    )
    centroids_df = (
        sample_df.join(vectors_df.groupBy("home").count(), "home")
        .groupBy("home")
        .applyInArrow(estimate_centroids, _CENTROIDS_SCHEMA)
    )
    return materialize(
        centroids_df.withColumn(
            "rank", F.struct("weight", F.monotonically_increasing_id().alias("number"))
        )
    )


def _assign_to_centroids(
    members: DataFrame,
    vectors_df: DataFrame,
    centroids_df: DataFrame,
    method: CollisionCounting,
) -> DataFrame:
    """Return each ``node`` close to a centroid, with the smallest node assigned to that centroid as its ``crowd``."""

    @F.arrow_udf("boolean")
    def is_close(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(method.in_crowd(vectors, centroids))

    # Keep only the top centroid per bucket, so a node is compared with at most one per hash table.
    top_centroids_df = (
        centroids_df.select("rank", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.max("rank").alias("rank"))
    )
    candidates_df = (
        join_skewed(members, top_centroids_df, ["cell"], "inner")
        .select("node", "rank")
        .distinct()
        .join(vectors_df, "node")
    )
    best_close_rank = F.max(F.when(F.col("is_close"), F.col("rank"))).alias("rank")
    compared_df = join_skewed(candidates_df, centroids_df, ["rank"]).withColumn(
        "is_close", is_close("vector", "centre")
    )
    assigned_df = materialize(compared_df.groupBy("node").agg(best_close_rank).dropna())
    cluster_ids_df = assigned_df.groupBy("rank").agg(F.min("node").alias("crowd"))
    return materialize(
        join_skewed(assigned_df, cluster_ids_df, ["rank"]).select("node", "crowd")
    )


def assign_dense_clusters(
    nodes: DataFrame,
    add_vectors: Callable[[DataFrame], DataFrame],
    method: CollisionCounting,
    grid: LshGrid,
    min_bucket_size: int,
) -> DataFrame:
    """Add the cluster ID ``crowd``, or ``NO_CLUSTER``, to rows with a unique ``node`` and its ``cells`` in ``grid``.

    A bucket with at least ``min_bucket_size`` nodes is oversized. ``add_vectors`` adds ``vector`` to rows with a
    ``node``, and is called only for members of those buckets. A cluster can mask a smaller one in the same
    buckets, so the search repeats on the unassigned nodes as long as each pass assigns enough of them.
    """
    members = nodes.select("node", F.explode("cells").alias("cell"))
    assignment_dfs = []
    while True:
        bucket_sizes_df = members.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_df = materialize(
            bucket_sizes_df.where(F.col("size") >= min_bucket_size)
        )
        if oversized_df.isEmpty():
            break
        members = materialize(join_skewed(members, oversized_df, ["cell"], "inner"))
        largest_bucket_df = members.groupBy("node").agg(
            F.expr("max(struct(size, cell)).cell AS home")
        )
        vectors_df = materialize(add_vectors(materialize(largest_bucket_df)))
        assignment_dfs.append(
            _assign_to_centroids(
                members, vectors_df, _find_centroids(vectors_df, method, grid), method
            )
        )
        if assignment_dfs[-1].count() < _MIN_CLUSTER_FRACTION * vectors_df.count():
            break
        members = members.join(assignment_dfs[-1], "node", "left_anti").drop("size")

    no_cluster = F.lit(NO_CLUSTER).cast("bigint")
    if not assignment_dfs:
        return nodes.withColumn("crowd", no_cluster)
    clustered_df = nodes.join(reduce(DataFrame.union, assignment_dfs), "node", "left")
    return materialize(
        clustered_df.withColumn("crowd", F.coalesce("crowd", no_cluster))
    )
