"""Connected components of a graph given as a DataFrame of edges."""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_skewed, get_task_count
from orderloom.workspace import materialize

# Maximum number of nodes that a task merges in its local union-find before flushing.
NODES_PER_MERGE = 1_000_000


def _merge_within_partitions(
    edges: DataFrame, scope: list[str], nodes_per_merge: int
) -> DataFrame:
    """Run union-find within each partition, pointing each node at the smallest node reachable in that partition."""
    columns = [*scope, "node", "parent"]

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict[tuple, tuple] = {}

        def find_root(node: tuple) -> tuple:
            while node in parents:
                parents[node] = node = parents.get(parents[node], parents[node])
            return node

        def flush() -> pd.DataFrame:
            star_edges = pd.DataFrame(
                [(*node, find_root(node)[-1]) for node in parents], columns=columns
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for *scope_values, src, dst in zip(
                *(batch[column].tolist() for column in columns)
            ):
                low, high = sorted(
                    (find_root((*scope_values, src)), find_root((*scope_values, dst)))
                )
                if low != high:
                    parents[high] = low
                if len(parents) >= nodes_per_merge:
                    yield flush()
        yield flush()

    return edges.select(*columns).mapInPandas(
        merge_partition, edges.select(*columns).schema.toNullable()
    )


def _large_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Run the large-star step: point every node's larger neighbors at its smallest neighbor."""
    grandparents = edges.groupBy(*scope, F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = join_skewed(edges, grandparents, [*scope, "parent"])
    return joined.selectExpr(*scope, "node", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Run the small-star step: point every node and all of its parents at the smallest parent."""
    min_parents = edges.groupBy(*scope, "node").agg(F.min("parent").alias("least"))
    joined = join_skewed(edges, min_parents, [*scope, "node"])
    return joined.selectExpr(
        *scope, "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _has_converged(edges: DataFrame, scope: list[str]) -> bool:
    """Check whether the edges form stars: no node has two parents, and no parent has a parent of its own."""
    endpoints = edges.selectExpr(
        *scope,
        "inline(array(struct(node AS id, 1 AS up), struct(parent AS id, 0 AS up)))",
    )
    degrees = endpoints.groupBy(*scope, "id").agg(
        F.sum("up").alias("parents"), F.count("*").alias("links")
    )
    return degrees.where("parents > 0 AND links > 1").isEmpty()


def reduce_to_stars(
    edges: DataFrame, scope: Sequence[str] = (), nodes_per_merge: int = NODES_PER_MERGE
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``edges`` has the columns ``node`` and ``other``. Each value of the ``scope`` columns defines a separate
    graph. Large-star and small-star steps (Kiveris et al., 2014) shorten paths geometrically and use
    only min aggregations and joins, so a component need not fit in one task.
    """
    scope = list(scope)
    edges = materialize(edges.withColumnRenamed("other", "parent"))
    num_partitions = max(
        get_task_count(edges.sparkSession), math.ceil(edges.count() / NODES_PER_MERGE)
    )
    while True:
        # Range partitioning co-locates neighbors and splits the edges of a high-degree node across tasks.
        partitioned = edges.repartitionByRange(num_partitions, *scope, "parent", "node")
        edges = materialize(
            _merge_within_partitions(partitioned, scope, nodes_per_merge)
        )
        if _has_converged(edges, scope):
            return edges
        edges = _small_star(_large_star(edges, scope), scope)


def label_components(
    nodes: DataFrame,
    edges: DataFrame,
    scope: Sequence[str] = (),
    nodes_per_merge: int = NODES_PER_MERGE,
) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` from ``reduce_to_stars`` and that component's ``size``."""
    edges = reduce_to_stars(edges, scope, nodes_per_merge)
    sizes = edges.groupBy(*scope, F.col("parent").alias("component")).agg(
        F.count("*").alias("members")
    )
    labeled = nodes.join(edges, [*scope, "node"], "left").withColumn(
        "component", F.coalesce("parent", "node")
    )
    with_sizes = join_skewed(labeled, sizes, [*scope, "component"])
    return with_sizes.selectExpr(
        "* EXCEPT (parent, members)", "coalesce(members, 0) + 1 AS size"
    )
