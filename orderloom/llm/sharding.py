"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row goes to the first node clockwise from the hash
of its key, or overflows to the next node whose shard has capacity. Rows are assigned in ring order, so
all rows in an arc between two nodes probe the same shards in the same order, and a row count per arc is
enough to determine every assignment. Row data is processed only by built-in Spark functions.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.frames import large_literal, count_below, columns_except
from orderloom.operators.skew import sort_with_salt
from orderloom.workspace import materialize

_RUNS_SCHEMA = "array<struct<stretch:int, arc:int, first:bigint, last:bigint, shard:int, slot:bigint, home_shard:int>>"


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[Row]:
    """Return the virtual nodes in ring order. A shard's positions do not depend on the number of shards."""
    nodes_df = spark.range(num_shards, numPartitions=1).selectExpr(
        "id", f"explode(sequence(1, {virtual_nodes})) AS node"
    )
    return sorted(
        nodes_df.select(
            F.xxhash64("id", "node").alias("position"), F.col("id").alias("shard")
        ).collect()
    )


def _compute_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_arcs_to_shards(
    arcs: Sequence[Row], ring: Sequence[Row], capacities: Sequence[int]
) -> Iterator[dict]:
    """Split each arc's row range into contiguous runs, each assigned to one shard."""
    loads = [0] * len(capacities)
    for arc in arcs:
        arc_fields = {
            "stretch": arc.stretch,
            "arc": arc.arc,
            "home_shard": ring[arc.arc % len(ring)].shard,
        }
        node_index, first = arc.arc, arc.first
        while first <= arc.last:
            shard = ring[node_index % len(ring)].shard
            run_length = min(arc.last + 1 - first, capacities[shard] - loads[shard])
            if run_length:
                yield arc_fields | {
                    "first": first,
                    "last": first + run_length - 1,
                    "shard": shard,
                    "slot": loads[shard],
                }
            loads[shard] += run_length
            node_index = node_index + 1
            first = first + run_length


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (a gapless index within it) and ``home_shard`` (the shard without a load bound).

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack, shard
    sizes differ by at most one. Adding a shard changes the home shard of about ``1 / num_shards`` of the
    rows; any other row can move only if it overflows before or after the change.

    The rows are sorted once. Only one count per virtual node and partition is collected to the driver.

    Null keys are hashed like any other value. Rows with duplicate keys each get a slot, in unspecified
    order, and overflow to other shards as needed. Other columns pass through, except that those with the
    three output names are replaced. Empty input gives an empty result.
    Texts are never truncated and must fit in task memory.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard and one virtual node, and no negative slack."
        )
    spark = docs.sparkSession
    ring = _build_hash_ring(spark, num_shards, virtual_nodes)
    row_struct = F.struct(*columns_except(docs, {"shard", "slot", "home_shard"}))
    indexed_df = materialize(
        sort_with_salt(
            docs.select(row_struct.alias("row"), F.xxhash64(key).alias("position")),
            "position",
        ).select(
            "row",
            count_below(F.col("position"), [node.position for node in ring]).alias(
                "arc"
            ),
            F.spark_partition_id().alias("stretch"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    arcs = (
        indexed_df.groupBy("stretch", "arc")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .collect()
    )
    capacities = _compute_capacities(
        sum(arc.last - arc.first + 1 for arc in arcs), num_shards, slack
    )
    runs = list(_assign_arcs_to_shards(sorted(arcs), ring, capacities))
    runs_df = spark.range(1, numPartitions=1).select(
        F.inline(large_literal(runs, _RUNS_SCHEMA))
    )
    return (
        indexed_df.join(F.broadcast(runs_df), ["stretch", "arc"])
        .where("place BETWEEN first AND last")
        .selectExpr("row.*", "shard", "slot + place - first AS slot", "home_shard")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
