"""Skew-resistant joins, row numbering and medians for data with hot keys."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import deterministic_sum_sql
from orderloom.workspace import materialize

BLOCK_BITS = 12

# The maximum number of ids a key filter inlines in the plan, and of id ranges it pushes down to scans.
LISTED_IDS, SCANNED_RANGES = 2_000, 16

RowFilter = Callable[[DataFrame], DataFrame]


def get_block_id(position_col: str) -> Column:
    """Bucket positions into blocks of 4,096 consecutive values. The ``int`` range has about a million blocks."""
    return F.shiftright(position_col, BLOCK_BITS)


def get_task_count(spark: SparkSession) -> int:
    """Return the default parallelism or the configured number of shuffle partitions, whichever is larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions ahead of CPU-intensive work on small data.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such work into too few tasks.
    """
    return rows.repartition(
        tasks or get_task_count(rows.sparkSession), F.xxhash64(*keys)
    )


def sort_with_salt(rows: DataFrame, *order_cols: str | Column) -> DataFrame:
    """Sort globally, salting ties with the source partition id so that a hot key is split across partitions."""
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(*order_cols, "_origin")
        .sortWithinPartitions(*order_cols)
        .drop("_origin")
    )


def deduplicate_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a heavily
    duplicated row is shuffled only once per task. This is about 25% faster than ``dropDuplicates``,
    which copies every string column into an aggregation buffer.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(key_cols[0]))
    return (
        rows.withColumn("_copy_no", row_number).where("_copy_no = 1").drop("_copy_no")
    )


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``rows``, which may have hot keys, with ``lookup_df``, which has one row per key.

    AQE splits a skewed partition only if both join sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to an aggregate on the same key does
    not qualify. A null-safe join does, because it shuffles on its own derived keys.
    """
    aliases = {key: f"_detail_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _compute_covering_ranges(
    ranges: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``SCANNED_RANGES`` covering ranges, split at the widest gaps."""
    gaps = sorted((ranges[i][0] - ranges[i - 1][1], i) for i in range(1, len(ranges)))
    split_points = sorted(i for width, i in gaps[1 - SCANNED_RANGES :] if width > 1)
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise([0, *split_points, len(ranges)])
        if ranges
    ]


def build_key_filter(keys_df: DataFrame, key: str) -> RowFilter:
    """Build a filter that keeps the rows whose integer ``key`` is among the non-null keys of ``keys_df``.

    The filter includes a few range predicates covering those ids, so scans can skip the files in between.
    An old outlier id then adds one range instead of forcing a scan of everything after it.
    """

    def build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
        return (
            " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges)
            or "false"
        )

    ids_df = keys_df.select(key).dropna().distinct()
    inline_ids = sorted(ids_df.limit(LISTED_IDS + 1).toArrow()[key].to_pylist())
    if len(inline_ids) <= LISTED_IDS:
        ranges = _compute_covering_ranges(list(zip(inline_ids, inline_ids)))
        is_exact = sum(high - low + 1 for low, high in ranges) == len(inline_ids)
        in_predicate = (
            "true"
            if is_exact
            else f"{key} IN ({', '.join(f'{value}L' for value in inline_ids)})"
        )
        return lambda df: df.where(
            f"({build_range_predicate(ranges)}) AND {in_predicate}"
        )

    ids_df = materialize(ids_df)
    low, high = ids_df.select(F.min(key), F.max(key)).first()
    bucket_bounds = ids_df.groupBy(
        F.expr(f"{key} DIV {(high - low) // LISTED_IDS + 1}")
    ).agg(F.min(key), F.max(key))
    ranges = _compute_covering_ranges(
        sorted(bucket[1:] for bucket in bucket_bounds.collect())
    )
    return lambda df: join_skewed(
        df.where(build_range_predicate(ranges)), ids_df, [key], "left_semi"
    )


def compute_blockwise_window(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_exprs: Sequence[Column],
    cumsum_col: str,
    group_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute window aggregates per group without moving a whole group into one task.

    ``cumsum_col`` is replaced by its sum over the group's preceding rows, and each column in
    ``group_aggs`` by its ``min``, ``max`` or ``sum`` over the whole group.

    ``block_exprs`` split a group into contiguous blocks along ``order_cols``, finest level first.
    The window is evaluated within each block. The one-row block summaries are then processed
    recursively with the remaining levels and joined back. Group and block keys must not be null.
    """
    block_cols = [f"_block_{level}" for level in range(len(block_exprs))]
    # The joins below would infer this filter on one side only, which would prevent shuffle reuse.
    keys_not_null = " AND ".join(
        f"`{key}` IS NOT NULL" for key in [*group_cols, *block_cols]
    )
    blocked = rows.withColumns(dict(zip(block_cols, block_exprs))).where(keys_not_null)
    return _compute_blockwise_window(
        blocked,
        list(group_cols),
        list(order_cols),
        block_cols,
        cumsum_col,
        group_aggs or {},
    ).drop(*block_cols)


def _compute_blockwise_window(
    rows: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    block_cols: list[str],
    cumsum_col: str,
    group_aggs: Mapping[str, str],
) -> DataFrame:
    partition_cols = group_cols + block_cols[:1]
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    replaced_cols_sql = ", ".join([cumsum_col, *group_aggs])
    within_block = rows.selectExpr(
        f"* EXCEPT ({replaced_cols_sql})",
        f"sum({cumsum_col}) OVER ({window} CURRENT ROW) - {cumsum_col} AS {cumsum_col}",
        *(
            f"{agg_func}({name}) OVER ({window} UNBOUNDED FOLLOWING) AS {name}"
            for name, agg_func in group_aggs.items()
        ),
    )
    if not block_cols:
        return within_block

    block_count_col = f"{block_cols[0]}_count"
    agg_exprs = [
        f"{agg_func}({name}) AS {name}"
        for name, agg_func in {cumsum_col: "sum", **group_aggs}.items()
    ]
    summaries = rows.groupBy(*group_cols, *block_cols).agg(
        F.expr(f"1 AS {block_count_col}"), *map(F.expr, agg_exprs)
    )
    summaries = _compute_blockwise_window(
        summaries,
        group_cols,
        block_cols[:1],
        block_cols[1:],
        cumsum_col,
        {**group_aggs, block_count_col: "sum"},
    )
    # Most groups have a single block and need no correction, which keeps this join small.
    corrections = summaries.where(f"{block_count_col} > 1").selectExpr(
        *partition_cols, f"struct({replaced_cols_sql}) AS _whole"
    )
    return within_block.join(corrections, partition_cols, "left").selectExpr(
        f"* EXCEPT ({replaced_cols_sql}, _whole)",
        f"{cumsum_col} + coalesce(_whole.{cumsum_col}, 0) AS {cumsum_col}",
        *(f"coalesce(_whole.{name}, {name}) AS {name}" for name in group_aggs),
    )


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_exprs: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 0 in ``output_col``. See ``compute_blockwise_window`` for ``block_exprs``."""
    return compute_blockwise_window(
        rows.withColumn(output_col, F.lit(1)),
        group_cols,
        order_cols,
        block_exprs,
        output_col,
    )


def with_range_blocks(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``range_block``, a balanced range partition id over ``order_cols``, for sort keys that are not positions.

    Range boundaries are sampled, so the result is materialized before anything depends on it.
    """
    return materialize(
        rows.repartitionByRange(*order_cols).withColumn(
            "range_block", F.spark_partition_id()
        )
    )


def exact_median(rows: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the exact ``median`` of the non-null values in each group, including the null group.

    Spark's built-in ``median`` holds all of a group's distinct values in one task. This ranks them
    across tasks and averages the middle one or two.
    """
    value_counts = (
        rows.where(F.col(value_col).isNotNull())
        .groupBy(F.struct(group_col).alias("key"), F.col(value_col).alias("value"))
        .agg(F.count("*").alias("times"))
    )
    blocked = with_range_blocks(value_counts, "key", "value").selectExpr(
        "*", "times AS below", "times AS total"
    )
    ranked = compute_blockwise_window(
        blocked, ["key"], ["value"], [F.col("range_block")], "below", {"total": "sum"}
    )
    middle_values = ranked.where("total BETWEEN 2 * below AND 2 * (below + times)")
    return middle_values.groupBy(F.col("key")[group_col].alias(group_col)).agg(
        F.avg("value").alias("median")
    )


def collect_in_order(
    rows: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's values by position into the array ``output_col``, and total each column in ``sums``.

    Use this for results that are inherently one row per group, such as a nested order. Each task
    partially aggregates its rows, and the partial results are merged in a single shuffle. The array
    must fit in a Spark row, so prefer flat results where possible.
    """
    totals = [F.expr(deterministic_sum_sql(column)).alias(column) for column in sums]
    sorted_values = F.sort_array(
        F.collect_list(F.struct(position_col, value.alias("element")))
    )["element"]
    return rows.groupBy(*group_cols).agg(sorted_values.alias(output_col), *totals)
