"""DataFrame helpers shared by the corpus operators."""

import json
import pickle
from collections.abc import Callable, Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import chunk_by_weight
from orderloom.operators.skew import compute_blockwise_window, with_range_blocks

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process each batch in chunks of this many bytes of text to bound the size of temporary arrays.
CHUNK_BYTES = 1 << 20


def text_of(column: str | Column = "text") -> Column:
    """Normalize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key(*content_cols: str) -> Column:
    """Build a non-null row key from ``doc_id`` and content hashes, which distinguish rows with duplicate ids."""
    return F.concat_ws(":", "doc_id", *(F.xxhash64(column) for column in content_cols))


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns of ``df`` whose lowercased names are not in ``excluded``."""
    return [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() not in excluded
    ]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator expression stops the optimizer from re-evaluating the struct for a downstream filter.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal by passing it to Spark as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_below(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of the ascending ``sorted_values`` that are less than ``value``, using binary search."""
    boundaries = large_literal(list(sorted_values), "array<bigint>")
    steps = large_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def add_exclusive_prefix_sum(
    df: DataFrame,
    group: Column,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of the same non-null group."""
    blocked_df = with_range_blocks(
        df.withColumns({"_group": group, output_col: value}), "_group", *order_by
    )
    return compute_blockwise_window(
        blocked_df, ["_group"], order_by, [F.col("range_block")], output_col
    ).drop("_group", "range_block")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(
    schema: pa.Schema, *columns: pa.Array | np.ndarray | Sequence
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, cast to the types in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_text_udf(
    func: Callable[..., Sequence], ddl: str, *text_cols: str | Column
) -> Column:
    """Apply ``func`` as a struct-valued UDF. It takes Arrow text arrays and returns one array per field."""
    schema = ddl_to_arrow_schema(ddl)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
        )
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_by_weight(row_bytes, CHUNK_BYTES)
        ]
        structs = [
            build_record_batch(schema, *result).to_struct_array() for result in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(apply_in_chunks, StructType.fromDDL(ddl))(
        *map(text_of, text_cols)
    )


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a model once and return a getter for the current Python worker's own cached copy."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = pickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy
