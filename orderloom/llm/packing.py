"""Pack tokenised documents into few training sequences, without splitting documents that fit in one.

Documents are shuffled so that every pool is a sample of the whole table, regardless of its storage layout.
Each task packs its partition one bounded pool at a time, using the local search in ``bin_search``.
Underfull sequences from all tasks are then regrouped into new pools for a second packing pass.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets, cut, concat_ranges
from orderloom.llm.bin_search import Bins, best_fit_decreasing, improve_packing
from orderloom.llm.frames import (
    ddl_to_arrow_schema,
    broadcast_per_worker,
    build_record_batch,
    text_of,
)
from orderloom.llm.tokenizing import Encoder
from orderloom.operators.skew import get_task_count
from orderloom.workspace import materialize

# Maximum number of pools per task in the second pass, even if few shuffle partitions are configured.
POOLS_PER_TASK = 8

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACED_SCHEMA = (
    f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint, sequence_length bigint"
)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> tuple:
    """Split documents into ``_PIECES_SCHEMA`` columns. A long document's remainder precedes its full pieces."""
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_ends = (
        doc_offsets[doc_indices + 1]
        - (piece_counts[doc_indices] - 1 - piece_numbers) * capacity
    )
    piece_offsets = np.concatenate([[0], piece_ends])
    return (
        doc_ids.take(doc_indices),
        piece_numbers,
        piece_offsets[:-1] - doc_offsets[doc_indices],
        np.diff(piece_offsets),
        cut(token_ids, piece_offsets),
    )


def _repartition_round_robin(texts: DataFrame) -> DataFrame:
    """Repartition round-robin and randomise the order within each partition, which also separates duplicate rows."""
    repartitioned_df = texts.repartition(get_task_count(texts.sparkSession))
    with_sort_key = repartitioned_df.withColumn(
        "draw", F.xxhash64("doc_id", F.monotonically_increasing_id())
    )
    return with_sort_key.sortWithinPartitions("draw").drop("draw")


def _repartition_underfull(underfull_df: DataFrame, pool_pieces: int) -> DataFrame:
    """Assign whole sequences to pools, and pools to partitions round-robin to avoid hash partitioning skew."""
    num_pools = max(1, math.ceil(underfull_df.count() / pool_pieces))
    num_partitions = max(
        min(num_pools, get_task_count(underfull_df.sparkSession)),
        math.ceil(num_pools / POOLS_PER_TASK),
    )
    pooled_df = underfull_df.withColumn(
        "pool", F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools)).cast("int")
    )
    return pooled_df.repartitionById(num_partitions, "pool")


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    """Regroup the batches into tables of at most ``pool_size`` rows."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > pool_size:
            yield table[:pool_size]
            table = table[pool_size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _assign_positions(pool: pa.Table, bins: Bins, sequence_ids: np.ndarray) -> pa.Table:
    """Add ``sequence_id``, ``offset`` and ``sequence_length`` to each piece in a pool."""
    order = np.concatenate(bins)
    piece_counts = [len(pieces) for pieces in bins]
    piece_offsets = lengths_to_offsets(pool["length"].to_numpy()[order])
    bin_offsets = piece_offsets[lengths_to_offsets(piece_counts)]
    inverse_order = np.argsort(order)
    bin_indices = np.repeat(np.arange(len(bins)), piece_counts)[inverse_order]
    return (
        pool.append_column("sequence_id", pa.array(sequence_ids[bin_indices]))
        .append_column(
            "offset", pa.array(piece_offsets[inverse_order] - bin_offsets[bin_indices])
        )
        .append_column("sequence_length", pa.array(np.diff(bin_offsets)[bin_indices]))
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    pool_pieces: int = 4096,
    already_mixed: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as the token IDs of its ``text`` followed by ``end_id``. Documents longer than
    a sequence are split so that every piece but the first is full. The output columns are ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``sequence_id``, ``offset`` (contiguous from 0) and ``sequence_length``. The assignment of pieces
    to sequences may differ between runs. Each search holds about ``pool_pieces`` pieces at a time. Set
    ``already_mixed`` for shuffled input, such as a data mix, to skip the initial shuffle and build the
    first pools from consecutive rows.

    A null text is treated as empty and produces only ``end_id``. Every row is a separate document, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored. Empty input returns an empty result.
    Texts are never truncated, so each must fit in a task's memory.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError(
            "Sequences and pools must have room for at least one token and one piece."
        )
    get_encoder = broadcast_per_worker(
        docs.sparkSession, Encoder(tokenizer_path, end_id)
    )
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            build_record_batch(schema, *_split_into_pieces(*encoded, capacity))
            for encoded in get_encoder().encode_batches(batches)
        )
        next_sequence_id = TaskContext.get().partitionId() << 33
        for pool in _iter_pools(pieces, pool_pieces):
            lengths = pool["length"].to_pylist()
            bins = improve_packing(
                best_fit_decreasing(lengths, capacity), lengths, capacity
            )
            yield from _assign_positions(
                pool, bins, next_sequence_id + np.arange(len(bins))
            ).to_batches()
            next_sequence_id += len(bins)

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        lengths = pool["length"].to_pylist()
        sequence_ids, first_indices = np.unique(pool["sequence_id"], return_index=True)
        current_bins = [
            pieces.tolist()
            for pieces in np.split(np.arange(len(pool)), first_indices[1:])
        ]
        initial_bins = min(
            current_bins, best_fit_decreasing(lengths, capacity), key=len
        )
        return _assign_positions(
            pool.select(schema.names),
            improve_packing(initial_bins, lengths, capacity),
            sequence_ids,
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")
    )
    packed_df = materialize(
        (texts if already_mixed else _repartition_round_robin(texts)).mapInArrow(
            pack_partition, _PLACED_SCHEMA
        )
    )
    pooled_df = _repartition_underfull(
        packed_df.where(F.col("sequence_length") < capacity), pool_pieces
    )
    repacked_df = pooled_df.groupBy("pool").applyInArrow(repack_pool, _PLACED_SCHEMA)
    return packed_df.where(F.col("sequence_length") == capacity).unionByName(
        repacked_df
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
