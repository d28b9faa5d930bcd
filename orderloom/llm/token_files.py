"""Store a corpus as a single stream of token IDs, in compressed files with random access to any document.

    tokens/*.ids   ``patched_blocks`` blocks | block index (start offsets and final end offset, u64) | footer
    documents      Parquet: each document's file, token offset within that file and token count
    files          Parquet: each file's starting offset in the token stream

The footer holds the token count and the byte offset of the block index, both u64, followed by ``MAGIC``.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import patched_blocks, shared_files
from orderloom.llm.arrays import lengths_to_offsets, cut, chunk_by_weight
from orderloom.llm.frames import (
    ddl_to_arrow_schema,
    broadcast_per_worker,
    build_record_batch,
    text_of,
)
from orderloom.llm.patched_blocks import BLOCK_SIZE
from orderloom.llm.tokenizing import Encoder
from orderloom.operators.skew import join_skewed, sort_with_salt, get_task_count
from orderloom.sinks.files import qualify_path

MAGIC = b"PFORIDS1"
TOKENS_PER_READ = 1 << 19

_FOOTER_FORMAT = "<QQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENTS_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_TOKENS_SCHEMA = "doc_id bigint, start bigint, ids binary"


class _TokenFileWriter:
    """Buffer token IDs and append them to a file in whole blocks."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.stream, self.percentile = stream, percentile
        self.n_tokens = 0
        self.block_bounds = [np.zeros(1, np.int64)]
        self.waiting = np.empty(0, np.uint32)

    def append(self, ids: np.ndarray) -> None:
        self.n_tokens += len(ids)
        ids = np.concatenate([self.waiting, ids])
        full_blocks, self.waiting = np.split(ids, [len(ids) // BLOCK_SIZE * BLOCK_SIZE])
        self._write(full_blocks)

    def finish(self) -> None:
        self._write(self.waiting)
        block_offsets = np.concatenate(self.block_bounds).astype("<u8")
        self.stream.write(
            block_offsets.tobytes()
            + struct.pack(_FOOTER_FORMAT, self.n_tokens, block_offsets[-1], MAGIC)
        )

    def _write(self, ids: np.ndarray) -> None:
        if len(ids):
            data, block_offsets = patched_blocks.encode(ids, self.percentile)
            self.stream.write(data)
            self.block_bounds.append(self.block_bounds[-1][-1] + block_offsets[1:])


def read_ids(file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
    """Read ``count`` token IDs (at least one) starting at ``offset``, fetching only the blocks that contain them."""
    n_tokens, index_offset, magic = struct.unpack(
        _FOOTER_FORMAT, file.read_at(_FOOTER_BYTES, file.size() - _FOOTER_BYTES)
    )
    if magic != MAGIC or not 0 <= offset < offset + count <= n_tokens:
        raise ValueError(
            f"Not a token file that holds ids {offset} to {offset + count}."
        )
    first_block = offset // BLOCK_SIZE
    last_block = (offset + count - 1) // BLOCK_SIZE
    block_offsets = np.frombuffer(
        file.read_at(
            8 * (last_block - first_block + 2), index_offset + 8 * first_block
        ),
        "<i8",
    )
    data = np.frombuffer(
        file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]), np.uint8
    )
    return patched_blocks.decode(data, block_offsets[:-1] - block_offsets[0])[
        offset % BLOCK_SIZE :
    ][:count]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90,
) -> DataFrame:
    """Write each ``text`` as token IDs followed by ``end_id``, in ``doc_id`` order, and return the token index.

    ``output_dir`` must be new. The texts are sorted once, and each task streams its partition to one file.
    ``percentile`` is the percentage of a block's IDs that must fit its bit width without being stored as exceptions.

    Null text is treated as empty and yields only ``end_id``. Null ``doc_id`` values sort last. Rows with a
    duplicate ``doc_id`` are all written, ordered by text hash. Other columns are ignored. Empty input gives
    no token files and an empty index. Texts are never truncated and must fit in task memory.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("The percentile must lie between 0 and 100.")
    spark = docs.sparkSession
    get_encoder = broadcast_per_worker(spark, Encoder(tokenizer_path, end_id))
    schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)
    token_dir = qualify_path(spark, f"{output_dir}/tokens")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = get_encoder().encode_batches(batches)
        first_batch = next(encoded_batches, None)
        if first_batch is None:
            return
        file_name, stream = shared_files.create(token_dir, ".ids")
        with stream:
            writer = _TokenFileWriter(stream, percentile)
            for doc_ids, ids, doc_bounds in chain([first_batch], encoded_batches):
                offsets = writer.n_tokens + doc_bounds[:-1]
                writer.append(ids)
                yield build_record_batch(
                    schema,
                    doc_ids,
                    [file_name] * len(doc_ids),
                    offsets,
                    np.diff(doc_bounds),
                )
            writer.finish()

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")
    )
    sorted_df = sort_with_salt(texts_df, F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_df.mapInArrow(write_partition, _DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents"
    )
    # File names start with the partition ID, which gives their order. The global window sees only one row per task.
    sizes_df = (
        spark.read.parquet(f"{output_dir}/documents")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("size"))
    )
    first_token_sql = (
        "sum(size) OVER (ORDER BY length(file), file) - size AS first_token"
    )
    sizes_df.selectExpr("file", first_token_sql).write.parquet(f"{output_dir}/files")
    return read_token_index(spark, output_dir)


def read_token_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` in the token stream, ``n_tokens``, ``file`` and ``offset``."""
    documents_df, files_df = (
        spark.read.parquet(f"{input_dir}/{name}") for name in ("documents", "files")
    )
    joined_df = join_skewed(documents_df, files_df, ["file"], "inner")
    return joined_df.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "file", "offset"
    )


def read_token_files(index_df: DataFrame, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32) for any rows from ``read_token_index``."""
    spark = index_df.sparkSession
    schema = ddl_to_arrow_schema(_TOKENS_SCHEMA)
    token_dir = qualify_path(spark, f"{input_dir}/tokens")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, counts = (
                np.asarray(batch[name]) for name in ("file", "offset", "n_tokens")
            )
            is_run_boundary = (files[1:] != files[:-1]) | (
                offsets[1:] != (offsets + counts)[:-1]
            )
            for run in np.split(
                np.arange(len(batch)), np.flatnonzero(is_run_boundary) + 1
            ):
                with shared_files.open_random_access(token_dir, files[run[0]]) as file:
                    for indices in (
                        run[chunk]
                        for chunk in chunk_by_weight(counts[run], TOKENS_PER_READ)
                    ):
                        doc_bounds = lengths_to_offsets(counts[indices])
                        ids = cut(
                            read_ids(file, offsets[indices[0]], doc_bounds[-1]),
                            doc_bounds,
                        )
                        yield build_record_batch(
                            schema,
                            batch["doc_id"].take(indices),
                            batch["start"].take(indices),
                            ids,
                        )

    selected_df = index_df.select("doc_id", "start", "n_tokens", "file", "offset")
    return (
        selected_df.repartitionByRange(get_task_count(spark), "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, _TOKENS_SCHEMA)
    )
