"""Read a directory of document files into a DataFrame.

Spark's built-in file source skips empty files and names that start with a dot or an underscore, which
many cameras produce. Every upload must be reported, so files are listed and read directly in Spark tasks.
"""

import errno
import os
import re
import stat
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.paths import file_extension, file_stem
from orderloom.operators.skew import spread
from orderloom.sinks.files import qualify_path
from orderloom.workspace import materialize

NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 2**20

_FILE_NAME_SCHEMA = "name string, name_bytes binary"
_FILE_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path to an Arrow file system and path, translating ``file:`` and ``s3a:`` schemes."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path.removeprefix("file:")))


def _build_name_columns(names: Iterable[str]) -> dict[str, list]:
    """Build the ``name`` column, with non-UTF-8 bytes escaped for display, and the raw ``name_bytes`` column."""
    encoded_names = list(map(os.fsencode, names))
    return {
        "name": [name.decode(errors="backslashreplace") for name in encoded_names],
        "name_bytes": encoded_names,
    }


def _iter_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (
        os.fsdecode(name)
        for batch in batches
        for name in batch["name_bytes"].to_pylist()
    )


def _is_symlink_cycle(link_path: str) -> bool:
    """Return whether a symlink points to one of its own ancestors, which would cause infinite recursion."""
    return any(ancestor.samefile(link_path) for ancestor in Path(link_path).parents)


def _iter_dir_entries(filesystem: fs.FileSystem, directory: str) -> Iterator[str]:
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            for entry in entries:
                if not (entry.is_symlink() and os.path.isdir(entry)):
                    yield entry.name + "/" * entry.is_dir(follow_symlinks=False)
                elif not _is_symlink_cycle(entry.path):
                    yield f"{entry.name}/"
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(directory))
        yield from (
            entry.base_name + "/" * (entry.type == fs.FileType.Directory)
            for entry in file_infos
        )


def iter_name_batches(
    root: str, prefix: str = "", batch_size: int = NAMES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield batches of entry names from the subdirectory ``prefix`` of ``root``. Directory names end in a slash.

    Local and mounted directories are listed lazily, so memory use stays bounded. Arrow has no lazy
    listing for other file systems and fetches all of a directory's entries at once.
    """
    filesystem, path = resolve_arrow_path(root)
    for names in batched(_iter_dir_entries(filesystem, f"{path}/{prefix}"), batch_size):
        yield pa.record_batch(_build_name_columns(prefix + name for name in names))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list files, returning each ``name`` relative to ``directory`` and its raw ``name_bytes``.

    Non-UTF-8 bytes, such as those in Big5 names, are escaped in ``name``. Symlinks are followed unless they form a cycle.

    Subdirectories are listed in parallel, each by a single task running ``iter_name_batches``. For many millions of
    files in an object store, split them across several prefixes or pass the store's inventory to ``read_documents``.
    """
    root = qualify_path(spark, directory)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in _iter_file_names(batches):
            yield from iter_name_batches(root, prefix)

    is_dir = F.col("name").endswith("/")
    pending_dirs_df = spark.range(1, numPartitions=1).select(
        F.lit(b"").alias("name_bytes")
    )
    listings_by_depth = []
    while True:
        listings_by_depth.append(
            materialize(pending_dirs_df.mapInArrow(list_directories, _FILE_NAME_SCHEMA))
        )
        if listings_by_depth[-1].where(is_dir).isEmpty():
            return reduce(DataFrame.union, listings_by_depth).where(~is_dir)
        pending_dirs_df = spread(listings_by_depth[-1].where(is_dir), "name")


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Read a file, or return None if it is missing or not a regular file. Other errors propagate so Spark retries the task."""
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            return (
                Path(path).read_bytes() if stat.S_ISREG(os.stat(path).st_mode) else None
            )
        with filesystem.open_input_file(path) as file:
            return file.read()
    except OSError as error:
        if error.errno in _FILE_NOT_FOUND_ERRNOS:
            return None
        raise


def iter_content_batches(
    root: str, names: Iterable[str], size_bytes: int = BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield the named files under ``root`` with their ``content``, flushing a batch once it reaches ``size_bytes``."""
    filesystem, path = resolve_arrow_path(root)
    for name_batch in batched(names, NAMES_PER_BATCH):
        contents, buffered_bytes = [], 0
        for end, name in enumerate(name_batch, 1):
            contents.append(_read_file_bytes(filesystem, f"{path}/{name}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= size_bytes or end == len(name_batch):
                columns = _build_name_columns(name_batch[end - len(contents) : end])
                yield pa.record_batch(
                    columns | {"content": pa.array(contents, pa.binary())}
                )
                contents, buffered_bytes = [], 0


def read_documents(manifest_df: DataFrame, directory: str) -> DataFrame:
    """Read each manifest ``name`` under ``directory`` as ``doc_id, path, extension, size_bytes, checksum, content``.

    ``doc_id`` is the file stem if it is an integer, and otherwise a hash of the name. If the manifest has
    ``name_bytes``, as returned by ``list_files``, that column is used to open the files. Null names are dropped.

    Files deleted since listing, broken symlinks and pipes produce a row with null size, checksum
    and content, so intake can reject them by name and still ingest the remaining files.
    """
    root = qualify_path(manifest_df.sparkSession, directory)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_content_batches(root, _iter_file_names(batches))

    name_bytes = F.col(
        "name_bytes" if "name_bytes" in manifest_df.columns else "name"
    ).cast("binary")
    names_df = manifest_df.select("name", name_bytes.alias("name_bytes")).dropna()
    files_df = spread(names_df, "name").mapInArrow(
        read_files, f"{_FILE_NAME_SCHEMA}, content binary"
    )
    stem = file_stem("name")
    numeric_id = F.when(stem.rlike(r"\A-?\d+\z"), stem.try_cast("bigint"))
    return files_df.select(
        F.coalesce(numeric_id, F.xxhash64("name_bytes")).alias("doc_id"),
        F.concat(F.lit(f"{root}/"), "name").alias("path"),
        file_extension("name").alias("extension"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("checksum"),
        "content",
    )


def scan_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read every file under ``directory`` with ``read_documents``."""
    return read_documents(list_files(spark, directory), directory)
