"""Binary file I/O for tasks, on storage shared by all executors."""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def create(dir_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file under ``dir_uri`` and return its name and output stream.

    The name is unique to this task attempt, so a retry never overwrites another attempt's file.
    A file is part of the output only once an index committed by Spark references it.
    """
    filesystem, path = _resolve_filesystem(dir_uri)
    filesystem.create_dir(path)
    file_name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return file_name, filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    )


def open_random_access(dir_uri: str, file_name: str) -> pa.NativeFile:
    """Open a file for byte-range reads."""
    filesystem, path = _resolve_filesystem(dir_uri)
    return filesystem.open_input_file(f"{path}/{file_name}")
