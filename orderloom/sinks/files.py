"""File and path utilities built on the Hadoop file systems that Spark is configured with."""

import posixpath
import uuid
from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob`` match, or None, without fetching the other matches from the JVM."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet directories with exactly the columns of ``schema``. Return an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{path}.{generate_unique_name()}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move_path(spark, temp_path, path)


def generate_unique_name() -> str:
    """Return a unique name made of a UTC timestamp and a UUID."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_history_dir(path: str) -> str:
    """Return the directory for a path's archived and staged data, under a ``_history`` sibling that Spark ignores."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_history", name)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. The target must not already exist."""
    (filesystem, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current run."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)
