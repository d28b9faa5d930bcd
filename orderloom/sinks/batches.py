"""Append-only Parquet tables with one partition per batch.

Tables in a group are stored at ``<group>/batch=7/<table>``. Each batch is written to a staging directory
and committed with a rename, so its tables become visible together and ``<group>/batch=*/<table>`` is safe to read.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sinks.files import (
    exists,
    glob,
    get_history_dir,
    get_last_glob_match,
    move_path,
    read_parquet,
    generate_unique_name,
)


@dataclass(frozen=True)
class BatchedTable:
    """An append-only table in a table group. ``path`` has the form ``<group directory>/<table name>``."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def pattern(self) -> str:
        """Glob pattern matching the table's directories in all committed batches."""
        group_dir, table_name = posixpath.split(self.path)
        return f"{group_dir}/batch=*/{table_name}"

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return read_parquet(
            self.spark,
            self.schema,
            [self.pattern] if get_last_glob_match(self.spark, self.pattern) else [],
        )

    def read_stream(self, max_bytes_per_trigger: int) -> DataFrame:
        """Read the table as a stream that receives each row once, after its batch is committed."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        return reader.parquet(self.pattern, recursiveFileLookup=True)

    def write(self, df: DataFrame, staging_dir: str) -> DataFrame:
        """Write the table's columns from ``df`` to a batch opened by ``BatchLog.adding`` and return the written rows."""
        path = f"{staging_dir}/{posixpath.basename(self.path)}"
        df.select(*StructType.fromDDL(self.schema).names).write.parquet(path)
        return read_parquet(self.spark, self.schema, [path])


@dataclass(frozen=True)
class BatchLog:
    """The committed batches of a table group. Supports only one writer at a time."""

    spark: SparkSession
    path: str

    def __len__(self) -> int:
        return len(glob(self.spark, f"{self.path}/batch=*"))

    def __contains__(self, number: int) -> bool:
        return exists(self.spark, f"{self.path}/batch={number}")

    @contextmanager
    def adding(self, number: int) -> Iterator[str]:
        """Yield a staging directory for a batch and commit it on success. A failed batch is never visible to readers."""
        staging_dir = (
            f"{get_history_dir(self.path)}/{generate_unique_name()}-unfinished"
        )
        yield staging_dir
        move_path(self.spark, staging_dir, f"{self.path}/batch={number}")
