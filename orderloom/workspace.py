"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.sinks.files import delete_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("short_lived")


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="orderloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``new_scratch_path`` allocated within this context."""
    token = _scoped_scratch_dirs.set(scratch_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_paths:
            delete_dir(spark, path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table once and read it back, using the ``spark`` session if given.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
