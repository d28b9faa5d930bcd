"""Tests for table storage and the shared scratch directory."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from orderloom import workspace
from orderloom.sinks.table import Table

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("key",))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def make_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_shared_dir(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_session_without_checkpoint_dir("yarn"))
