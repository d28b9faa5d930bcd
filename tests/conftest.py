"""Shared fixtures: a Spark session and a small input dataset with edge-case rows."""

import os
from pathlib import Path

import duckdb
import pytest

from orderloom.plans import sql
from orderloom.schemas import INPUT_TABLES
from orderloom.session import build_session
from tests import awkward
from tests.plain.jobs import ReferenceJobs

# Tests read stage-level metrics from the event log. These events are unused and would bloat it.
EXCLUDED_LOG_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LOG_EVENTS),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def input_dir(data_dir, tmp_path_factory):
    """Return the path to a copy of the smallest dataset with edge-case rows added and row order randomized."""
    return awkward.write_edge_case_inputs(
        data_dir / "sf0.001", tmp_path_factory.mktemp("inputs")
    )


@pytest.fixture(scope="session")
def expected(input_dir):
    return ReferenceJobs(input_dir)


@pytest.fixture(scope="session")
def sql_rows(input_dir):
    """Return a function that runs a named library SQL statement on ``input_dir`` in DuckDB and returns its rows."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return (
        lambda name: connection.sql(sql.build_statement(name))
        .to_arrow_table()
        .to_pylist()
    )
