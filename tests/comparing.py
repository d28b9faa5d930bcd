"""Helpers for inspecting plans and metrics, and for order-insensitive row comparison with float tolerance."""

import contextlib
import io
import json
import math
import time
import uuid
from pathlib import Path


def collect_as_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def _read_new_events(spark, log_file):
    """Return the unread events in ``log_file``. Events are logged in order, so a marker job signals the end."""
    marker, text = uuid.uuid4().hex, ""
    spark.sparkContext.setLocalProperty("tests.mark", marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setLocalProperty("tests.mark", None)
    deadline = time.monotonic() + 120
    while marker not in (text := text + log_file.read()):
        assert time.monotonic() < deadline, "the event log has stalled"
        time.sleep(0.05)
    return text.partition(marker)[0].split("\n")[:-1]


def sum_stage_metrics(spark, action, *metric_names):
    """Sum each named metric over the stages that Spark runs for ``action``, using the event log."""
    [path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    with path.open(encoding="latin-1") as log_file:
        log_file.seek(0, io.SEEK_END)
        _read_new_events(spark, log_file)
        action()
        events = _read_new_events(spark, log_file)
    stages = (
        json.loads(line)
        for line in events
        if line.startswith('{"Event":"SparkListenerStageCompleted"')
    )
    metrics = [
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    ]
    return tuple(
        sum(
            metric["Value"]
            for metric in metrics
            if metric.get("Name") == f"internal.metrics.{name}"
        )
        for name in metric_names
    )


def count_io_rows(spark, action):
    """Return the numbers of rows read from and written to files while ``action`` runs."""
    return sum_stage_metrics(
        spark, action, "input.recordsRead", "output.recordsWritten"
    )


def count_shuffled_rows(spark, action):
    """Return the number of rows shuffled while ``action`` runs."""
    return sum_stage_metrics(spark, action, "shuffle.write.recordsWritten")[0]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_values_equal(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return type(a) is type(b) and a == b


def _sort_key(row):
    return repr(
        [value for value in row.values() if not isinstance(value, float | list)]
    ), repr(row)


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that both lists contain the same rows in any order, comparing only the columns of ``actual``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = [column for row in actual[:1] for column in row if column not in ignoring]
    sorted_lists = (
        sorted(
            ({column: row[column] for column in columns} for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(*sorted_lists) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\ninstead of\n{mismatches[0][1]}"
