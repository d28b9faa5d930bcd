"""Tests that compare each batch job that has an exact result with its Python and SQL reference implementations."""

import functools
import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.cli import BATCH_JOBS
from orderloom.operators import cleaning
from orderloom.plans import sql
from orderloom.plans.table_lines import build_named_rows
from orderloom.schemas import INPUT_TABLES
from orderloom.sources.inputs import Inputs
from tests.comparing import assert_same_rows, get_physical_plan, collect_as_dicts
from tests.plain.jobs import ReferenceJobs

FREE_TEXT_COLUMNS = ("order_json", "message")
JOBS_WITH_REFERENCE = sorted(
    name for name in BATCH_JOBS if hasattr(ReferenceJobs, name)
)
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@pytest.fixture(scope="module")
def run(request, spark, input_dir):
    """Yield a function returning a job's rows, physical plan and schema. Selected jobs run once, in a thread pool."""

    def run_job(name):
        result_df = BATCH_JOBS[name](spark, input_dir)
        return collect_as_dicts(result_df), result_df

    def get_job_result(name):
        rows, result_df = submit_job(name).result()
        return (
            rows,
            get_physical_plan(result_df),
            ", ".join(map(" ".join, result_df.dtypes)),
        )

    pool = ThreadPoolExecutor(4)
    submit_job = functools.cache(functools.partial(pool.submit, run_job))
    for test in request.session.items:
        if (
            test.module is request.module
            and "run" in test.fixturenames
            and hasattr(test, "callspec")
        ):
            submit_job(test.callspec.params["name"])
    yield get_job_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_python_reference(run, expected, name):
    rows, plan, _ = run(name)
    assert rows, "the inputs should give this job something to return"
    assert_same_rows(rows, getattr(expected, name), ignoring=FREE_TEXT_COLUMNS)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize("name", sorted({*JOBS_WITH_REFERENCE, *RESULT_COLUMNS}))
def test_job_returns_declared_schema(run, name):
    assert run(name)[2] == RESULT_COLUMNS[name]


@pytest.mark.parametrize(
    "name", [name for name in sql.QUERY_NAMES if name in BATCH_JOBS]
)
def test_job_matches_sql_reference(run, sql_rows, name):
    rows, expected_rows = run(name)[0], sql_rows(name)
    assert list(rows[0]) == list(expected_rows[0])
    assert_same_rows(rows, expected_rows)


def test_scans_prune_unused_columns(run):
    assert not re.search(
        r"\b(line_no|unit|unit_price|saved_at)#", run("order_totals")[1]
    )
    assert not re.search(r"\bcontent#", run("repair_load_daily")[1])


def test_valid_rows_skip_repair_steps(spark, input_dir, expected, monkeypatch):
    inputs = Inputs(spark, input_dir)
    captured_dfs = []
    monkeypatch.setattr(
        cleaning,
        "realign_rows",
        lambda rows, variants: captured_dfs.append(rows) or rows,
    )
    tables = (
        inputs.read(name) for name in ("uploads", "catalog_rows", "text_variants")
    )
    cleaning.clean_table_rows(build_named_rows(inputs.read("raw_rows")), *tables)
    assert captured_dfs[0].count() == len(expected.triage_rows) - len(
        expected.rows_valid
    )


def test_explode_items_uses_window_instead_of_collect_list(run):
    assert (
        "collect_list" not in run("explode_items")[1]
        and "Window" in run("explode_items")[1]
    )


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")[:0],
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "process_documents",
        "process_documents_by_model",
        "order_outcomes",
        "orders_from_catalog_files",
        "release_reviewed_orders",
        "resume_stage",
        "rematch_after_catalog_update",
        "review_backlog",
        "confusable_name_clusters",
        "learn_match_confidence",
        "learn_product_matcher",
        "impute_unit_prices",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert BATCH_JOBS[name](spark, empty_dir).isEmpty()


def test_threshold_sweep_returns_all_thresholds_for_empty_input(spark, empty_dir):
    rows = BATCH_JOBS["threshold_sweep"](spark, empty_dir).collect()
    assert sorted(rows) == [(percent, 0, 0, 0, 0) for percent in range(0, 101, 5)]
