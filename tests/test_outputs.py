"""Tests for the outputs that jobs write and their idempotency on reruns."""

import csv
import io
import itertools
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from orderloom.operators.orders import attach_order_items
from orderloom.plans import (
    catalogs,
    cells,
    documents,
    headers,
    load,
    match,
    review,
    table_lines,
)
from orderloom.plans.intake import upload_intake
from orderloom.sinks import batches
from orderloom.sinks.outputs import Outputs
from tests import awkward
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.plain import cleaning
from tests.plain.rows import count, group_rows_by, sort_rows_by


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def stored(outputs, name):
    return collect_as_dicts(outputs[name].read())


def list_data_files(outputs, name):
    """List all data files of the named output, including those outside its current version."""
    return sorted(Path(outputs.path(name)).rglob("part-*"))


def read_orders_json(outputs):
    return [
        json.loads(line)
        for path in list_data_files(outputs, "exports/orders_json")
        for line in path.read_bytes().splitlines()
    ]


def test_process_documents_writes_all_outputs_idempotently(
    spark, input_dir, expected, outputs
):
    for _ in range(2):
        assert_same_rows(
            collect_as_dicts(
                documents.process_documents(spark, input_dir, outputs.folder)
            ),
            expected.process_documents,
        )

    assert_same_rows(
        read_orders_json(outputs), expected.stream_order_exports, ignoring=["file_stem"]
    )
    assert_same_rows(
        stored(outputs, "rejects/uploads"),
        [row for row in expected.upload_intake if row["reason"]],
    )

    pdf_orders = group_rows_by(expected.pdf_to_orders, "doc_id")
    rejected_rows = [
        row
        for row in cleaning.standardize_rows(expected.html_table_rows)
        if row["reason"] and row["doc_id"] in pdf_orders
    ]
    assert_same_rows(
        stored(outputs, "rejects/rows"), rejected_rows, ignoring=["stage", "sub_pos"]
    )

    items_by_route = group_rows_by(expected.process_documents, "route")
    notices = stored(outputs, "review/item_notices")
    assert_same_rows(notices, items_by_route["review"], ignoring=["message"])
    for notice in notices:
        assert all(
            str(notice[c]) in notice["message"]
            for c in ("doc_id", "idx", "original_input")
            if notice[c] is not None
        )

    csv_rows = []
    for path in list_data_files(outputs, "exports/matched_csv"):
        assert path.read_bytes().startswith(
            b"\xef\xbb\xbfproduct_id,matched_name,original_input,quantity,match_score,idx,"
        )
        csv_rows += csv.DictReader(
            io.StringIO(path.read_bytes().decode("utf-8-sig"), newline="")
        )
    assert [
        (int(row["doc_id"]), int(row["idx"]), row["original_input"]) for row in csv_rows
    ] == [
        (item["doc_id"], item["idx"], item["original_input"])
        for item in sort_rows_by(items_by_route["matched"], "doc_id", "idx")
    ]


def test_special_characters_round_trip_through_python_csv_reader(
    spark, input_dir, outputs
):
    load.write_matched_csv(spark, input_dir, outputs.folder)
    buffers = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in list_data_files(outputs, "exports/matched_csv")
    ]
    assert awkward.SPECIAL_CHARS_NAME in {
        row["matched_name"] for buffer in buffers for row in csv.DictReader(buffer)
    }


def test_exported_json_contains_all_fields(spark, input_dir, expected, outputs):
    rows = load.write_orders_json(spark, input_dir, outputs.folder).collect()
    fields = [
        "doc_id",
        "file_stem",
        "mode",
        "prices",
        "customer_name",
        "order_date",
        "status",
        "items",
    ]
    assert all(list(order) == fields for order in read_orders_json(outputs))
    assert_same_rows(
        [json.loads(row.order_json) for row in rows], expected.write_orders_json
    )
