"""Tests for rebuilding tables from word positions and auditing model replies against their source data."""

import json
import re
from collections import Counter

from orderloom.operators.layout_tables import table_rows
from orderloom.operators.reply_audit import audit_replies
from orderloom.plans.extract import rebuild_layout_tables
from orderloom.plans.model_repair import audit_model_replies
from orderloom.plans.table_lines import build_triaged_rows
from orderloom.schemas import CELLS_SCHEMA, INPUT_TABLES
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from tests.awkward import NOON, COLUMN_HEADERS
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.plain.rows import index_rows_by
from tests.plain.stages import ReferenceStages
from tests.plain.values import WHITESPACE

PRINTED_PAGE = """
Order for Blue Heron Inn
No    Item            Qty     Note
1     dried tofu      12
2     duck                    half now
      pickled plum    3
3     rice
4     tea             40
Page 1
"""


def test_detects_columns_at_any_resolution_and_preserves_empty_cells(spark):
    words = [
        (
            scale,
            1,
            100 * y + word.start(),
            word[0],
            *(scale * coord for coord in (word.start(), 5 * y, word.end(), 5 * y + 1)),
        )
        for scale in (10, 300)
        for y, line in enumerate(PRINTED_PAGE.split("\n"))
        for word in re.finditer(r"\S+ ?", line)
    ]
    boxes_df = spark.createDataFrame(
        words, ["doc_id", "page_no", "word_pos", "spaced", "x0", "y0", "x2", "y2"]
    )
    rows_df = table_rows(
        boxes_df.selectExpr("*", "trim(spaced) AS word", "y0 AS center_y")
    )
    assert [row.cells for row in sorted(rows_df.collect())] == 2 * [
        ["No", "Item", "Qty", "Note"],
        ["1", "dried tofu", "12", None],
        ["2", "duck", None, "half now"],
        [None, "pickled plum", "3", None],
        ["3", "rice", None, None],
        ["4", "tea", "40", None],
    ]


def test_rebuilt_tables_match_ocr_tables_and_are_valid_downstream_input(
    spark, data_dir, tmp_path
):
    def normalize_row(row):
        return (
            row["doc_id"],
            row["page_no"],
            *(cell and re.sub(f"[,{WHITESPACE}]", "", cell) for cell in row["cells"]),
        )

    input_path = str(data_dir / "sf0.01")
    reference = ReferenceStages(input_path)
    rows = collect_as_dicts(rebuild_layout_tables(spark, input_path, str(tmp_path)))
    lines = index_rows_by(reference.layout_text_lines, "doc_id", "page_no", "line_pos")
    page_keys = {key[:2] for key in lines}
    ocr_rows = [
        normalize_row(row)
        for row in reference.html_table_rows
        if any(row["cells"]) and normalize_row(row)[:2] in page_keys
    ]
    for row in rows:
        raw_line = lines[row["doc_id"], row["page_no"], row["line_pos"]]["raw"]
        assert Counter(" ".join(filter(None, row["cells"])).split(" ")) == Counter(
            raw_line.split(" ")
        )
        assert row["confirmed"] == (
            normalize_row(row) in ocr_rows
            if normalize_row(row)[:2] in {ocr_row[:2] for ocr_row in ocr_rows}
            else None
        )
    confirmed_counts = Counter(row["confirmed"] for row in rows)
    rebuilt_rows = set(map(normalize_row, rows))
    rows_with_nulls = [row for row in ocr_rows if None in row]
    assert len(ocr_rows) >= 200 and confirmed_counts[True] >= 0.85 * (
        confirmed_counts[True] + confirmed_counts[False]
    )
    assert sum(row in rebuilt_rows for row in ocr_rows) >= 0.85 * len(ocr_rows)
    assert sum(row in rebuilt_rows for row in rows_with_nulls) >= 0.5 * len(
        rows_with_nulls
    )

    saved_df = Outputs(spark, str(tmp_path))["extract/layout_rows"].read()
    valid_df = build_triaged_rows(
        Inputs(spark, input_path).using(raw_rows=saved_df)
    ).where("row_class = 'valid'")
    assert saved_df.count() == len(rows) and valid_df.count() > len(rows) / 3


def test_audit_applies_task_specific_faithfulness_rules(spark):
    # The replies are synthetic.
    cells = ["1", " 光鴨", "N001020", "5", None, "5", "25"]
    aligned_row = dict(
        zip(
            COLUMN_HEADERS,
            ["1", "N001020", "光鴨\N{IDEOGRAPHIC SPACE}", 5, "", 5, "25"],
        )
    )
    cases = [
        (1, "realign", [aligned_row], ("faithful", 0, 0)),
        (1, "realign", aligned_row | {"數量": 6, "單價": 6}, ("unfaithful", 2, 2)),
        (
            1,
            "fill",
            dict(zip(COLUMN_HEADERS, cells)) | {"單位": "斤"},
            ("faithful", 0, 0),
        ),
        (1, "fill", aligned_row, ("unfaithful", 0, 2)),
        (1, "fill", [aligned_row], ("unusable", None, None)),
        (
            1,
            "goods",
            [{"數量": "3×4", "品名": "豆乾"}, 7, {"小計": 90, "單價": "斤9"}],
            ("unfaithful", 1, 0),
        ),
        (1, "goods", [], ("faithful", 0, 0)),
        (2, "goods", [{"數量": 1}], ("no_source", None, None)),
        (
            1,
            "header",
            {"customer_name": "甲", "order_date": 2025, "status": "pending"},
            ("faithful", 0, 0),
        ),
        (1, "header", {"customer_name": "豆干"}, ("unfaithful", 1, 0)),
        (2, "realign", aligned_row, ("no_source", None, None)),
        (1, "translate", aligned_row, ("unusable", None, None)),
    ]
    reply_rows = [
        (i, doc_id, task, 1, 1, json.dumps(reply), None, NOON)
        for i, (doc_id, task, reply, _) in enumerate(cases)
    ]
    audited_df = audit_replies(
        spark.createDataFrame(reply_rows, INPUT_TABLES["model_replies"].schema),
        spark.createDataFrame(
            [(1, 1, 1, *cells)],
            f"doc_id bigint, row_pos int, sub_pos int, {CELLS_SCHEMA}",
        ),
        spark.createDataFrame(
            [(1, 1, "豆干3×4斤"), (1, 9000, "90"), (2, 1, " ")],
            INPUT_TABLES["text_lines"].schema,
        ),
        spark.createDataFrame(
            [(1, 1, "甲餐廳")], "doc_id bigint, save_no int, field_value string"
        ),
    )
    assert [
        (row.verdict, row.invented, row.lost) for row in sorted(audited_df.collect())
    ] == [case[3] for case in cases]


def test_every_reply_is_written_to_faithful_or_rejects_table(
    spark, input_dir, expected, tmp_path
):
    audit_model_replies(spark, input_dir, str(tmp_path))
    for name, is_faithful in (
        ("model/faithful_replies", True),
        ("rejects/replies", False),
    ):
        replies = [
            row
            for row in expected.audit_model_replies
            if (row["verdict"] == "faithful") == is_faithful
        ]
        assert_same_rows(
            collect_as_dicts(Outputs(spark, str(tmp_path))[name].read()),
            replies,
            ignoring=["replied_at"],
        )
