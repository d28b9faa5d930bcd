"""Tests that no job drops rows from HTML tables with very large row or column spans."""

import shutil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from orderloom.functions.html import parse_table_runs
from orderloom.operators import pages
from orderloom.plans import resume
from orderloom.schemas import INPUT_TABLES
from orderloom.sinks.outputs import Outputs
from tests import awkward

HEADER_ROW_HTML = "<tr><td>" + "<td>".join(awkward.COLUMN_HEADERS)
CELLS = ["1", "N001020", "光鴨", "2", "斤", "5", "10"]
DATA_ROW_HTML = "<tr><td>" + "<td>".join(CELLS)
WIDE_TABLE_HTML = (
    f"{HEADER_ROW_HTML}{DATA_ROW_HTML}{DATA_ROW_HTML}<tr><td colspan=999995>x"
)


def make_pages_df(spark, *tables):
    rows = [
        (doc_id, 1, 1, [], [(markup, [])], awkward.NOON)
        for doc_id, markup in enumerate(tables)
    ]
    return spark.createDataFrame(rows, INPUT_TABLES["ocr_pages"].schema)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=4),
        max_size=6,
    )
)
def test_expanded_runs_match_reference_grid(spans):
    markup, grid = "", [{} for _ in spans]
    for y, cells in enumerate(spans):
        markup += "<tr>"
        free_columns = iter([x for x in range(100) if x not in grid[y]])
        for i, (width, height) in enumerate(cells):
            markup += f"<td colspan={width} rowspan={height}>{y}x{i}"
            spanned_cells = {next(free_columns): f"{y}x{i}" for _ in range(width)}
            for row in grid[y : y + height]:
                row.update(spanned_cells)
    expanded = [
        [value for value, width, _ in runs for _ in range(width)]
        for runs in parse_table_runs(markup)
    ]
    assert expanded == [
        [row.get(x) for x in range(max(row, default=-1) + 1)] for row in grid
    ]


def test_parsing_does_not_expand_spans():
    rows = parse_table_runs("<tr><td colspan=1000000000000 rowspan=2>a<tr><td>b")
    assert list(rows) == [[("a", 10**12, 2)], [("a", 10**12, 1), ("b", 1, 1)]]


def test_table_with_over_a_million_cells_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(pages, "RUNS_PER_BATCH", 10)
    rows = (
        pages.html_table_rows(make_pages_df(spark, WIDE_TABLE_HTML))
        .toArrow()
        .sort_by("row_no")
    )
    assert rows["cells"].to_pylist() == [
        list(awkward.COLUMN_HEADERS),
        CELLS,
        CELLS,
        ["x"] * 999_995,
    ]


def test_oversized_row_raises_with_location_or_is_nulled_when_not_strict(spark):
    oversized_df = make_pages_df(
        spark,
        DATA_ROW_HTML,
        f"{DATA_ROW_HTML}<tr><td colspan=999999999999>x{DATA_ROW_HTML}",
    )
    with pytest.raises(PySparkException, match="Document 1, page 1, table 1: row 2"):
        pages.html_table_rows(oversized_df).collect()
    rows = sorted(pages.html_table_rows(oversized_df, strict=False).collect())
    assert [row.cells for row in rows] == [CELLS, CELLS, None, CELLS]


def test_resume_jobs_process_very_large_tables(spark, input_dir, tmp_path):
    height = 143_000
    tall_table_html = (
        HEADER_ROW_HTML
        + "<tr>"
        + "".join(f"<td rowspan={height}>{cell}" for cell in CELLS)
        + "<tr>" * (height - 1)
    )
    make_pages_df(spark, tall_table_html, WIDE_TABLE_HTML).write.parquet(
        f"{tmp_path}/ocr_pages.parquet"
    )
    uploads = [
        (doc_id, awkward.CATALOG, "a.pdf", "application/pdf", b"%PDF", awkward.NOON)
        for doc_id in range(2)
    ]
    spark.createDataFrame(uploads, INPUT_TABLES["uploads"].schema).write.parquet(
        f"{tmp_path}/uploads.parquet"
    )
    for name in ("catalog_rows", "text_variants"):
        shutil.copy(f"{input_dir}/{name}.parquet", tmp_path)
    for name in ("raw_lines", "raw_rows", "text_lines"):
        (tmp_path / f"{name}.parquet").mkdir()
    outputs = Outputs(spark, f"{tmp_path}/outputs")

    result_df = resume.resume_stage(spark, str(tmp_path), outputs.folder)
    assert sorted(result_df.collect()) == [
        (0, "pages", height, 0, 10.0 * height),
        (1, "pages", 0, 0, 0.0),
    ]
    assert resume.blank_orders(spark, str(tmp_path), outputs.folder).collect() == [
        (1, "pdf", "no_lines")
    ]
    # Rows are padded to the widest row in their document, so the wide table's rows are recorded as rejects.
    for name in ("finished/rejected_rows", "rejects/blank_order_rows"):
        rejects_df = outputs[name].read().select("doc_id", "row_pos", "reason")
        assert sorted(rejects_df.collect()) == [
            (1, row_pos, "wrong_width") for row_pos in (2, 3, 4)
        ]
