"""Reconstruct a page's goods table from word positions and cross-check it against other rows.

Cells are assumed to be left-aligned. Words that follow a gap and share a left edge across many lines
mark a column. Distances are measured in word heights, so results are independent of scan resolution.
Each page arrives as a single row, which bounds the window partition size; all steps share one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.layout import LINE_GAP_PIXELS, with_line_positions

# Gap thresholds in word heights: a narrow gap may separate two cells, and a wide gap always does.
NARROW_GAP, WIDE_GAP = 0.5, 3.0
# Words are aligned if their left edges are at most this many word heights apart.
ALIGNMENT_TOLERANCE = 0.4
# Minimum cell count for a table's first and last rows, which excludes header fields and footers.
MIN_CELLS_PER_ROW = 3

_PAGE_KEY = ["doc_id", "page_no"]


def _page_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*_PAGE_KEY, *extra_keys)


def _trim_to_table_range(rows: DataFrame, is_table_row: Column) -> DataFrame:
    """Keep each page's lines from the first to the last matching ``is_table_row``, including sparse ones between."""
    first_pos, last_pos = (
        agg_func(F.when(is_table_row, F.col("line_pos"))).over(_page_window())
        for agg_func in (F.min, F.max)
    )
    return (
        rows.withColumn("inside", F.col("line_pos").between(first_pos, last_pos))
        .where("inside")
        .drop("inside")
    )


def _get_table_words(words: DataFrame) -> DataFrame:
    """Return candidate table words with their ``left`` edge and the preceding ``gap`` in word heights."""
    with_geometry = words.withColumns(
        {
            "left": F.least("x0", "x2").cast("bigint"),
            "height": F.greatest(
                F.avg(F.abs(F.col("y2").cast("bigint") - F.col("y0"))).over(
                    _page_window()
                ),
                F.lit(1),
            ),
        }
    )
    preceding_window = (
        _page_window("line_pos")
        .orderBy("left", "word_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = with_geometry.withColumn(
        "gap",
        (F.col("left") - F.max(F.greatest("x0", "x2")).over(preceding_window))
        / F.col("height"),
    )
    with_cell_starts = with_gaps.withColumn(
        "opens", F.coalesce(F.col("gap") >= NARROW_GAP, F.lit(True))
    )
    with_cell_counts = with_cell_starts.withColumn(
        "openings", F.count_if("opens").over(_page_window("line_pos"))
    )
    return _trim_to_table_range(
        with_cell_counts, F.col("openings") >= MIN_CELLS_PER_ROW
    )


def _assign_columns(words: DataFrame) -> DataFrame:
    """Add each word's 1-based ``column`` index.

    Words are clustered by left edge (``stack``). A cluster starts a column if its ``support``, the number
    of cells it starts, is more than half the page's maximum. Since a column may be nearly empty, a cluster
    also qualifies if all its words start a cell and at least one follows a wide gap.
    """
    left_to_right_window = _page_window().orderBy("left")
    cluster_window = _page_window("stack")
    is_new_cluster = F.col("left") - F.lag("left").over(
        left_to_right_window
    ) > ALIGNMENT_TOLERANCE * F.col("height")
    clustered = words.withColumn("shifts", is_new_cluster).withColumn(
        "stack", F.count_if("shifts").over(left_to_right_window)
    )
    with_cluster_stats = clustered.withColumns(
        {
            "support": F.count_if("opens").over(cluster_window),
            "stands_apart": F.bool_and("opens").over(cluster_window)
            & (F.max("gap").over(cluster_window) >= WIDE_GAP),
        }
    )
    has_enough_support = 2 * F.col("support") > F.max("support").over(_page_window())
    column_start = F.when(
        has_enough_support | F.expr("stack = 0 OR stands_apart"), F.col("stack")
    )
    with_column_starts = with_cluster_stats.withColumn(
        "start", column_start
    ).withColumn("start", F.max("start").over(left_to_right_window))
    return with_column_starts.withColumn(
        "column", F.dense_rank().over(_page_window().orderBy("start"))
    )


def table_rows(words: DataFrame, line_gap: int = LINE_GAP_PIXELS) -> DataFrame:
    """Extract table rows as ``raw_rows`` with their ``line_pos``. Each page yields at most one table.

    ``words`` is the output of ``extract_word_boxes``. Every word in a table row is assigned to exactly one
    of its ``cells``, and empty cells are null.
    """
    assigned_words = _assign_columns(
        _get_table_words(with_line_positions(words, line_gap))
    )
    cell_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("left", "word_pos", "word")))["word"], " "
    )
    cells = assigned_words.groupBy(*_PAGE_KEY, "line_pos", "column").agg(
        cell_text.alias("text")
    )
    lines = cells.groupBy(*_PAGE_KEY, "line_pos").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("filled"),
        F.max("column").alias("width"),
    )
    rows = _trim_to_table_range(
        lines, F.size("filled") >= MIN_CELLS_PER_ROW
    ).withColumns(
        {
            "width": F.max("width").over(_page_window()),
            "row_no": F.row_number().over(_page_window().orderBy("line_pos")),
        }
    )
    cells_sql = (
        "transform(sequence(1, width), at -> try_element_at(filled, at)) AS cells"
    )
    return rows.selectExpr(*_PAGE_KEY, "line_pos", "1 AS table_no", "row_no", cells_sql)


def confirm_rows(rows: DataFrame, reference_rows: DataFrame) -> DataFrame:
    """Add ``confirmed``: whether a reference row on the same page has equal cells, ignoring commas and whitespace.

    The flag is null on pages where ``reference_rows`` has no row with a non-null cell.
    """
    normalized_cells = F.transform(
        "cells", lambda cell: F.regexp_replace(cell, r"[,\p{IsWhite_Space}]", "")
    )
    reference_keys = (
        reference_rows.where("array_max(cells) IS NOT NULL")
        .select(*_PAGE_KEY, normalized_cells.alias("bare"))
        .distinct()
    )
    return (
        rows.withColumn("bare", normalized_cells)
        .join(
            reference_keys.withColumn("agrees", F.lit(True)),
            [*_PAGE_KEY, "bare"],
            "left",
        )
        .join(
            reference_keys.select(
                *_PAGE_KEY, F.lit(False).alias("otherwise")
            ).distinct(),
            _PAGE_KEY,
            "left",
        )
        .select(*rows.columns, F.coalesce("agrees", "otherwise").alias("confirmed"))
    )
