"""Flatten OCR page layouts into words and group the words into lines.

Each page arrives as a single row, so per-page window partitions are bounded by the size of that row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import get_block_id, number_rows

LINE_GAP_PIXELS = 15


def extract_word_boxes(layouts: DataFrame) -> DataFrame:
    """Return one row per word, in list order, with two opposite corners and the center of its bounding box.

    OCR engines omit coordinates that are 0. A box with fewer than three points gets null coordinates.
    """
    words_expr = (
        "flatten(array_compact(flatten(array_compact(blocks.paragraphs)).words))"
    )
    corner_exprs = [
        f"if(size(entry.box) >= 3, coalesce(entry.box[{corner}].{axis}, 0), NULL) AS {axis}{corner}"
        for corner in (0, 2)
        for axis in "xy"
    ]
    return (
        layouts.selectExpr(
            "doc_id", "page_no", f"posexplode({words_expr}) AS (position, entry)"
        )
        .selectExpr(
            "doc_id",
            "page_no",
            "position + 1 AS word_pos",
            "concat_ws('', entry.symbols) AS word",
            *corner_exprs,
        )
        .selectExpr(
            "*",
            *(
                f"int(floor((bigint({axis}0) + {axis}2) / 2)) AS center_{axis}"
                for axis in "xy"
            ),
        )
    )


def with_line_positions(words: DataFrame, gap: int = LINE_GAP_PIXELS) -> DataFrame:
    """Keep words that have text and coordinates, and add ``line_pos``. A vertical gap over ``gap`` pixels starts a new line."""
    page_window = Window.partitionBy("doc_id", "page_no").orderBy("center_y")
    starts_line = F.coalesce(
        F.col("center_y").cast("bigint") - F.lag("center_y").over(page_window) > gap,
        F.lit(True),
    )
    return (
        words.where("word != '' AND center_y IS NOT NULL")
        .withColumn("starts_line", starts_line)
        .withColumn("line_pos", F.count_if("starts_line").over(page_window).cast("int"))
        .drop("starts_line")
    )


def group_words_into_lines(words: DataFrame, gap: int = LINE_GAP_PIXELS) -> DataFrame:
    """Concatenate words, left to right, into the lines assigned by ``with_line_positions``."""
    sorted_words = F.sort_array(
        F.collect_list(F.struct("center_x", "word_pos", "word"))
    )["word"]
    by_line = with_line_positions(words, gap).groupBy("doc_id", "page_no", "line_pos")
    return by_line.agg(
        F.array_join(sorted_words, " ").alias("raw"),
        F.count("*").cast("int").alias("word_count"),
    )


def convert_to_text_lines(lines: DataFrame) -> DataFrame:
    """Number lines consecutively across each document's pages, for the jobs that read ``text_lines``."""
    numbered = number_rows(
        lines,
        ["doc_id"],
        ["page_no", "line_pos"],
        [get_block_id("page_no")],
        "lines_before",
    )
    return numbered.selectExpr("doc_id", "int(lines_before + 1) AS line_pos", "raw")
