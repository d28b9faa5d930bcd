"""Raw table rows as one ordered table per document, with named columns and one product per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import trim_space
from orderloom.operators.line_schema import STANDARD, LineSchema
from orderloom.operators.skew import accumulate, attach, block_of
from orderloom.operators.variants import look_up

_PLACE = ["page_no", "table_no", "row_no"]


def has_any_cell() -> Column:
    """Whether ``cells`` holds something other than nulls. Empty text counts as something."""
    return F.expr("coalesce(array_max(cells) IS NOT NULL, false)")


def has_width(schema: LineSchema = STANDARD) -> Column:
    """Whether ``cells`` has exactly one entry per column."""
    return F.size("cells") == len(schema.columns)


def _padded(cells: str) -> str:
    return f"concat({cells}, array_repeat(string(NULL), width - size({cells})))"


def _in_document_order(raw_rows: DataFrame, with_title: bool) -> DataFrame:
    """Add ``row_pos``, the document's ``width`` and, if asked, its first non-blank row as ``first``."""
    rows = raw_rows.selectExpr(
        "doc_id", *_PLACE, "coalesce(cells, array()) AS cells", "1 AS rows_before"
    )
    rows = rows.withColumn("width", F.size("cells"))
    overall = {"width": "max"}
    if with_title:
        rows = rows.withColumn(
            "first", F.when(has_any_cell(), F.struct(*_PLACE, "cells"))
        )
        overall["first"] = "min"
    blocks = [F.struct("page_no", "table_no", block_of("row_no")), block_of("page_no")]
    ordered = accumulate(rows, ["doc_id"], ["row_no"], blocks, "rows_before", overall)
    return ordered.withColumn("row_pos", F.expr("int(rows_before + 1)"))


def concat_tables(raw_rows: DataFrame) -> DataFrame:
    """All of a document's rows, numbered from 1 and padded with nulls to its widest row."""
    ordered = _in_document_order(raw_rows, with_title=False)
    return ordered.selectExpr(
        "doc_id",
        "row_pos",
        f"{_padded('cells')} AS cells",
        "size(cells) AS source_width",
    )


def body_rows(raw_rows: DataFrame) -> DataFrame:
    """``concat_tables`` without blank rows and without the first other row, which becomes ``title``."""
    is_title = " AND ".join(f"{column} = first.{column}" for column in _PLACE)
    return (
        _in_document_order(raw_rows, with_title=True)
        .where(has_any_cell() & ~F.expr(is_title))
        .selectExpr(
            "doc_id",
            "row_pos",
            f"{_padded('cells')} AS cells",
            f"{_padded('first.cells')} AS title",
        )
    )


def name_by_position(body: DataFrame, schema: LineSchema = STANDARD) -> DataFrame:
    """Name the cells of ``body_rows`` left to right, and give unusable rows a ``reason``."""
    repeats_title = (F.col("cells") == F.col("title")) | (
        F.col("cells") == F.lit(schema.titles)
    )
    reason = F.when(~has_width(schema), "wrong_width").when(
        repeats_title, "repeated_title"
    )
    named = [
        F.expr(f"get(cells, {position}) AS `{name}`")
        for position, name in enumerate(schema.names)
    ]
    return body.select("doc_id", "row_pos", *named, reason.alias("reason"), "cells")


def name_by_title(
    body: DataFrame, variants: DataFrame, schema: LineSchema = STANDARD
) -> DataFrame:
    """Name the cells of ``body_rows`` by the titles above them, in any listed language and any order.

    Documents share few distinct title rows, so each is resolved once. ``body`` is read twice.
    """
    titles = (
        body.select("title")
        .distinct()
        .selectExpr("title", "posexplode(title) AS (position, printed)")
    )
    known = look_up(
        titles, F.lower(trim_space("printed")), variants, "title", "standard"
    )
    leftmost = [
        F.min(F.when(F.col("standard") == title, F.col("position")))
        for title in schema.titles
    ]
    layouts = known.groupBy("title").agg(F.array(*leftmost).alias("positions"))
    return attach(body.where("cells != title"), layouts, ["title"]).selectExpr(
        "doc_id",
        "row_pos",
        *(
            f"get(cells, positions[{at}]) AS `{name}`"
            for at, name in enumerate(schema.names)
        ),
        "size(array_compact(positions)) AS mapped_columns",
    )


def rejected_rows(named: DataFrame) -> DataFrame:
    """The rows of ``name_by_position`` that have a ``reason``, in the shape of the rejects table."""
    return named.where("reason IS NOT NULL").selectExpr(
        "doc_id",
        "row_pos",
        "1 AS sub_pos",
        "'table' AS stage",
        "reason",
        "name",
        "cells",
    )


def holds_several_products(schema: LineSchema = STANDARD) -> Column:
    """Whether a named row has several codes, or several tokens where one value belongs."""
    counts = [
        F.size(column.parts(F.col(column.name)))
        for column in schema.columns
        if column.reveals_split
    ]
    return F.array_max(F.array(F.lit(1), *counts)) > 1


def unfold_rows(named: DataFrame, schema: LineSchema = STANDARD) -> DataFrame:
    """One row per product of each usable row, numbered by ``sub_pos``.

    Product *i* takes the *i*-th part of each cell, or empty text where a cell runs out. Labels
    become ``7-1``, ``7-2`` and so on. A row with one product passes unchanged.
    """
    cut = [column for column in schema.columns if not column.is_label]
    parts = F.arrays_zip(
        *(column.parts(F.col(column.name)).alias(column.name) for column in cut)
    )
    cells = [
        (
            f"if(size(parts) > 1, concat(`{column.name}`, '-', position + 1), `{column.name}`) AS `{column.name}`"
            if column.is_label
            else f"if(is_multi, coalesce(part.`{column.name}`, ''), `{column.name}`) AS `{column.name}`"
        )
        for column in schema.columns
    ]
    return (
        named.where("reason IS NULL")
        .withColumn("is_multi", holds_several_products(schema))
        .withColumn("parts", F.when(F.col("is_multi"), parts))
        .selectExpr("*", "posexplode_outer(parts) AS (position, part)")
        .selectExpr(
            "doc_id",
            "row_pos",
            "coalesce(position, 0) + 1 AS sub_pos",
            *cells,
            "is_multi",
        )
    )
