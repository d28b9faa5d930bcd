"""Checking a language model's replies against the rows, photos and headers that they answer.

Texts are trimmed and then compared exactly. Null and empty ones are ignored, and equal ones count each time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null, trim_space
from orderloom.operators.line_schema import STANDARD
from orderloom.operators.replies import FILL, GOODS, HEADER, REALIGN, extract_json
from orderloom.operators.skew import attach, block_of
from orderloom.schemas import LINE_KEY
from orderloom.workspace import materialize

FAITHFUL = "faithful"

# What a reply may only copy from its source. Names may be corrected, and a status is translated.
_AMOUNTS = ("quantity", "unit_price", "price")
_HEADER_FIELDS = ("customer_name", "order_date")

_QUESTION = ["doc_id", "task"]


def _cleaned(text: Column) -> Column:
    return empty_to_null(trim_space(text))


def _stated_values(replies: DataFrame) -> DataFrame:
    """Each reply's ``stated`` values, by column for a row; null without JSON of a shape that its task takes."""
    names = [*STANDARD.names, *_HEADER_FIELDS]
    amounts = ", ".join(f"entry.members[{names.index(name)}].text" for name in _AMOUNTS)
    fields = ", ".join(
        f"objects[0].members[{names.index(name)}]" for name in _HEADER_FIELDS
    )
    stated = f"""CASE
        WHEN task = '{FILL}' AND kind = 'object' OR task = '{REALIGN}' AND get(objects, 0).position = 0
            THEN slice(objects[0].members.text, 1, {len(STANDARD.names)})
        WHEN task = '{GOODS}' AND kind = 'array' THEN flatten(transform(objects, entry -> array({amounts})))
        WHEN task = '{HEADER}' AND kind = 'object' THEN filter(array({fields}), one -> one.type = 'string').text END"""
    decoded = extract_json(replies, [*STANDARD.titles, *_HEADER_FIELDS])
    return decoded.select(
        "reply_id",
        *LINE_KEY,
        "task",
        F.transform(F.expr(stated), _cleaned).alias("stated"),
    )


def _check_rows(answers: DataFrame, rows: DataFrame) -> DataFrame:
    cells = rows.select(
        *LINE_KEY,
        F.array(*(_cleaned(F.col(name)) for name in STANDARD.names)).alias("sources"),
    )
    paired = attach(answers, cells, LINE_KEY, "inner").selectExpr(
        "*", "array_compact(sources) AS given", "array_compact(stated) AS returned"
    )
    invented = "filter(returned, value -> NOT exists(given, source -> contains(source, value)))"
    dropped = "filter(given, source -> NOT array_contains(returned, source))"
    altered = "filter(sources, (source, at) -> source IS NOT NULL AND NOT (source <=> stated[at]))"
    return paired.where("size(given) > 0").selectExpr(
        "reply_id",
        f"if(task = '{FILL}', 0, size({invented})) AS invented",
        f"size(if(task = '{FILL}', {altered}, {dropped})) AS lost",
    )


def _source_blocks(texts: DataFrame, task: str, text: str, position: str) -> DataFrame:
    """A document's distinct ``sources`` in blocks, so that a huge one is never gathered in one row."""
    sources = texts.select(
        "doc_id",
        block_of(position).alias("block"),
        _cleaned(F.col(text)).alias("source"),
    ).dropna()
    blocks = sources.groupBy("doc_id", "block").agg(
        F.collect_set("source").alias("sources")
    )
    return blocks.select("doc_id", F.lit(task).alias("task"), "sources")


def _check_documents(answers: DataFrame, blocks: DataFrame) -> DataFrame:
    sourced = attach(
        answers, blocks.select(*_QUESTION).distinct(), _QUESTION, "left_semi"
    )
    values = sourced.select(
        "reply_id",
        *_QUESTION,
        F.explode_outer(F.array_compact("stated")).alias("value"),
    )
    found = (
        attach(
            values.select(*_QUESTION, "value").distinct(), blocks, _QUESTION, "inner"
        )
        .groupBy(*_QUESTION, "value")
        .agg(
            F.expr(
                "bool_or(exists(sources, source -> contains(source, value))) AS is_found"
            )
        )
    )
    checked = attach(values, found, [*_QUESTION, "value"]).groupBy("reply_id")
    return checked.agg(
        F.expr("int(count_if(NOT is_found)) AS invented"), F.lit(0).alias("lost")
    )


def audit_replies(
    replies: DataFrame, rows: DataFrame, text_lines: DataFrame, header_fields: DataFrame
) -> DataFrame:
    """Add to each reply, given once, its ``verdict`` and how many values it ``invented`` and ``lost``.

    A value is invented if no source contains it: no cell of its unfolded row, fragment of its photo or
    value of its header. Filling may guess, so it invents nothing, but must leave each given cell where
    it is. Realigning may move cells, but must keep them all.

    The verdict is ``unusable`` for an unknown task or JSON of no use to it, ``no_source`` if there is nothing
    to compare with, and otherwise ``faithful`` or ``unfaithful``. The first two have null counts.
    """
    answers = materialize(_stated_values(replies).where("stated IS NOT NULL"))
    is_row = F.col("task").isin(REALIGN, FILL)
    fragments = _source_blocks(text_lines, GOODS, "raw", "line_pos")
    blocks = materialize(
        fragments.union(_source_blocks(header_fields, HEADER, "field_value", "save_no"))
    )
    counts = _check_rows(answers.where(is_row), rows).union(
        _check_documents(answers.where(~is_row), blocks)
    )
    verdict = f"if(lost IS NULL, 'no_source', if(invented + lost > 0, 'unfaithful', '{FAITHFUL}'))"
    judged = (
        answers.select("reply_id")
        .join(counts, "reply_id", "left")
        .withColumn("verdict", F.expr(verdict))
    )
    return replies.join(judged, "reply_id", "left").fillna({"verdict": "unusable"})
