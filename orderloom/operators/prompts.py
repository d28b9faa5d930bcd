"""The questions put to a language model: one per faulty row, photo and header."""

import json
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.goods_text import collect_text
from orderloom.operators.headers import HEADER_KEYS, STATUS_WORDS, merge_saves
from orderloom.operators.line_schema import STANDARD
from orderloom.operators.replies import FILL, GOODS, HEADER, REALIGN, repair_task

_TITLES, _FIELDS, _STATUSES = (
    json.dumps(value, ensure_ascii=False)
    for value in (STANDARD.titles, HEADER_KEYS, STATUS_WORDS)
)

# A prompt is the task's instruction, a line break, and the subject as one line of JSON.
INSTRUCTIONS = {
    REALIGN: (
        "Some values in this purchase order row sit under the wrong key. Move them, adding and changing "
        "nothing. Answer with one JSON object that has the same keys."
    ),
    FILL: (
        "This purchase order row has gaps. Fill those that follow from the other values and leave the "
        "rest null. Answer with one JSON object that has the same keys."
    ),
    GOODS: (
        "These fragments were read from a photo of a purchase order and may hold misread characters. "
        f"Answer with a JSON array of the goods, each an object with the keys {_TITLES}. Write a compound "
        "quantity as arithmetic without its unit, and an unknown value as null."
    ),
    HEADER: (
        f"Find these fields in the purchase order header, under keys such as: {_FIELDS}. Reduce the status "
        f"to one of: {_STATUSES}. Answer with one JSON object, with null for a field that is not there."
    ),
}


def fill_template(template: str) -> Column:
    """A caller's own prompt: each ``{column}`` stands for that column's value, and null for empty text."""
    pieces = []
    for text, column, _, _ in string.Formatter().parse(template):
        pieces += [F.lit(text), F.col(column) if column else F.lit("")]
    return F.concat_ws("", *pieces)


def _prompt(subject: Column, instructions: Mapping[str, str]) -> Column:
    instruction = F.create_map(
        *(F.lit(text) for entry in instructions.items() for text in entry)
    )[F.col("task")]
    return F.concat_ws(
        "\n", instruction, F.to_json(subject, {"ignoreNullFields": "false"})
    ).alias("prompt")


def row_prompts(
    triaged: DataFrame, instructions: Mapping[str, str] = INSTRUCTIONS
) -> DataFrame:
    """A ``realign`` or ``fill`` prompt for every row that is not valid."""
    row = F.struct(
        *(F.col(column.name).alias(column.title) for column in STANDARD.columns)
    )
    faulty = triaged.withColumn("task", repair_task()).where("task IS NOT NULL")
    return faulty.select(
        "doc_id", "task", "row_pos", "sub_pos", _prompt(row, instructions)
    )


def goods_prompts(
    text_lines: DataFrame, instructions: Mapping[str, str] = INSTRUCTIONS
) -> DataFrame:
    """A ``goods`` prompt with all the fragments of each photo that has any."""
    photos = (
        collect_text(text_lines)
        .where("fragment_count > 0")
        .withColumn("task", F.lit(GOODS))
    )
    return photos.select("doc_id", "task", _prompt(F.col("fragments"), instructions))


def header_prompts(
    raw_headers: DataFrame, instructions: Mapping[str, str] = INSTRUCTIONS
) -> DataFrame:
    """A ``header`` prompt with the merged fields of each document that has any."""
    fields = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("field", "field_value")))
    )
    headers = (
        merge_saves(raw_headers)
        .groupBy("doc_id")
        .agg(fields.alias("fields"), F.lit(HEADER).alias("task"))
    )
    return headers.select("doc_id", "task", _prompt(F.col("fields"), instructions))
