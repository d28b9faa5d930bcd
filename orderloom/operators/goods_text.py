"""Rule-based parsing of text fragments from photographed orders into order lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import (
    PRODUCT_CODE,
    count_characters,
    empty_to_null,
    replace_characters,
    tokens,
    trim_space,
)
from orderloom.operators.skew import (
    compute_blockwise_window,
    get_block_id,
    collect_in_order,
)
from orderloom.operators.variants import collect_character_map, flag_known_variants

# Capture groups: code, name, quantity, remaining text. Digits inside parentheses belong to the name.
_ITEM_PATTERN = (
    rf"(?s)\A({PRODUCT_CODE})?((?:\([^)]*+\)|[^0-9])*+)([0-9.,×xX*/+＋－-]*+)(.*)"
)


def collect_text(text_lines: DataFrame) -> DataFrame:
    """Collect each document's non-null ``fragments`` in reading order, with their ``fragment_count``."""
    collected = collect_in_order(
        text_lines, ["doc_id"], "line_pos", F.col("raw"), "fragments"
    )
    compacted = collected.withColumn("fragments", F.array_compact("fragments"))
    return compacted.withColumn("fragment_count", F.size("fragments"))


def correct_typos(text_lines: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace misrecognized characters, returning the ``corrected`` text and the number ``replaced``."""
    return text_lines.select(
        "doc_id",
        "line_pos",
        replace_characters("raw", replacements).alias("corrected"),
        count_characters("raw", "".join(replacements)).alias("replaced"),
    )


def get_non_blank_fragments(text_lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Correct and trim each ``fragment``, dropping those that are blank."""
    corrected = correct_typos(text_lines, collect_character_map(variants, "typo"))
    return corrected.select(
        "doc_id", "line_pos", trim_space("corrected").alias("fragment")
    ).where("fragment != ''")


def group_fragments(text_lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Concatenate fragments into one ``item_text`` per item, with a zero-based ``idx``.

    A fragment that starts with a digit, or is just a unit, continues the previous item.
    """
    fragments = flag_known_variants(
        get_non_blank_fragments(text_lines, variants),
        {"is_unit": F.col("fragment")},
        variants,
        "unit",
    )
    flagged = fragments.selectExpr(
        "* EXCEPT (is_unit)", "int(NOT (is_unit OR fragment RLIKE '^[0-9]')) AS starts"
    )
    flagged = flagged.selectExpr(
        "*",
        "starts AS starts_before",
        "line_pos AS first_line",
        "if(starts = 1, line_pos, NULL) AS first_start",
    )
    aggregations = {"first_line": "min", "first_start": "min"}
    running_counts = compute_blockwise_window(
        flagged,
        ["doc_id"],
        ["line_pos"],
        [get_block_id("line_pos")],
        "starts_before",
        aggregations,
    )
    # A document's first fragment always starts item 0, even if it looks like a continuation.
    idx = F.expr("int(starts_before + starts - int(first_line <=> first_start)) AS idx")
    return running_counts.groupBy("doc_id", idx).agg(
        F.min("line_pos").alias("first_pos"),
        F.expr(
            "array_join(sort_array(collect_list(struct(line_pos, fragment))).fragment, ' ') AS item_text"
        ),
    )


def parse_items(items: DataFrame) -> DataFrame:
    """Parse ``item_text`` as ``[code] name quantity [unit] [unit price] [subtotal]`` into string columns.

    A compound quantity keeps its arithmetic expression and loses its unit. Missing fields are null.
    """
    code, name, quantity, rest = (
        F.regexp_extract("item_text", _ITEM_PATTERN, group) for group in range(1, 5)
    )
    return (
        items.select(
            "*",
            empty_to_null(code).alias("code"),
            empty_to_null(trim_space(name)).alias("name"),
            empty_to_null(quantity).alias("quantity"),
            tokens(rest).alias("rest"),
        )
        .withColumn("units", F.expr("int(get(rest, 0) NOT RLIKE '^[0-9]')"))
        .selectExpr(
            "* EXCEPT (item_text, rest, units)",
            "if(units = 1, rest[0], NULL) AS unit",
            "get(rest, units) AS unit_price",
            "get(rest, units + 1) AS price",
        )
    )
