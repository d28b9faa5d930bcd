"""Cast order line cells to their types and index the lines within each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import parse_cell_number, evaluate, is_filled
from orderloom.functions.text import product_codes
from orderloom.operators.skew import (
    join_skewed,
    get_block_id,
    deduplicate_by_key,
    number_rows,
)
from orderloom.schemas import LINE_KEY

AMOUNT_COLUMNS = ("quantity", "unit_price", "price")


def index_lines(lines: DataFrame) -> DataFrame:
    """Add ``idx``, the line's 0-based index in its document. The key columns of ``lines`` are scanned twice."""
    numbered = number_rows(
        lines, ["doc_id"], ["row_pos", "sub_pos"], [get_block_id("row_pos")], "idx"
    )
    return numbered.withColumn("idx", F.expr("int(idx)"))


def cast_amount_cells(lines: DataFrame) -> DataFrame:
    """Cast the three amount cells to doubles, leaving text cells unchanged.

    Quantity and subtotal may contain arithmetic expressions and default to 0; ``parse_failed``
    distinguishes unparseable values from empty ones. The unit price must be a plain number.
    """
    evaluated = lines.select(
        "*", evaluate("quantity").alias("_quantity"), evaluate("price").alias("_price")
    )
    parse_failures = [
        F.isnull(f"_{column}") & is_filled(column) for column in ("quantity", "price")
    ]
    return evaluated.withColumns(
        {
            "quantity": F.expr("coalesce(_quantity, 0D)"),
            "unit_price": parse_cell_number("unit_price"),
            "price": F.expr("coalesce(_price, 0D)"),
            "parse_failed": parse_failures[0] | parse_failures[1],
        }
    ).drop("_quantity", "_price")


def cast_filled_cells(filled_lines: DataFrame) -> DataFrame:
    """Apply ``cast_amount_cells`` to ``fill_missing`` output, replacing missing amounts with derived values."""
    amounts = {
        column: F.expr(f"if(filled_field = '{column}', filled_value, {column})")
        for column in AMOUNT_COLUMNS
    }
    return (
        cast_amount_cells(filled_lines)
        .withColumns(amounts)
        .drop("filled_field", "filled_value")
    )


def type_lines(lines: DataFrame) -> DataFrame:
    """Convert lines of text cells to typed, indexed lines."""
    return cast_amount_cells(index_lines(lines))


def deduplicate_and_cast_lines(
    delivered_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Deduplicate delivered lines, apply ``type_lines`` and inner-join the result to ``documents``.

    Deduplication, indexing and the join share a single shuffle, partitioned by document and row block.
    """
    join_key = ["doc_id", "block"]
    block_id = get_block_id("row_pos")
    with_blocks = delivered_lines.withColumn("block", block_id)
    document_blocks = join_skewed(
        with_blocks.select(*join_key).distinct(), documents, ["doc_id"], "inner"
    )
    lines = deduplicate_by_key(
        delivered_lines.repartition("doc_id", block_id).withColumn("block", block_id),
        [*LINE_KEY, "block"],
    )
    return type_lines(lines).join(document_blocks, join_key).drop("block")


def count_cell_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``uses``) of each distinct non-null ``cell`` value across ``columns``."""
    cells = lines.select(F.explode(F.array(*columns)).alias("cell")).where(
        "cell IS NOT NULL"
    )
    return cells.groupBy("cell").agg(F.count("*").alias("uses"))


def extract_codes(lines: DataFrame) -> DataFrame:
    """Explode each line's code cell into one row per ``product_code``, with a 1-based ``code_pos``."""
    codes = lines.select(*LINE_KEY, F.posexplode(product_codes("code")))
    return codes.selectExpr(*LINE_KEY, "pos + 1 AS code_pos", "col AS product_code")
