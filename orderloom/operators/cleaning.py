"""The transform stage without a model: table rows and photo text as typed, indexed order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.goods_text import group_fragments, parse_items
from orderloom.operators.line_schema import STANDARD
from orderloom.operators.lines import index_lines, type_cells, type_filled_cells
from orderloom.operators.repair import fill_missing, realign_rows
from orderloom.operators.skew import attach
from orderloom.operators.tables import unfold_rows
from orderloom.operators.validation import VALID, triage_rows
from orderloom.workspace import materialize


def with_catalog(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the ``catalog_id`` that each row's document was uploaded with."""
    return attach(rows, uploads.select("doc_id", "catalog_id"), ["doc_id"])


def clean_table_rows(
    named: DataFrame, uploads: DataFrame, catalog: DataFrame, variants: DataFrame
) -> DataFrame:
    """Split, triage, realign, fill and type the usable rows of ``name_by_position``, which are read twice.

    No line is dropped for staying faulty. Each keeps its ``row_class``, its ``catalog_id`` and the
    repaired text of its ``cells``. Valid rows meet neither Python nor the catalog.
    """
    triaged = with_catalog(index_lines(triage_rows(unfold_rows(named))), uploads)
    is_valid = F.col("row_class") == VALID
    aligned = materialize(
        triaged.where(is_valid).union(realign_rows(triaged.where(~is_valid), variants))
    )
    repaired = fill_missing(aligned.where(~is_valid), catalog)
    lines = aligned.where(is_valid).unionByName(repaired, allowMissingColumns=True)
    return type_filled_cells(lines.withColumn("cells", F.array(*STANDARD.names)))


def clean_fragments(text_lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Correct, group, parse and type the fragments of photos. Their lines have no label and are not checked."""
    return type_cells(parse_items(group_fragments(text_lines, variants))).withColumn(
        "line_no", F.expr("string(NULL)")
    )
