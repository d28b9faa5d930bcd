"""End-to-end and single-step transform jobs that convert raw PDF table rows into clean order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import repair, tables, validation
from orderloom.operators.cleaning import clean_table_rows, with_catalog_id
from orderloom.operators.line_schema import (
    STANDARD_SCHEMA,
    LineColumn,
    LineSchema,
    has_max_length,
    has_letter,
)
from orderloom.operators.validation import MISALIGNED, VALID
from orderloom.schemas import LINE_KEY
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently

# A common variant of the goods table: names in any script, plus a short trailing remark column.
SCHEMA_WITH_REMARKS = STANDARD_SCHEMA.with_rule("name", has_letter).with_column(
    LineColumn("remark", "備註", has_max_length(10), reveals_split=False)
)


def build_named_rows(
    raw_rows: DataFrame, schema: LineSchema = STANDARD_SCHEMA
) -> DataFrame:
    """Map the rows below each document's header row to columns by position. Rejected rows have a ``reason``."""
    return tables.map_columns_by_position(tables.extract_body_rows(raw_rows), schema)


def build_triaged_rows(inputs: Inputs) -> DataFrame:
    """Split the saved ``raw_rows`` into one row per product and classify each row."""
    return validation.triage_rows(
        tables.unfold_rows(build_named_rows(inputs.read("raw_rows")))
    )


def _clean_raw_rows(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Clean the saved ``raw_rows`` and return the resulting lines and the rejected rows."""
    named_rows = materialize(build_named_rows(inputs.read("raw_rows")))
    lines = clean_table_rows(
        named_rows,
        inputs.read("uploads"),
        inputs.read("catalog_rows"),
        inputs.read("text_variants"),
    )
    return lines, tables.rejected_rows(named_rows)


def clean_table_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, repair, cast and save table rows. Reject repeated header rows and rows with the wrong column count."""
    outputs = Outputs.at(spark, output_dir)
    lines, rejects = _clean_raw_rows(Inputs(spark, input_dir))
    saved_lines, _ = run_concurrently(
        spark,
        lambda: outputs["transform/table_lines"].replace(lines),
        lambda: outputs["rejects/table_rows"].replace(rejects),
    )
    return saved_lines


def quarantine_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that are rejected or still invalid after repair, and save the lines that pass validation."""
    outputs = Outputs.at(spark, output_dir)
    lines, rejects = _clean_raw_rows(Inputs(spark, input_dir))
    validated = materialize(
        lines.withColumns(
            {"reason": validation.get_validation_error(), "stage": F.lit("line")}
        )
    )
    invalid_lines = validated.where("reason IS NOT NULL").select(*rejects.columns)
    quarantined, _ = run_concurrently(
        spark,
        lambda: outputs["rejects/quarantine"].replace(rejects.union(invalid_lines)),
        lambda: outputs["transform/passed_lines"].replace(
            validated.where("reason IS NULL")
        ),
    )
    return quarantined.drop("cells")


def drop_blank_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw rows that have at least one non-null cell."""
    return Inputs(spark, input_dir).read("raw_rows").where(tables.has_any_cell())


def check_row_width(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each row has exactly the seven standard cells after padding to its document's width."""
    rows = tables.concat_tables(Inputs(spark, input_dir).read("raw_rows"))
    return rows.select(
        "doc_id",
        "row_pos",
        F.size("cells").alias("width"),
        tables.has_expected_width().alias("width_ok"),
    )


def standardize_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop blank rows and the header row, validate the column count and map the seven columns by position."""
    return build_named_rows(Inputs(spark, input_dir).read("raw_rows")).drop("cells")


def map_header_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map columns by their English, Simplified Chinese or Traditional Chinese headers instead of by position."""
    inputs = Inputs(spark, input_dir)
    return tables.map_columns_by_title(
        materialize(tables.extract_body_rows(inputs.read("raw_rows"))),
        inputs.read("text_variants"),
    )


def rows_multi_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the non-rejected rows in which OCR merged multiple products."""
    rows = standardize_header(spark, input_dir).where("reason IS NULL")
    return rows.where(tables.has_multiple_products()).drop("reason")


def unfold_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the non-rejected rows into one row per product."""
    return tables.unfold_rows(standardize_header(spark, input_dir))


def triage_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each row as valid, misaligned or missing, which determines how it is repaired."""
    rows = build_triaged_rows(Inputs(spark, input_dir))
    return rows.select(
        *LINE_KEY,
        "failed_rules",
        validation.blank_cells().alias("blank_cells"),
        "row_class"
    )


def rows_valid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that need no repair."""
    rows = build_triaged_rows(Inputs(spark, input_dir))
    return rows.where(F.col("row_class") == VALID).select(
        *LINE_KEY, *STANDARD_SCHEMA.names
    )


def rows_misaligned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that fail column validation rules, with the names of the failing columns."""
    rows = build_triaged_rows(Inputs(spark, input_dir))
    return rows.where(F.col("row_class") == MISALIGNED).select(
        *LINE_KEY, *STANDARD_SCHEMA.names, "failed_columns"
    )


def rows_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows with at least one blank cell, regardless of ``row_class``."""
    rows = build_triaged_rows(Inputs(spark, input_dir))
    return rows.where(validation.blank_cells() > 0).select(
        *LINE_KEY, *STANDARD_SCHEMA.names, "row_class"
    )


def realign_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the misaligned rows with their cells moved to the correct columns."""
    inputs = Inputs(spark, input_dir)
    misaligned = build_triaged_rows(inputs).where(F.col("row_class") == MISALIGNED)
    return repair.realign_rows(misaligned, inputs.read("text_variants")).select(
        *LINE_KEY, *STANDARD_SCHEMA.names
    )


def fill_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Realign invalid rows, then fill missing values from each row's other amounts and the catalog."""
    inputs = Inputs(spark, input_dir)
    invalid_rows = build_triaged_rows(inputs).where(F.col("row_class") != VALID)
    realigned = with_catalog_id(
        repair.realign_rows(invalid_rows, inputs.read("text_variants")),
        inputs.read("uploads"),
    )
    filled = repair.fill_missing(materialize(realigned), inputs.read("catalog_rows"))
    return filled.select(
        *LINE_KEY, "line_no", "code", "name", "unit", "filled_field", "filled_value"
    )


def custom_line_schema(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    schema: LineSchema = SCHEMA_WITH_REMARKS,
) -> DataFrame:
    """Validate rows against a custom line schema. Rows with a different column count are saved as rejects."""
    body_rows = materialize(
        tables.extract_body_rows(Inputs(spark, input_dir).read("raw_rows"))
    )
    width_ok = tables.has_expected_width(schema)
    Outputs.at(spark, output_dir)["rejects/other_widths"].replace(
        tables.map_columns_by_position(body_rows.where(~width_ok), schema)
    )
    triaged = validation.triage_rows(
        tables.map_columns_by_position(
            body_rows.where(width_ok).where("cells != title"), schema
        ),
        schema,
    )
    custom_columns = [
        name for name in schema.names if name not in STANDARD_SCHEMA.names
    ]
    return triaged.select(
        "doc_id", "row_pos", *custom_columns, "failed_columns", "row_class"
    )
