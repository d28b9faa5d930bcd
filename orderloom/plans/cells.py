"""Jobs that validate and cast the string cells of saved order lines."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions import numbers
from orderloom.operators import lines, validation
from orderloom.operators.line_schema import STANDARD_SCHEMA
from orderloom.schemas import LINE_KEY, LINES_SCHEMA
from orderloom.sinks.exports import StringParquetExport
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs


def _read_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("raw_lines")


def validate_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each cell of each line passes its column's validation rule."""
    flag_cols = [f"{name}_ok" for name in STANDARD_SCHEMA.names]
    return validation.validate_cells(_read_raw_lines(spark, input_dir)).select(
        *LINE_KEY, *flag_cols
    )


def extract_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract every product code from each line's code cell."""
    return lines.extract_codes(_read_raw_lines(spark, input_dir))


def parse_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the normalized numeric text of each distinct amount cell, and whether the cell is populated."""
    cell_counts = lines.count_cell_values(
        _read_raw_lines(spark, input_dir), lines.AMOUNT_COLUMNS
    )
    return cell_counts.select(
        "cell",
        numbers.number_text("cell").alias("number_text"),
        numbers.is_filled("cell").alias("is_filled"),
        "uses",
    )


def eval_quantities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each distinct amount cell, including arithmetic expressions, and count its occurrences."""
    cell_counts = lines.count_cell_values(
        _read_raw_lines(spark, input_dir), lines.AMOUNT_COLUMNS
    )
    return cell_counts.select("cell", numbers.evaluate("cell").alias("value"), "uses")


def coerce_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the type of each distinct cell value across all columns: integer, decimal, empty or text."""
    cell_counts = lines.count_cell_values(
        _read_raw_lines(spark, input_dir), STANDARD_SCHEMA.names
    )
    cell_type = numbers.infer_cell_type("cell")
    number = numbers.parse_cell_number("cell")
    return cell_counts.select(
        "cell", cell_type.alias("kind"), number.alias("number"), "uses"
    )


def index_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each line the ``idx`` that exports and review decisions use to reference it."""
    return lines.index_lines(_read_raw_lines(spark, input_dir).select(*LINE_KEY))


def type_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast each line's amounts to numbers and add its index within the order."""
    return lines.type_lines(_read_raw_lines(spark, input_dir)).select(
        *LINE_KEY, "idx", *STANDARD_SCHEMA.names, "parse_failed"
    )


def write_stage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed lines to Parquet with every column as a string, then read them back with their original types."""
    stage = StringParquetExport.under(
        Outputs.at(spark, output_dir), schema=LINES_SCHEMA
    )
    stage.write(type_lines(spark, input_dir))
    return stage.read()
