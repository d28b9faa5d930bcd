"""Checking order lines cell by cell, and choosing the repair that a row needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import has_content
from orderloom.operators.line_schema import STANDARD, LineSchema

VALID = "valid"
MISALIGNED = "misaligned"
MISSING = "missing"


def validate_cells(rows: DataFrame, schema: LineSchema = STANDARD) -> DataFrame:
    """Add ``<column>_ok`` for every column. A null cell passes."""
    return rows.withColumns(
        {f"{column.name}_ok": column.passes() for column in schema.columns}
    )


def triage_rows(rows: DataFrame, schema: LineSchema = STANDARD) -> DataFrame:
    """Add ``row_class``, with the ``failed_rules`` and ``failed_columns`` behind it.

    A row is misaligned if any cell breaks its rule, else missing if any cell is null, else valid.
    """
    flags = {name: f"`{name}_ok`" for name in schema.names}
    all_pass = " AND ".join(flags.values())
    any_null = " OR ".join(f"`{name}` IS NULL" for name in schema.names)
    failed_names = ", ".join(
        f"if({flag}, NULL, '{name}')" for name, flag in flags.items()
    )
    return validate_cells(rows, schema).selectExpr(
        f"* EXCEPT ({', '.join(flags.values())})",
        f"{' + '.join(f'int(NOT {flag})' for flag in flags.values())} AS failed_rules",
        f"concat_ws(',', {failed_names}) AS failed_columns",
        f"if({all_pass}, if({any_null}, '{MISSING}', '{VALID}'), '{MISALIGNED}') AS row_class",
    )


def blank_cells(schema: LineSchema = STANDARD) -> Column:
    """How many of a row's cells are null, empty or only white space."""
    return len(schema.names) - sum(
        has_content(name).cast("int") for name in schema.names
    )


def remaining_fault() -> Column:
    """Why a repaired, typed line is still unfit for an order; null if it is fit."""
    return (
        F.when(F.col("name").isNull(), "missing_name")
        .when(~STANDARD["name"].passes(), "bad_name")
        .when(~STANDARD["code"].passes(), "bad_code")
        .when(~STANDARD["unit"].passes(), "bad_unit")
        .when(F.col("parse_failed"), "bad_number")
    )
