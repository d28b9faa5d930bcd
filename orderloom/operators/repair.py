"""Rule-based repair of triaged rows: realign misplaced cells and fill missing values without a model."""

import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import AMOUNT_TOLERANCE, evaluate_each
from orderloom.functions.text import CHINESE, PRODUCT_CODE, TOKEN, WHITE_SPACE
from orderloom.operators.catalog import catalog_names, get_names_by_product_id
from orderloom.operators.line_schema import STANDARD_SCHEMA
from orderloom.operators.skew import join_skewed
from orderloom.operators.validation import MISALIGNED, VALID
from orderloom.operators.variants import flag_known_variants
from orderloom.workspace import materialize

_LABEL, _CODE, _NAME, _QUANTITY, _UNIT, _UNIT_PRICE, _PRICE = _COLUMNS = range(
    len(STANDARD_SCHEMA.names)
)
_is_label = re.compile("[0-9 -]+").fullmatch
_contains_code = re.compile(PRODUCT_CODE).search
_is_name = re.compile(CHINESE).search


def _realign_cells(
    cells: list[str | None], amounts: list[float | None], is_unit: list[bool | None]
) -> list[str | None]:
    """Return one row's cells in realigned order. Each rule consumes cells from ``unassigned``, leftmost first."""
    unassigned = {
        idx: cell for idx, cell in enumerate(cells) if cell and cell.strip(WHITE_SPACE)
    }
    assigned = {}

    def assign_first(column: int, candidates: list[int]) -> None:
        if candidates:
            assigned[column] = unassigned.pop(candidates[0])

    assign_first(_LABEL, [_LABEL] if _is_label(unassigned.get(_LABEL, "")) else [])
    assign_first(_CODE, [idx for idx in unassigned if _contains_code(unassigned[idx])])
    assign_first(_UNIT, [idx for idx in unassigned if is_unit[idx]])
    assign_first(
        _NAME,
        sorted(
            (idx for idx in unassigned if _is_name(unassigned[idx])),
            key=lambda idx: -len(unassigned[idx]),
        ),
    )
    numeric_indices = [idx for idx in unassigned if amounts[idx] is not None]
    for quantity_idx, unit_price_idx, price_idx in (
        permutations(numeric_indices) if len(numeric_indices) == 3 else ()
    ):
        if (
            abs(amounts[quantity_idx] * amounts[unit_price_idx] - amounts[price_idx])
            <= AMOUNT_TOLERANCE
        ):
            assigned |= {
                _QUANTITY: unassigned.pop(quantity_idx),
                _UNIT_PRICE: unassigned.pop(unit_price_idx),
                _PRICE: unassigned.pop(price_idx),
            }
            break
    displaced = iter([cell for idx, cell in unassigned.items() if idx in assigned])
    return [
        assigned.get(column) or unassigned.get(column) or next(displaced, None)
        for column in _COLUMNS
    ]


def _realign_batch(*columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array(
        [
            cells and _realign_cells(cells, *cell_metadata)
            for cells, *cell_metadata in rows
        ],
        pa.list_(pa.string()),
    )


def realign_rows(triaged_rows: DataFrame, variants: DataFrame) -> DataFrame:
    """Move the cells of misaligned rows to their correct columns. Other rows pass through unchanged.

    A numeric label stays in place. A product code, a known unit and the longest Chinese text move to
    their columns. Three numbers use the first permutation in which quantity times unit price equals the
    subtotal. Any other cell keeps its column if that is free, or moves to the leftmost free one. Blank
    cells are dropped; no other value is lost, modified or added.
    """
    unit_flags = {f"{name}_is_unit": F.col(name) for name in STANDARD_SCHEMA.names}
    is_misaligned = F.col("row_class") == MISALIGNED
    cells, is_unit = (
        F.when(is_misaligned, F.array(*columns))
        for columns in (STANDARD_SCHEMA.names, unit_flags)
    )
    # Spark interprets higher-order array functions, so this search is faster as a Python UDF than with built-ins.
    realigned_cells = F.arrow_udf(_realign_batch, "array<string>")(
        "cells", evaluate_each("cells"), is_unit
    )
    return (
        flag_known_variants(triaged_rows, unit_flags, variants, "unit")
        .withColumn("cells", cells)
        .withColumn(
            "cells", F.coalesce(realigned_cells, F.array(*STANDARD_SCHEMA.names))
        )
        .withColumns(
            {
                name: F.get("cells", idx)
                for idx, name in enumerate(STANDARD_SCHEMA.names)
            }
        )
        .select(*triaged_rows.columns)
    )


def _look_up_missing_values(keyed_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map lookup keys (``clue``) to missing names or codes (``answer``), aggregating only matching catalog rows."""
    lookup_keys = materialize(
        keyed_rows.where("by_code != (code IS NULL)")
        .select("catalog_id", "by_code", "clue")
        .distinct()
    )

    def filter_catalog(column: str, condition: str) -> DataFrame:
        keys = lookup_keys.where(condition).select(
            "catalog_id", F.col("clue").alias(column)
        )
        return join_skewed(catalog, keys, keys.columns, "left_semi")

    names = get_names_by_product_id(filter_catalog("product_id", "by_code"))
    codes = catalog_names(filter_catalog("name", "NOT by_code"))
    name_lookup = names.selectExpr(
        "catalog_id", "true AS by_code", "product_id AS clue", "name AS answer"
    )
    return name_lookup.union(
        codes.selectExpr("catalog_id", "false", "name", "product_id")
    )


def fill_missing(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill missing values in invalid rows. ``rows`` must have a ``catalog_id`` and is scanned twice.

    Blank cells become null. A missing label defaults to the row position, and a missing name or code is
    looked up from the other. If exactly one of quantity, unit price and subtotal is missing, it is
    derived and reported in ``filled_field`` and ``filled_value``. No values are guessed.
    """
    normalized = rows.withColumns(
        {
            name: F.expr(
                f"if(row_class = '{VALID}' OR {name} RLIKE r'{TOKEN}', {name}, NULL)"
            )
            for name in STANDARD_SCHEMA.names
        }
    )
    # A row needs at most one lookup (name by code, or code by name), so a single join handles both.
    keyed_rows = normalized.selectExpr(
        "*", "name IS NULL AS by_code", "coalesce(name, code) AS clue"
    )
    null_count_sql = (
        "int(quantity IS NULL) + int(unit_price IS NULL) + int(price IS NULL)"
    )
    return (
        join_skewed(
            keyed_rows,
            _look_up_missing_values(keyed_rows, catalog),
            ["catalog_id", "by_code", "clue"],
        )
        .withColumn(
            "amounts",
            F.expr(
                f"if({null_count_sql} = 1, array(quantity, unit_price, price), NULL)"
            ),
        )
        .withColumn("amounts", evaluate_each("amounts"))
        .withColumns(
            {
                "line_no": F.expr("coalesce(line_no, string(row_pos))"),
                "code": F.coalesce("code", "answer"),
                "name": F.coalesce("name", "answer"),
                "filled_value": F.expr("""
                    CASE WHEN quantity IS NULL THEN try_divide(amounts[2], amounts[1])
                         WHEN unit_price IS NULL THEN try_divide(amounts[2], amounts[0])
                         ELSE amounts[0] * amounts[1] END"""),
            }
        )
        .selectExpr(
            *rows.columns,
            """CASE WHEN filled_value IS NULL THEN NULL WHEN quantity IS NULL THEN 'quantity'
                    WHEN unit_price IS NULL THEN 'unit_price' ELSE 'price' END AS filled_field""",
            "filled_value",
        )
    )
