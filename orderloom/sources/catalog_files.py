"""Parse uploaded catalog workbooks and CSV files into ordered product rows.

Column order varies by file, and row order breaks ties during matching. Files are therefore
distributed to executors and parsed whole, rather than split by Spark's CSV source.
"""

import csv
import io
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.workbook import first_sheet_rows

# Headers of the product ID and product name columns.
ID_TITLE, NAME_TITLE = "品號", "品名"

_COLUMN_TYPES = {
    "file_id": "bigint",
    "catalog_pos": "bigint",
    "catalog_id": "bigint",
    "product_id": "string",
    "name": "string",
    "error": "string",
}

RowReader = Callable[[bytes], Iterator[dict[int, str]]]


def _read_csv_rows(content: bytes) -> Iterator[dict[int, str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")):
        yield dict(enumerate(record))


READERS: dict[str, RowReader] = {"xlsx": first_sheet_rows, "csv": _read_csv_rows}


def _parse_products(
    read_rows: RowReader, content: bytes | None
) -> tuple[list[tuple], str | None]:
    """Return a file's ``(product_id, name)`` pairs and an error code, which is None on success."""
    if not content:
        return [], "unreadable"
    try:
        rows = read_rows(content)
        first_index_by_header = {
            header: index
            for index, header in sorted(next(rows, {}).items(), reverse=True)
        }
        required_indices = first_index_by_header.get(
            ID_TITLE
        ), first_index_by_header.get(NAME_TITLE)
        products = [
            tuple(row.get(index) or None for index in required_indices) for row in rows
        ]
    except Exception:
        # Corrupt files raise many unrelated exception types from the zip, XML and text layers.
        return [], "unreadable"
    return (
        ([], "missing_column")
        if None in required_indices
        else (list(filter(any, products)), None)
    )


def _decode_catalog_batches(
    batches: Iterator[pd.DataFrame], readers: dict[str, RowReader]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, catalog_id, extension, content in batch.itertuples(index=False):
            products, error = _parse_products(readers[extension.lower()], content)
            indexed_products = [(0, (None, None))] if error else enumerate(products, 1)
            rows = [
                (file_id, position, catalog_id, *product, error)
                for position, product in indexed_products
            ]
            yield pd.DataFrame(rows, columns=list(_COLUMN_TYPES))


def scan_catalog_files(
    files_df: DataFrame, formats: tuple[str, ...] = tuple(READERS)
) -> DataFrame:
    """Parse the files whose extension is in ``formats`` into product rows, numbered from 1 per file.

    An invalid file never fails the job. It produces a single row at position 0, with ``error``
    set to ``unreadable`` or ``missing_column``.
    """
    extension = F.regexp_extract("file_name", rf"(?i)\.({'|'.join(formats)})\z", 1)
    return (
        files_df.select(
            "file_id", "catalog_id", extension.alias("extension"), "content"
        )
        .where("extension != ''")
        .mapInPandas(
            partial(_decode_catalog_batches, readers=READERS),
            ", ".join(map(" ".join, _COLUMN_TYPES.items())),
        )
    )
