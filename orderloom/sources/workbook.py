"""Read cell text from the first sheet of an XLSX workbook. Spark has no built-in XLSX reader."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

_ESCAPED_CONTROL = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part, to avoid loading a large sheet into memory as a full tree."""
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, source_part: str) -> dict[str, str]:
    """Return the paths of the parts that ``source_part`` references, keyed by both relationship ID and type."""
    directory, name = posixpath.split(source_part)
    parts = {}
    for rel in _iter_elements(
        archive, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _parse_rich_text(holder: ElementTree.Element) -> str:
    runs = [*holder.findall("{*}t"), *holder.findall("{*}r/{*}t")]
    return _ESCAPED_CONTROL.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v") or ""
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.findall("{*}is")))
    if cell_type == "s" and value:
        return shared_strings[int(value)]
    if cell_type == "n" and value and float(value).is_integer():
        return str(round(Decimal(value)))
    return value


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def first_sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Yield each row of the first sheet in workbook order as a mapping of column number to cell text."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        sheets = [
            dict(sheet.attrib)
            for sheet in _iter_elements(archive, workbook_part, "sheet")
        ]
        [rel_id] = [value for name, value in sheets[0].items() if name.endswith("}id")]
        string_items = (
            _iter_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [_parse_rich_text(item) for item in string_items]
        for row in _iter_elements(archive, parts[rel_id], "row"):
            cells, column = {}, 0
            for cell in row.findall("{*}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                cells[column] = _get_cell_text(cell, shared_strings)
            yield cells
