"""Reference implementation for parsing catalog workbooks and CSV files into product rows."""

import io
import re
import zipfile
import zlib
from xml.dom import minidom


def _parse_csv_records(content):
    text = content.decode("utf-8").removeprefix("\N{BYTE ORDER MARK}")
    record = {}
    for quoted, unquoted, delimiter in re.findall(
        r'(?:"((?:[^"]|"")*)"?|([^,\r\n]*))(,|\r?\n|\Z)', text
    ):
        record[len(record)] = quoted.replace('""', '"') or unquoted
        if delimiter != ",":
            yield record
            record = {}


def _parse_sheet_records(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            text_node.data
            for child in node.getElementsByTagName(tag)
            for text_node in child.childNodes
        )

    relationship_id = read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    [sheet_path] = [
        entry.getAttribute("Target")
        for entry in relationships
        if entry.getAttribute("Id") == relationship_id
    ]
    shared_strings = (
        read_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    for row in read_elements(sheet_path.removeprefix("/xl/"), "row"):
        record = {}
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell_type == "s":
                value = get_text(shared_strings[int(value)], "t")
            elif cell_type in ("", "n") and value and float(value) % 1 == 0:
                value = f"{float(value):.0f}"
            record[re.sub("[0-9]", "", cell.getAttribute("r"))] = value
        yield record


def parse_catalog_files(files, extension):
    for file in files:
        if not file["file_name"].lower().endswith(extension):
            continue
        error_row = file | dict(catalog_pos=0, product_id=None, name=None)
        try:
            header, *records = (
                _parse_csv_records if extension == ".csv" else _parse_sheet_records
            )(file["content"] or b"\xff")
        except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error, KeyError):
            yield error_row | dict(error="unreadable")
            continue
        columns = [
            next((key for key in header if header[key] == column_name), None)
            for column_name in ("品號", "品名")
        ]
        if None in columns:
            yield error_row | dict(error="missing_column")
            continue
        pairs = [
            [record.get(column) or None for column in columns] for record in records
        ]
        for position, (product_id, name) in enumerate(
            (pair for pair in pairs if pair != [None, None]), 1
        ):
            yield file | dict(
                catalog_pos=position, product_id=product_id, name=name, error=None
            )
