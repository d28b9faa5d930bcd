"""Schema definitions for the tables that the jobs read or pass downstream."""

from typing import NamedTuple


class InputTable(NamedTuple):
    """An input table's DDL schema and key columns. Upstream retries may deliver duplicate rows."""

    schema: str
    key: tuple[str, ...]


CELLS_SCHEMA = "line_no string, code string, name string, quantity string, unit string, unit_price string, price string"
TYPED_CELLS_SCHEMA = (
    "line_no string, code string, name string, quantity double, unit string, unit_price double, price double, "
    "parse_failed boolean"
)
LINE_KEY = ("doc_id", "row_pos", "sub_pos")
ITEM_KEY = ("doc_id", "idx")
PAGE_CONTENT_SCHEMA = (
    "texts array<string>, tables array<struct<html: string, texts: array<string>>>"
)

INPUT_TABLES = {
    "uploads": InputTable(
        "doc_id bigint, catalog_id bigint, path string, content_type string, content binary, received_at timestamp",
        ("doc_id",),
    ),
    "ocr_pages": InputTable(
        f"doc_id bigint, page_no int, page_count int, {PAGE_CONTENT_SCHEMA}, recognized_at timestamp",
        ("doc_id", "page_no"),
    ),
    "ocr_layout": InputTable(
        "doc_id bigint, page_no int, blocks array<struct<paragraphs: array<struct<words: "
        "array<struct<symbols: array<string>, box: array<struct<x: int, y: int>>>>>>>>",
        ("doc_id", "page_no"),
    ),
    "text_lines": InputTable(
        "doc_id bigint, line_pos int, raw string", ("doc_id", "line_pos")
    ),
    "raw_rows": InputTable(
        "doc_id bigint, page_no int, table_no int, row_no int, cells array<string>",
        ("doc_id", "page_no", "table_no", "row_no"),
    ),
    "raw_headers": InputTable(
        "doc_id bigint, save_no int, header array<struct<field: string, field_value: string>>",
        ("doc_id", "save_no"),
    ),
    "raw_lines": InputTable(
        f"doc_id bigint, row_pos int, sub_pos int, catalog_id bigint, {CELLS_SCHEMA}, saved_at timestamp",
        LINE_KEY,
    ),
    "catalog_rows": InputTable(
        "catalog_id bigint, catalog_pos bigint, product_id string, name string",
        ("catalog_id", "catalog_pos"),
    ),
    "catalog_files": InputTable(
        "file_id bigint, catalog_id bigint, file_name string, content binary, uploaded_at timestamp",
        ("file_id",),
    ),
    "model_replies": InputTable(
        "reply_id bigint, doc_id bigint, task string, row_pos int, sub_pos int, reply string, error string, "
        "replied_at timestamp",
        ("reply_id",),
    ),
    "review_decisions": InputTable(
        "decision_id bigint, doc_id bigint, idx int, verdict string, product_id string, quantity double, "
        "decided_at timestamp",
        ("decision_id",),
    ),
    "text_variants": InputTable(
        "kind string, variant string, standard string", ("kind", "variant")
    ),
    "dictated_lines": InputTable(
        "doc_id bigint, row_pos int, sub_pos int, catalog_id bigint, name string",
        LINE_KEY,
    ),
    "char_readings": InputTable("symbol string, reading string", ("symbol", "reading")),
}

# Reference tables, which are maintained directly rather than ingested and never contain duplicate rows.
MAINTAINED_INPUTS = frozenset(
    {"catalog_rows", "catalog_files", "text_variants", "char_readings"}
)

LINES_SCHEMA = f"doc_id bigint, row_pos int, sub_pos int, idx int, {TYPED_CELLS_SCHEMA}"
MATCH_SCHEMA = "original_input string, matched_name string, product_id string, match_score double, needs_review boolean"
HEADER_SCHEMA = "customer_name string, order_date string, status string"
ORDER_ITEM_SCHEMA = "product_id string, matched_name string, original_input string, quantity double, match_score double"
ORDER = f"prices double, {HEADER_SCHEMA}, items array<struct<{ORDER_ITEM_SCHEMA}>>"
REVIEWED_ITEM_SCHEMA = "idx int, product_id string, matched_name string, original_input string, quantity double"
REVIEWED_ORDER_SCHEMA = (
    f"prices double, {HEADER_SCHEMA}, items array<struct<{REVIEWED_ITEM_SCHEMA}>>"
)
