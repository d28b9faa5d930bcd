"""Output table registry: the path, schema and key of every stage, result and reject table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderloom.schemas import (
    HEADER_SCHEMA,
    INPUT_TABLES,
    ITEM_KEY,
    LINE_KEY,
    LINES_SCHEMA,
    MATCH_SCHEMA,
    ORDER,
    ORDER_ITEM_SCHEMA,
    REVIEWED_ITEM_SCHEMA,
    TYPED_CELLS_SCHEMA,
)
from orderloom.sinks.batches import BatchedTable, BatchLog
from orderloom.sinks.table import Table
from orderloom.workspace import new_scratch_path

_DOCUMENT_KEY = ("doc_id",)
_LINE_KEY_SCHEMA = "doc_id bigint, row_pos int, sub_pos int"
_ITEM_KEY_SCHEMA = "doc_id bigint, idx int"
_FAILURE_SCHEMA = "error string, failure string"
_TEXT_LINE_SCHEMA = (
    f"{_ITEM_KEY_SCHEMA}, code string, name string, quantity double, unit string, unit_price double, price double, "
    "parse_failed boolean"
)
_ROUTED_ITEM_SCHEMA = (
    f"{_ITEM_KEY_SCHEMA}, mode string, quantity double, {MATCH_SCHEMA}, route string"
)
_REJECTED_ROW_SCHEMA = (
    f"{_LINE_KEY_SCHEMA}, stage string, reason string, name string, cells array<string>"
)
_REJECTED_UPLOAD_SCHEMA = (
    "doc_id bigint, path string, content_type string, reason string"
)
_UNRECOGNISED_UPLOAD_SCHEMA = "doc_id bigint, path string, reason string"
_REJECTED_TABLE_SCHEMA = "doc_id bigint, page_no int, table_no int, reason string"
_COMPLETION_SCHEMA = (
    f"prompt string, reply string, {_FAILURE_SCHEMA}, replied_at timestamp"
)
_COUNTS_SCHEMA = (
    "line_count bigint, matched_count bigint, review_count bigint, flagged_count bigint"
)

TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "intake/files": (
        "doc_id bigint, path string, extension string, size_bytes bigint, checksum string, content binary",
        _DOCUMENT_KEY,
    ),
    "intake/documents": (
        f"{INPUT_TABLES['uploads'].schema}, extension string, mode string",
        _DOCUMENT_KEY,
    ),
    "intake/hourly_counts": (
        "upload_day date, upload_hour int, outcome string, doc_count bigint, total_bytes bigint",
        ("upload_day", "upload_hour", "outcome"),
    ),
    "extract/pages": (INPUT_TABLES["ocr_pages"].schema, _DOCUMENT_KEY),
    "extract/fragments": (INPUT_TABLES["text_lines"].schema, _DOCUMENT_KEY),
    "extract/text_lines": INPUT_TABLES["text_lines"],
    "extract/raw_rows": (INPUT_TABLES["raw_rows"].schema, _DOCUMENT_KEY),
    "extract/raw_headers": INPUT_TABLES["raw_headers"],
    "extract/header_fields": (
        "doc_id bigint, field string, field_value string, save_no int",
        ("doc_id", "field"),
    ),
    "extract/layout_rows": INPUT_TABLES["raw_rows"],
    "extract/seen_rows": INPUT_TABLES["raw_rows"],
    "extract/page_status": (
        "doc_id bigint, pages_seen int, pages_expected int, complete boolean, row_count bigint",
        _DOCUMENT_KEY,
    ),
    "transform/lines": (
        f"{_ITEM_KEY_SCHEMA}, mode string, source string, catalog_id bigint, {TYPED_CELLS_SCHEMA}",
        ITEM_KEY,
    ),
    "transform/table_lines": (f"{LINES_SCHEMA}, row_class string", LINE_KEY),
    "transform/passed_lines": (f"{LINES_SCHEMA}, row_class string", LINE_KEY),
    "transform/text_lines": (_TEXT_LINE_SCHEMA, ITEM_KEY),
    "transform/layout_lines": (_TEXT_LINE_SCHEMA, ITEM_KEY),
    "transform/table_lines_by_model": (
        f"{_LINE_KEY_SCHEMA}, {TYPED_CELLS_SCHEMA}, source string, reply_id bigint",
        LINE_KEY,
    ),
    "transform/text_lines_by_model": (
        f"{_ITEM_KEY_SCHEMA}, {TYPED_CELLS_SCHEMA}, reply_id bigint",
        ITEM_KEY,
    ),
    "transform/headers_by_model": (
        f"doc_id bigint, {HEADER_SCHEMA}, reply_id bigint",
        _DOCUMENT_KEY,
    ),
    "model/completions": (_COMPLETION_SCHEMA, ("prompt",)),
    "model/replies": INPUT_TABLES["model_replies"],
    "model/faithful_replies": INPUT_TABLES["model_replies"],
    "match/lines": (f"{_LINE_KEY_SCHEMA}, {MATCH_SCHEMA}", LINE_KEY),
    "match/items": (f"{_ROUTED_ITEM_SCHEMA}, price double, source string", ITEM_KEY),
    "match/items_by_edition": (
        f"{_ITEM_KEY_SCHEMA}, file_id bigint, price double, quantity double, {MATCH_SCHEMA}, route string",
        ITEM_KEY,
    ),
    "match/listening_gain": (
        "matched_by string, reviewed bigint, misses bigint, spelling_misses bigint",
        (),
    ),
    "match/names": (
        "catalog_id bigint, name string, matched_name string, product_id string, catalog_pos bigint, score double",
        ("catalog_id", "name"),
    ),
    "orders/nested": (f"doc_id bigint, {ORDER}", _DOCUMENT_KEY),
    "orders/blank": (
        f"doc_id bigint, mode string, cause string, prices double, status string, items array<struct<{ORDER_ITEM_SCHEMA}>>",
        _DOCUMENT_KEY,
    ),
    "orders/heads": (
        f"doc_id bigint, {HEADER_SCHEMA}, prices double, first_load int, last_load int",
        _DOCUMENT_KEY,
    ),
    "orders/items": (
        f"{_ITEM_KEY_SCHEMA}, {ORDER_ITEM_SCHEMA}, price double",
        ITEM_KEY,
    ),
    "orders/outcomes": (
        f"doc_id bigint, outcome string, {HEADER_SCHEMA}, item_count bigint, review_count bigint",
        _DOCUMENT_KEY,
    ),
    "orders/reviewed": (
        f"doc_id bigint, outcome string, {HEADER_SCHEMA}, prices double, open_count bigint, dropped_count bigint, "
        f"items array<struct<{REVIEWED_ITEM_SCHEMA}>>",
        _DOCUMENT_KEY,
    ),
    "orders/totals": (f"doc_id bigint, prices double, {_COUNTS_SCHEMA}", _DOCUMENT_KEY),
    "orders/status": (
        "doc_id bigint, header_status string, unmatched boolean, status string",
        _DOCUMENT_KEY,
    ),
    "review/item_notices": (
        f"{_ITEM_KEY_SCHEMA}, customer_name string, original_input string, matched_name string, quantity double, "
        "match_score double, message string",
        ITEM_KEY,
    ),
    "review/order_notices": (
        "doc_id bigint, cause string, message string",
        ("doc_id", "cause"),
    ),
    "review/withheld_orders": (
        "doc_id bigint, outcome string, open_count bigint, dropped_count bigint",
        _DOCUMENT_KEY,
    ),
    "review/item_states": (
        f"{_ITEM_KEY_SCHEMA}, state string, product_id string, quantity double, decision_id bigint, "
        "route string, matched_id string, ordered_quantity double",
        ITEM_KEY,
    ),
    "review/current_decisions": (
        f"{_ITEM_KEY_SCHEMA}, decision_id bigint, verdict string, product_id string, quantity double, decision_count bigint",
        ITEM_KEY,
    ),
    "catalog/rows": (
        f"{INPUT_TABLES['catalog_rows'].schema}, change string",
        INPUT_TABLES["catalog_rows"].key,
    ),
    "catalog/aliases": (
        "catalog_id bigint, name string, product_id string, votes bigint, total_votes bigint",
        ("catalog_id", "name"),
    ),
    "learned/name_votes": (
        "catalog_id bigint, name string, product_id string, meant string, votes bigint",
        (),
    ),
    "learned/confusions": ("seen string, meant string", ()),
    "learned/unit_prices": ("clue bigint, log_price double, weight double", ()),
    "rejects/uploads": (_REJECTED_UPLOAD_SCHEMA, _DOCUMENT_KEY),
    "rejects/unrecognised_uploads": (_UNRECOGNISED_UPLOAD_SCHEMA, _DOCUMENT_KEY),
    "rejects/unreadable_photos": (
        f"doc_id bigint, line_pos int, {_FAILURE_SCHEMA}",
        _DOCUMENT_KEY,
    ),
    "rejects/unreadable_pdfs": (
        f"doc_id bigint, page_no int, {_FAILURE_SCHEMA}",
        _DOCUMENT_KEY,
    ),
    "rejects/tables": (_REJECTED_TABLE_SCHEMA, ("doc_id", "page_no", "table_no")),
    "rejects/blank_order_rows": (_REJECTED_ROW_SCHEMA, LINE_KEY),
    "rejects/prompts": (_COMPLETION_SCHEMA, ("prompt",)),
    "rejects/rows": (_REJECTED_ROW_SCHEMA, LINE_KEY),
    "rejects/table_rows": (_REJECTED_ROW_SCHEMA, LINE_KEY),
    "rejects/quarantine": (_REJECTED_ROW_SCHEMA, LINE_KEY),
    "rejects/other_widths": (
        "doc_id bigint, row_pos int, reason string, cells array<string>",
        ("doc_id", "row_pos"),
    ),
    "rejects/unrepaired_rows": (
        f"{_LINE_KEY_SCHEMA}, row_class string, cells array<string>",
        LINE_KEY,
    ),
    "rejects/unparsed_documents": ("doc_id bigint, reply_count bigint", _DOCUMENT_KEY),
    "rejects/unanswered_headers": ("doc_id bigint", _DOCUMENT_KEY),
    "rejects/replies": (
        f"{INPUT_TABLES['model_replies'].schema}, verdict string, invented int, lost int",
        ("reply_id",),
    ),
    "rejects/decisions": (
        f"{INPUT_TABLES['review_decisions'].schema}, reason string",
        ("decision_id",),
    ),
    "rejects/catalog_files": (
        "file_id bigint, catalog_id bigint, file_name string, reason string",
        ("file_id",),
    ),
}

# Append-only table groups, committed one batch at a time by streaming jobs and resumable runs.
BATCHED_TABLES = {
    "arrivals/accepted_items": _ROUTED_ITEM_SCHEMA,
    "arrivals/review_items": _ROUTED_ITEM_SCHEMA,
    "arrivals/refused_uploads": _REJECTED_UPLOAD_SCHEMA,
    "arrivals/unrecognised_uploads": _UNRECOGNISED_UPLOAD_SCHEMA,
    "arrivals/rejected_tables": _REJECTED_TABLE_SCHEMA,
    "arrivals/rejected_rows": _REJECTED_ROW_SCHEMA,
    "matched/lines": f"{_LINE_KEY_SCHEMA}, price double, {MATCH_SCHEMA}, route string",
    "parsed/pages": "doc_id bigint, page_no int, page_count int, row_count bigint",
    "finished/orders": "doc_id bigint, resumed_from string, item_count bigint, review_count bigint, prices double",
    "finished/items": f"{_ITEM_KEY_SCHEMA}, quantity double, price double, {MATCH_SCHEMA}, route string",
    "finished/rejected_rows": _REJECTED_ROW_SCHEMA,
}


@dataclass(frozen=True)
class Outputs:
    """Provides access to the output tables under ``folder`` by name, e.g. ``outputs["match/lines"]``."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Outputs":
        """Return the outputs in ``output_dir``, or in a new directory in the session's shared scratch space if None."""
        return cls(spark, output_dir or new_scratch_path(spark, "outputs"))

    def __getitem__(self, name: str) -> Table | BatchedTable:
        if name in BATCHED_TABLES:
            return BatchedTable(self.spark, self.path(name), BATCHED_TABLES[name])
        return Table(self.spark, self.path(name), *TABLES[name])

    def batches(self, group: str) -> BatchLog:
        """Return the batch log for a table group in ``BATCHED_TABLES``."""
        return BatchLog(self.spark, self.path(group))

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.folder}/{name}"
