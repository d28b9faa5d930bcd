"""Expected results for the jobs upstream of matching. Each property is named after its job."""

import functools
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.plain import cleaning
from tests.plain.rows import (
    count,
    documents,
    group_rows_by,
    index_rows_by,
    sort_rows_by,
)
from tests.plain.values import (
    COLUMNS,
    WHITESPACE,
    COLUMN_HEADERS,
    extract_bracketed_text,
    codes,
    coerce,
    parse_date,
    json_kind,
    passes,
    parse_strict_json,
    typed,
    evaluate_cell,
)

MODE_BY_EXTENSION = {"pdf": "pdf", "png": "img", "jpg": "img", "jpeg": "img"}
CONTENT_TYPES = ("application/pdf", "image/png", "image/jpeg", "image/jpg")


def result(method):
    """Wrap a method as a cached property that collects its rows into a list. Rows may contain extra columns."""
    return functools.cached_property(lambda self: list(method(self)))


def _deduplicated_table(table_name, *key_columns):
    return result(
        lambda self: index_rows_by(self.delivered(table_name), *key_columns).values()
    )


def _extract_reply_cells(record, default):
    cells = [record.get(header, default) for header in COLUMN_HEADERS]
    return {
        column: str(cell) if isinstance(cell, str) else None
        for column, cell in zip(COLUMNS, cells)
    }


def _flatten_children(parents, field):
    return [child for parent in parents for child in (parent or {}).get(field) or []]


class ReferenceStages:
    uploads = _deduplicated_table("uploads", "doc_id")
    pages = _deduplicated_table("ocr_pages", "doc_id", "page_no")
    layouts = _deduplicated_table("ocr_layout", "doc_id", "page_no")
    text_lines = _deduplicated_table("text_lines", "doc_id", "line_pos")
    raw_rows = _deduplicated_table(
        "raw_rows", "doc_id", "page_no", "table_no", "row_no"
    )
    raw_headers = _deduplicated_table("raw_headers", "doc_id", "save_no")
    raw_lines = _deduplicated_table("raw_lines", "doc_id", "row_pos", "sub_pos")
    catalog_rows = _deduplicated_table("catalog_rows", "catalog_id", "catalog_pos")
    catalog_files = _deduplicated_table("catalog_files", "file_id")
    replies = _deduplicated_table("model_replies", "reply_id")
    decisions = _deduplicated_table("review_decisions", "decision_id")

    def __init__(self, data_dir):
        self.folder = data_dir
        self.variants = {
            kind: {} for kind in ("script", "typo", "synonym", "unit", "title")
        }
        for row in self.delivered("text_variants"):
            self.variants[row["kind"]][row["variant"]] = row["standard"]
        self.catalogs = group_rows_by(
            sort_rows_by(self.catalog_rows, "catalog_pos"), "catalog_id"
        )
        self.upload_of = index_rows_by(self.upload_intake, "doc_id")

    def delivered(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def products_of(self, doc_id):
        return self.catalogs.get(self.upload_of.get(doc_id, {}).get("catalog_id"), [])

    @result
    def upload_intake(self):
        for row, *duplicates in group_rows_by(
            self.delivered("uploads"), "doc_id"
        ).values():
            _, dot, extension = (
                (row["path"] or "").split("/")[-1].lower().rpartition(".")
            )
            extension = extension if dot else None
            violations = {
                "missing_path": not row["path"],
                "bad_content_type": row["content_type"] not in CONTENT_TYPES,
                "unknown_type": extension not in MODE_BY_EXTENSION,
            }
            reason = next(filter(violations.get, violations), None)
            mode = None if reason else MODE_BY_EXTENSION[extension]
            yield row | dict(
                deliveries=1 + len(duplicates),
                extension=extension,
                reason=reason,
                mode=mode,
            )

    @result
    def filter_content_type(self):
        return (row for row in self.uploads if row["content_type"] in CONTENT_TYPES)

    @result
    def reject_missing_path(self):
        return (row for row in self.upload_intake if not row["path"])

    @result
    def route_by_file_type(self):
        return (
            row | dict(mode=MODE_BY_EXTENSION.get(row["extension"], "unknown"))
            for row in self.upload_intake
        )

    @result
    def html_table_rows(self):
        return cleaning.table_rows(self.pages)

    @result
    def non_table_text(self):
        return cleaning.extract_non_table_text(self.pages)

    @result
    def split_key_value(self):
        return cleaning.extract_key_values(self.pages)

    @result
    def header_map(self):
        return index_rows_by(self.split_key_value, "doc_id", "field").values()

    @result
    def extract_pdf_stage(self):
        rows_by_doc = group_rows_by(
            cleaning.concatenate_tables(self.html_table_rows), "doc_id"
        )
        field_counts = Counter(row["doc_id"] for row in self.header_map)
        for doc_id in group_rows_by(self.pages, "doc_id"):
            for row in rows_by_doc.get(
                doc_id, [dict(doc_id=doc_id, row_pos=None, cells=None)]
            ):
                yield row | dict(header_fields=field_counts[doc_id])

    @result
    def ocr_word_boxes(self):
        for page in self.layouts:
            for position, word in enumerate(
                _flatten_children(
                    _flatten_children(page["blocks"] or [], "paragraphs"), "words"
                ),
                1,
            ):
                box, coords = _flatten_children([word], "box"), [None] * 6
                if len(box) >= 3:
                    x0, y0, x2, y2 = (
                        (box[corner] or {}).get(axis) or 0
                        for corner in (0, 2)
                        for axis in "xy"
                    )
                    coords = x0, y0, x2, y2, (x0 + x2) // 2, (y0 + y2) // 2
                text = "".join(filter(None, _flatten_children([word], "symbols")))
                yield page | dict(
                    zip(("x0", "y0", "x2", "y2", "center_x", "center_y"), coords),
                    word_pos=position,
                    word=text,
                )

    @result
    def layout_text_lines(self):
        sorted_words = sort_rows_by(
            [w for w in self.ocr_word_boxes if w["word"] and w["center_y"] is not None],
            "center_y",
        )
        for first, *rest in group_rows_by(sorted_words, "doc_id", "page_no").values():
            lines = [[first]]
            for word in rest:
                if word["center_y"] - lines[-1][-1]["center_y"] > 15:
                    lines.append([])
                lines[-1].append(word)
            for position, line in enumerate(lines, 1):
                raw = " ".join(
                    word["word"] for word in sort_rows_by(line, "center_x", "word_pos")
                )
                yield first | dict(line_pos=position, raw=raw, word_count=len(line))

    @result
    def concat_tables(self):
        return cleaning.concatenate_tables(self.raw_rows)

    @result
    def drop_blank_rows(self):
        return (row for row in self.raw_rows if set(row["cells"] or []) - {None})

    @result
    def check_row_width(self):
        return (
            row | dict(width=len(row["cells"]), width_ok=len(row["cells"]) == 7)
            for row in self.concat_tables
        )

    @result
    def standardize_header(self):
        return cleaning.standardize_rows(self.raw_rows)

    @result
    def map_header_aliases(self):
        for row in self.standardize_header:
            if row["cells"] != row["title"]:
                headers = [
                    self.variants["title"].get(cell and cell.strip(WHITESPACE).lower())
                    for cell in row["title"]
                ]
                mapped = {
                    c: row["cells"][headers.index(header)]
                    for c, header in zip(COLUMNS, COLUMN_HEADERS)
                    if header in headers
                }
                yield row | dict.fromkeys(COLUMNS) | dict(
                    mapped, mapped_columns=len(mapped)
                )

    @result
    def triage_rows(self):
        return cleaning.triaged(self.raw_rows)

    @result
    def unfold_rows(self):
        return self.triage_rows

    @result
    def rows_multi_value(self):
        return (
            row
            for row in self.standardize_header
            if not row["reason"] and cleaning.explode_multi_item_row(row)[0]["is_multi"]
        )

    @result
    def rows_valid(self):
        return (row for row in self.triage_rows if row["row_class"] == "valid")

    @result
    def rows_misaligned(self):
        return (row for row in self.triage_rows if row["row_class"] == "misaligned")

    @result
    def rows_missing(self):
        return (row for row in self.triage_rows if row["blank_cells"])

    @result
    def realign_rows(self):
        return (
            cleaning.realign_row(row, self.variants["unit"])
            for row in self.rows_misaligned
        )

    @result
    def fill_missing(self):
        invalid_rows = [row for row in self.triage_rows if row["row_class"] != "valid"]
        return (
            cleaning.filled(row, self.products_of(row["doc_id"]), self.variants["unit"])
            for row in invalid_rows
        )

    @result
    def custom_line_schema(self):
        for row in self.standardize_header:
            if len(row["cells"]) == 8 and row["cells"] != row["title"]:
                remark = row["cells"][7]
                failed_columns = [
                    c
                    for c in COLUMNS
                    if not passes("code" if c == "name" else c, row[c])
                ]
                failed_columns += ["remark"] * (len(remark or "") > 10)
                yield cleaning.classify_row(
                    row | dict(remark=remark), failed_columns, row["cells"]
                )

    @result
    def clean_table_lines(self):
        return cleaning.table_lines(
            self.raw_rows, self.products_of, self.variants["unit"]
        )

    @result
    def quarantine_rows(self):
        yield from (
            row | dict(stage="table", sub_pos=1)
            for row in self.standardize_header
            if row["reason"]
        )
        for line in self.clean_table_lines:
            reasons = ["missing_name"] * (line["name"] is None)
            reasons += [
                f"bad_{column}"
                for column in ("name", "code", "unit")
                if not passes(column, line[column])
            ]
            reasons += ["bad_number"] * line["parse_failed"]
            if reasons:
                yield line | dict(stage="line", reason=reasons[0])

    @result
    def collect_text(self):
        for doc_id, rows in group_rows_by(
            sort_rows_by(self.text_lines, "line_pos"), "doc_id"
        ).items():
            fragments = [row["raw"] for row in rows if row["raw"] is not None]
            yield dict(
                doc_id=doc_id, fragments=fragments, fragment_count=len(fragments)
            )

    @result
    def correct_typos(self):
        return (
            cleaning.corrected(row, self.variants["typo"]) for row in self.text_lines
        )

    @result
    def group_goods_fragments(self):
        return cleaning.extract_goods_items(
            self.text_lines, self.variants["typo"], self.variants["unit"]
        )

    @result
    def parse_goods_text(self):
        return map(cleaning.parsed, self.group_goods_fragments)

    @result
    def clean_text_lines(self):
        return map(typed, self.parse_goods_text)

    @result
    def clean_layout_lines(self):
        lines = [
            row | dict(line_pos=(row["page_no"], row["line_pos"]))
            for row in self.layout_text_lines
        ]
        return map(
            typed,
            map(
                cleaning.parsed,
                cleaning.extract_goods_items(
                    lines, self.variants["typo"], self.variants["unit"]
                ),
            ),
        )

    @result
    def validate_cells(self):
        return (
            row | {f"{column}_ok": passes(column, row[column]) for column in COLUMNS}
            for row in self.raw_lines
        )

    @result
    def extract_codes(self):
        for row in self.raw_lines:
            yield from (
                row | dict(code_pos=pos, product_code=code)
                for pos, code in enumerate(codes(row["code"]), 1)
            )

    def _uses(self, columns):
        return Counter(
            row[column]
            for row in self.raw_lines
            for column in columns
            if row[column] is not None
        ).items()

    @result
    def eval_quantities(self):
        return (
            dict(cell=c, value=evaluate_cell(c), uses=n)
            for c, n in self._uses(["quantity", "unit_price", "price"])
        )

    @result
    def parse_numbers(self):
        for row in self.eval_quantities:
            text = (
                row["cell"]
                .replace(",", "")
                .strip(WHITESPACE)
                .translate(str.maketrans("×xX＋－（）", "***+-()"))
            )
            yield row | dict(
                number_text=text, is_filled=coerce(row["cell"])[0] != "empty"
            )

    @result
    def coerce_cells(self):
        return (
            dict(zip(("kind", "number"), coerce(cell)), cell=cell, uses=n)
            for cell, n in self._uses(COLUMNS)
        )

    @result
    def index_items(self):
        return cleaning.with_idx(self.raw_lines)

    @result
    def type_lines(self):
        return map(typed, self.index_items)

    @result
    def write_stage(self):
        return self.type_lines

    @result
    def write_stage_with_header(self):
        entries = [
            row | entry
            for row in sort_rows_by(self.raw_headers, "save_no")
            for entry in row["header"] or []
            if entry
        ]
        return index_rows_by(
            [entry for entry in entries if entry["field"] is not None],
            "doc_id",
            "field",
        ).values()

    @result
    def normalize_header(self):
        fields_by_doc = group_rows_by(self.write_stage_with_header, "doc_id")
        return (
            dict(cleaning.parse_header(fields_by_doc.get(doc_id, [])), doc_id=doc_id)
            for doc_id in group_rows_by(self.raw_headers, "doc_id")
        )

    def with_header(self, rows):
        headers = index_rows_by(self.normalize_header, "doc_id")
        return [
            row | headers.get(row["doc_id"], cleaning.parse_header([])) for row in rows
        ]

    @result
    def scan_stage(self):
        return self.with_header(self.raw_lines)

    @result
    def normalize_status(self):
        return (
            rows[0] | dict(doc_count=len(rows))
            for rows in group_rows_by(self.normalize_header, "status_text").values()
        )

    @result
    def normalize_order_date(self):
        for row in self.normalize_header:
            yield row | dict(
                date_text=row["order_date"], order_date=parse_date(row["order_date"])
            )

    @result
    def extract_json(self):
        for row in sort_rows_by(self.replies, "replied_at", "reply_id"):
            text = extract_bracketed_text(row["reply"])
            value = parse_strict_json(text)
            kind = json_kind(value)
            yield row | dict(
                value=value,
                kind=kind,
                json_text=kind and text,
                element_count=len(value) if kind == "array" else None,
            )

    @result
    def extract_fenced_json(self):
        for row in self.replies:
            parts = (row["reply"] or "").split("```")
            text = (
                re.sub("^json", "", parts[1]) if len(parts) > 2 else row["reply"] or ""
            ).strip(WHITESPACE)
            kind = json_kind(parse_strict_json(text))
            yield row | dict(fenced=len(parts) > 2, kind=kind, json_text=kind and text)

    @result
    def reply_to_row(self):
        for row in self.extract_json:
            value = (
                row["value"][0]
                if row["task"] == "realign" and row["element_count"]
                else row["value"]
            )
            if row["task"] in ("realign", "fill") and isinstance(value, dict):
                yield row | _extract_reply_cells(value, "0")

    @result
    def clean_table_lines_by_model(self):
        latest_replies = index_rows_by(
            self.reply_to_row, "doc_id", "row_pos", "sub_pos", "task"
        )
        for row in self.triage_rows:
            task = {"misaligned": "realign", "missing": "fill"}.get(row["row_class"])
            reply = latest_replies.get(
                (row["doc_id"], row["row_pos"], row["sub_pos"], task)
            )
            source = "model" if reply else "unrepaired" if task else "kept"
            yield typed(row | dict(source=source, reply_id=None) | (reply or {}))

    @result
    def clean_text_lines_by_model(self):
        valid_replies = [
            row
            for row in self.extract_json
            if row["task"] == "goods" and row["kind"] == "array"
        ]
        for reply in index_rows_by(valid_replies, "doc_id").values():
            for idx, entry in enumerate(
                entry for entry in reply["value"] if isinstance(entry, dict)
            ):
                yield typed(reply | dict(_extract_reply_cells(entry, None), idx=idx))

    @result
    def normalize_header_by_model(self):
        for doc_id, rows in group_rows_by(
            [row for row in self.extract_json if row["task"] == "header"], "doc_id"
        ).items():
            *_, latest_reply = dict(value={}, reply_id=None), *(
                row for row in rows if row["kind"] == "object"
            )
            string_fields = {
                key: value
                for key, value in latest_reply["value"].items()
                if type(value) is str
            }
            yield dict(
                doc_id=doc_id,
                customer_name=string_fields.get("customer_name"),
                order_date=string_fields.get("order_date"),
                status=(
                    string_fields["status"]
                    if string_fields.get("status") in ("completed", "pending")
                    else None
                ),
                reply_id=latest_reply["reply_id"],
            )

    @result
    def audit_model_replies(self):
        def trim_to_null(texts):
            return [text and text.strip(WHITESPACE) or None for text in texts]

        source_rows = index_rows_by(self.unfold_rows, "doc_id", "row_pos", "sub_pos")
        repairs = index_rows_by(self.reply_to_row, "reply_id")
        fragments = group_rows_by(self.text_lines, "doc_id")
        fields = group_rows_by(self.write_stage_with_header, "doc_id")
        for reply in self.extract_json:
            task, value, doc_id = reply["task"], reply["value"], reply["doc_id"]
            if reply["reply_id"] in repairs:
                values = _extract_reply_cells(
                    value if isinstance(value, dict) else value[0], None
                ).values()
                sources = map(
                    source_rows.get(
                        (doc_id, reply["row_pos"], reply["sub_pos"]), {}
                    ).get,
                    COLUMNS,
                )
            elif (task, reply["kind"]) == ("goods", "array"):
                entries = [
                    _extract_reply_cells(entry, None)
                    for entry in value
                    if isinstance(entry, dict)
                ]
                values = [
                    entry[column]
                    for entry in entries
                    for column in ("quantity", "unit_price", "price")
                ]
                sources = [row["raw"] for row in fragments.get(doc_id, [])]
            elif (task, reply["kind"]) == ("header", "object"):
                values = [
                    value[key]
                    for key in ("customer_name", "order_date")
                    if type(value.get(key)) is str
                ]
                sources = [row["field_value"] for row in fields.get(doc_id, [])]
            else:
                yield reply | dict(verdict="unusable", invented=None, lost=None)
                continue
            values, sources = trim_to_null(values), trim_to_null(sources)
            non_null_sources = list(filter(None, sources))
            invented_count = sum(
                all(text not in source for source in non_null_sources)
                for text in values
                if text and task != "fill"
            )
            lost_count = sum(
                source not in values for source in non_null_sources if task == "realign"
            )
            lost_count += sum(
                source != text
                for source, text in zip(sources, values)
                if source and task == "fill"
            )
            audit = dict(
                verdict="unfaithful" if invented_count or lost_count else "faithful",
                invented=invented_count,
                lost=lost_count,
            )
            yield reply | (
                audit
                if non_null_sources
                else dict(verdict="no_source", invented=None, lost=None)
            )

    @result
    def model_reply_health(self):
        dated_replies = [
            row | dict(reply_day=row["replied_at"].date()) for row in self.extract_json
        ]
        for rows in group_rows_by(dated_replies, "task", "reply_day").values():
            success_count = count(rows, error=None)
            unparsed_count = count(rows, error=None, kind=None)
            yield rows[0] | dict(
                calls=len(rows),
                doc_count=documents(rows),
                failed=len(rows) - success_count,
                parsed=success_count - unparsed_count,
                unparsed=unparsed_count,
            )
