"""Reference implementation for converting OCR pages and text fragments into order lines, one document at a time."""

import itertools

from tests.plain.rows import group_rows_by, sort_rows_by
from tests.plain.values import (
    COLUMNS,
    WHITESPACE,
    COLUMN_HEADERS,
    codes,
    parse_html_rows,
    is_blank,
    passes,
    typed,
    evaluate_cell,
    words,
)

DIGITS = "0123456789"
STATUSES = dict.fromkeys(["已完成", "處理中", "已結清"], "completed") | dict.fromkeys(
    ["進行中", "待處理", "未結清"], "pending"
)


def get_cells(row):
    return [row[column] for column in COLUMNS]


def table_rows(pages):
    return [
        dict(
            doc_id=page["doc_id"],
            page_no=page["page_no"],
            table_no=table_no,
            row_no=row_no,
            cells=cells,
        )
        for page in pages
        for table_no, table in enumerate(page["tables"] or [], 1)
        for row_no, cells in enumerate(parse_html_rows(table and table["html"]), 1)
    ]


def extract_non_table_text(pages):
    for page in sort_rows_by(pages, "doc_id", "page_no"):
        table_texts = ((page["tables"] or [None])[0] or {}).get("texts") or []
        texts = page["texts"] or []
        for position, text in enumerate(texts, 1):
            if (
                text is not None
                and text not in table_texts
                and text not in texts[position:]
            ):
                yield dict(
                    doc_id=page["doc_id"],
                    page_no=page["page_no"],
                    text_pos=position,
                    fragment=text,
                )


def extract_key_values(pages):
    for row in extract_non_table_text(pages):
        field, colon, value = row["fragment"].partition(":")
        if colon:
            yield row | dict(
                field=field.strip(WHITESPACE), field_value=value.strip(WHITESPACE)
            )


def parse_header(fields):
    values = {
        row["field"]: (row["field_value"] or "").strip(WHITESPACE) for row in fields
    }

    def get_first_non_empty(*keys):
        return next((values[key] for key in keys if values.get(key)), None)

    status_text = get_first_non_empty("狀態", "訂單狀態")
    return dict(
        customer_name=get_first_non_empty("請款對象", "客戶名稱", "收件者"),
        order_date=get_first_non_empty("訂單日期", "下單日期"),
        status=STATUSES.get(status_text),
        status_text=status_text,
    )


def concatenate_tables(raw_rows):
    for rows in group_rows_by(
        sort_rows_by(raw_rows, "page_no", "table_no", "row_no"), "doc_id"
    ).values():
        width = max(len(row["cells"] or []) for row in rows)
        for position, row in enumerate(rows, 1):
            cells = row["cells"] or []
            yield row | dict(
                row_pos=position,
                cells=cells + [None] * (width - len(cells)),
                source_width=len(cells),
            )


def standardize_rows(raw_rows):
    non_empty_rows = [
        row
        for row in concatenate_tables(raw_rows)
        if any(cell is not None for cell in row["cells"])
    ]
    for header, *rows in group_rows_by(non_empty_rows, "doc_id").values():
        for row in rows:
            reason = (
                "repeated_title"
                if row["cells"] in (header["cells"], COLUMN_HEADERS)
                else None
            )
            reason = reason if len(row["cells"]) == 7 else "wrong_width"
            yield row | dict(
                zip(COLUMNS, row["cells"] + [None] * 7),
                reason=reason,
                title=header["cells"],
            )


def explode_multi_item_row(row):
    parts = {
        column: codes(row[column]) if column == "code" else words(row[column])
        for column in COLUMNS
    }
    if all(len(parts[column]) <= 1 for column in COLUMNS if column != "name"):
        return [row | dict(sub_pos=1, is_multi=False)]
    del parts["line_no"]
    products = list(itertools.zip_longest(*parts.values(), fillvalue="")) or [[""] * 6]
    needs_suffix = len(products) > 1 and row["line_no"] is not None
    return [
        row
        | dict(
            zip(parts, cells),
            sub_pos=i,
            is_multi=True,
            line_no=f"{row['line_no']}-{i}" if needs_suffix else row["line_no"],
        )
        for i, cells in enumerate(products, 1)
    ]


def classify_row(row, failed_columns, cells):
    row_class = (
        "misaligned" if failed_columns else "missing" if None in cells else "valid"
    )
    return row | dict(
        failed_rules=len(failed_columns),
        failed_columns=",".join(failed_columns),
        blank_cells=sum(map(is_blank, cells)),
        row_class=row_class,
    )


def triaged(raw_rows):
    lines = [
        line
        for row in standardize_rows(raw_rows)
        if not row["reason"]
        for line in explode_multi_item_row(row)
    ]
    return [
        classify_row(
            line, [c for c in COLUMNS if not passes(c, line[c])], get_cells(line)
        )
        for line in lines
    ]


def realign_row(row, units):
    unassigned = {
        column: row[column] for column in COLUMNS if not is_blank(row[column])
    }
    assigned = {}

    def assign_first(column, source_columns):
        if source_columns:
            assigned[column] = unassigned.pop(source_columns[0])

    assign_first(
        "line_no",
        [
            c
            for c in unassigned
            if c == "line_no" and set(unassigned[c]) <= set(DIGITS + " -")
        ],
    )
    assign_first("code", [c for c in unassigned if codes(unassigned[c])])
    assign_first("unit", [c for c in unassigned if unassigned[c] in units])
    assign_first(
        "name",
        sorted(
            (c for c in unassigned if passes("name", unassigned[c])),
            key=lambda c: -len(unassigned[c]),
        ),
    )
    numbers = {
        c: evaluate_cell(unassigned[c])
        for c in unassigned
        if evaluate_cell(unassigned[c]) is not None
    }
    for a, b, c in itertools.permutations(numbers) if len(numbers) == 3 else []:
        if abs(numbers[a] * numbers[b] - numbers[c]) <= 0.01:
            assigned.update(
                quantity=unassigned.pop(a),
                unit_price=unassigned.pop(b),
                price=unassigned.pop(c),
            )
            break
    for column in [c for c in unassigned if c not in assigned]:
        assign_first(column, [column])
    for column in [c for c in COLUMNS if c not in assigned]:
        assign_first(column, list(unassigned))
    return row | dict.fromkeys(COLUMNS) | assigned


def filled(row, products, units):
    if row["row_class"] == "misaligned":
        row = realign_row(row, units)
    row = row | {column: None for column in COLUMNS if is_blank(row[column])}
    named_products = [product for product in products if product["name"] is not None]
    updates = dict(
        line_no=row["line_no"] or str(row["row_pos"]),
        filled_field=None,
        filled_value=None,
    )
    if row["name"] is None and row["code"] is not None:
        updates["name"] = next(
            (p["name"] for p in named_products if p["product_id"] == row["code"]), None
        )
    if row["code"] is None:
        updates["code"] = next(
            (p["product_id"] for p in named_products if p["name"] == row["name"]), None
        )
    amounts = {
        column: evaluate_cell(row[column])
        for column in ("quantity", "unit_price", "price")
    }
    missing_columns = [column for column, value in amounts.items() if value is None]
    if len(missing_columns) == 1 and row[missing_columns[0]] is None:
        first, second = (value for value in amounts.values() if value is not None)
        if missing_columns == ["price"]:
            updates.update(filled_field="price", filled_value=first * second)
        elif first:
            updates.update(filled_field=missing_columns[0], filled_value=second / first)
    return row | updates


def with_idx(lines):
    by_document = group_rows_by(sort_rows_by(lines, "row_pos", "sub_pos"), "doc_id")
    return [
        line | dict(idx=idx)
        for rows in by_document.values()
        for idx, line in enumerate(rows)
    ]


def table_lines(raw_rows, get_products, units):
    lines = []
    for row in triaged(raw_rows):
        line = typed(
            row
            if row["row_class"] == "valid"
            else filled(row, get_products(row["doc_id"]), units)
        )
        lines.append(
            line | {line["filled_field"]: line["filled_value"]}
            if line.get("filled_field")
            else line
        )
    return with_idx(lines)


def corrected(row, typos):
    raw = row["raw"]
    return row | dict(
        corrected=raw and "".join(typos.get(c, c) for c in raw),
        replaced=sum(c in typos for c in raw or ""),
    )


def extract_goods_items(text_lines, typos, units):
    for doc_id, rows in group_rows_by(
        sort_rows_by(text_lines, "line_pos"), "doc_id"
    ).items():
        items = []
        for row in rows:
            text = (corrected(row, typos)["corrected"] or "").strip(WHITESPACE)
            if text and items and (text[0] in DIGITS or text in units):
                items[-1]["item_text"] += " " + text
            elif text:
                items.append(
                    dict(
                        doc_id=doc_id,
                        idx=len(items),
                        first_pos=row["line_pos"],
                        item_text=text,
                    )
                )
        yield from items


def parsed(item):
    text = item["item_text"]
    code = "".join(codes(text[:7]))
    quantity_start = len(code)
    while quantity_start < len(text) and text[quantity_start] not in DIGITS:
        quantity_start = (
            max(
                (
                    text.find(")", quantity_start)
                    if text[quantity_start] == "("
                    else quantity_start
                ),
                quantity_start,
            )
            + 1
        )
    remainder = text[quantity_start:].lstrip(DIGITS + ".,×xX*/+-＋－")
    tokens = words(remainder)
    unit = tokens.pop(0) if tokens and tokens[0][0] not in DIGITS else None
    fields = (
        code,
        text[len(code) : quantity_start].strip(WHITESPACE),
        text[quantity_start : len(text) - len(remainder)],
        unit,
        *tokens,
        None,
        None,
    )
    return item | {column: value or None for column, value in zip(COLUMNS[1:], fields)}
