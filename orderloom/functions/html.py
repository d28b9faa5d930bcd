"""Parse HTML tables from OCR output into rows of cell text.

A few bytes of markup can span millions of grid positions. Rows are therefore run-length encoded as
values and the number of columns they span, so parsing time does not depend on the width of a span.
"""

import html
import re
from collections import deque
from collections.abc import Iterator

from orderloom.functions.text import WHITE_SPACE

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
_STRUCTURAL_TAG = re.compile(
    r"<(/?(?:td|th|tr|thead|tbody|tfoot|table))(?=[\s/>])([^<>]*)>", re.I
)
_LINE_BREAK = re.compile(r"</?br(?=[\s/>])[^<>]*>", re.I)
_OTHER_TAG = re.compile(r"</?[A-Za-z][^<>]*>")
_SPAN = re.compile(r"""\s(colspan|rowspan)\s*=\s*["']?\s*0*([1-9][0-9]{0,17})""", re.I)
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_GROUPED_NUMBER = re.compile(r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?")

# (value, colspan, remaining rowspan including the current row)
CellRun = tuple[str | None, int, int]


def _parse_cell_value(markup: str) -> str | None:
    if markup.isalnum():
        return markup
    if "<" in markup:
        markup = _OTHER_TAG.sub("", _LINE_BREAK.sub(" ", markup))
    text = _SPACES.sub(" ", html.unescape(markup)).strip(" ")
    return (
        text.replace(",", "")
        if "," in text and _GROUPED_NUMBER.fullmatch(text)
        else text or None
    )


def _parse_spans(attributes: str) -> tuple[int, int]:
    spans = {name: int(size) for name, size in _SPAN.findall(attributes.lower())}
    return spans.get("colspan", 1), spans.get("rowspan", 1)


def _parse_raw_rows(markup: str) -> list[list[CellRun]]:
    """Parse cells without applying rowspans. A cell ends at the next structural tag, so end tags are optional."""
    parts = _STRUCTURAL_TAG.split(_COMMENT.sub("", markup))
    rows = []
    for tag, attributes, content in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        if tag == "tr":
            rows.append([])
        elif tag in ("td", "th") and rows:
            rows[-1].append(
                (_parse_cell_value(content), *_parse_spans(attributes))
                if attributes
                else (_parse_cell_value(content), 1, 1)
            )
    return rows


def _apply_rowspans(previous_row: list[CellRun], cells: list[CellRun]) -> list[CellRun]:
    """Place ``cells`` around the rowspans carried over from ``previous_row``, padding gaps before them with nulls."""
    span_end = max(
        (index for index, (_, _, rowspan) in enumerate(previous_row, 1) if rowspan > 1),
        default=0,
    )
    row, pending = [], deque(cells)
    for value, width, rowspan in previous_row[:span_end]:
        if rowspan > 1:
            row.append((value, width, rowspan - 1))
            continue
        while width:
            value, colspan, rowspan = pending.popleft() if pending else (None, width, 1)
            if colspan > width:
                pending.appendleft((value, colspan - width, rowspan))
            row.append((value, min(colspan, width), rowspan))
            width -= min(colspan, width)
    return [*row, *pending]


def parse_table_runs(markup: str) -> Iterator[list[CellRun]]:
    """Yield the runs of each ``tr``, left to right. A merged cell appears, untruncated, in every row it spans."""
    row, has_rowspan = [], "rowspan" in markup.lower()
    for cells in _parse_raw_rows(markup):
        row = _apply_rowspans(row, cells) if has_rowspan else cells
        yield row
