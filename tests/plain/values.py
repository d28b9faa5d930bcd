"""Pure-Python reference implementations of cell parsing, name similarity and model reply parsing."""

import ast
import datetime
import functools
import json
import operator
import re
from fractions import Fraction
from html.parser import HTMLParser

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
COLUMNS = ["line_no", "code", "name", "quantity", "unit", "unit_price", "price"]
COLUMN_HEADERS = ["項次", "品號", "品名", "數量", "單位", "單價", "小計"]
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.UAdd: operator.pos,
    ast.USub: operator.neg,
}


def words(text):
    return [word for word in re.split(f"[{WHITESPACE}]", text or "") if word]


def is_blank(text):
    return not words(text)


def codes(text):
    return re.findall("[A-Z][0-9]{6}", text or "")


def _evaluate_node(node):
    if isinstance(node, ast.BinOp):
        return OPERATORS[type(node.op)](
            _evaluate_node(node.left), _evaluate_node(node.right)
        )
    if isinstance(node, ast.UnaryOp):
        return OPERATORS[type(node.op)](_evaluate_node(node.operand))
    if isinstance(node, ast.Constant):
        return float(node.value)
    raise SyntaxError


def evaluate_cell(cell):
    text = (
        (cell or "")
        .replace(",", "")
        .strip(WHITESPACE)
        .translate(str.maketrans("×xX＋－（）", "***+-()"))
    )
    if len(text) > 200:
        return None
    if re.fullmatch("[0-9０-９]+", text):
        return float(text)
    if set(text) - set("0123456789.+-*/() "):
        return None
    try:
        return _evaluate_node(
            ast.parse(re.sub(r"(?<![0-9.])0+(?=[0-9])", "", text), mode="eval").body
        )
    except (SyntaxError, KeyError, TypeError, ZeroDivisionError):
        return None


def coerce(cell):
    text = cell.replace(",", "").strip(WHITESPACE)
    if text.lower() in ("", "nan"):
        return "empty", 0.0
    unsigned = text[1:] if text[0] in "+-" else text
    if re.fullmatch("[0-9０-９]+", unsigned.replace(".", "", 1)):
        return "float" if "." in text else "int", float(text)
    return "text", None


def typed(line):
    quantity = evaluate_cell(line["quantity"])
    price = evaluate_cell(line["price"])
    parse_failed = any(
        value is None and cell is not None and coerce(cell)[0] != "empty"
        for value, cell in ((quantity, line["quantity"]), (price, line["price"]))
    )
    unit_price = None if line["unit_price"] is None else coerce(line["unit_price"])[1]
    return line | dict(
        quantity=quantity or 0.0,
        unit_price=unit_price,
        price=price or 0.0,
        parse_failed=parse_failed,
    )


def passes(column, cell):
    if cell is None:
        return True
    if column == "line_no":
        return cell.isdecimal() and len(cell) <= 4
    if column == "code":
        return any(map(str.isalpha, cell))
    if column == "name":
        return any(0x4E00 <= ord(c) <= 0x9FFF for c in cell)
    if column == "unit":
        return len(cell) <= 4
    return cell.count(".") <= 1 and cell.replace(".", "").isdecimal()


def parse_date(text):
    date_text = (text or "").split(" ")[0]
    if (
        not re.match("[0-9]{4}", date_text)
        or (date_text.isdigit() and len(date_text) != 8)
        or re.search(r"[^0-9/.年月日-]", date_text)
    ):
        return None
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%Y.%m.%d", "%Y年%m月%d日", "%Y%m%d"):
        try:
            parsed = datetime.datetime.strptime(date_text, date_format).date()
        except ValueError:
            continue
        return parsed if parsed.year >= 1900 else None
    return None


def _ratio(a, b):
    if not set(a) & set(b):
        return 0
    prev_row = [0] * (len(b) + 1)
    for char_a in a:
        row = [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
        prev_row = row
    return Fraction(200 * prev_row[-1], len(a) + len(b))


@functools.lru_cache(maxsize=8)
def _partial_ratio(a, b):
    ordered_pairs = [(x, y) for x, y in ((a, b), (b, a)) if 0 < len(x) <= len(y)]
    windows = [
        (x, y[max(start, 0) : start + len(x)])
        for x, y in ordered_pairs
        for start in range(1 - len(x), len(y))
    ]
    return max((_ratio(*pair) for pair in windows), default=0)


def _split_token_lists(a, b):
    x, y = words(a), words(b)
    return [
        sorted(tokens)
        for tokens in (x, y, set(x) & set(y), set(x) - set(y), set(y) - set(x))
    ]


def _token_ratio(a, b):
    x, y, common, only_x, only_y = _split_token_lists(a, b)
    pairs = (
        (x, y),
        (common + only_x, common + only_y),
        (common, common + only_x),
        (common, common + only_y),
    )
    return max(_ratio(" ".join(left), " ".join(right)) for left, right in pairs)


def _partial_token_ratio(a, b):
    x, y, common, only_x, only_y = map(" ".join, _split_token_lists(a, b))
    return 100 if common else max(_partial_ratio(x, y), _partial_ratio(only_x, only_y))


def measures(a, b):
    return [
        float(scorer(a, b))
        for scorer in (_ratio, _partial_ratio, _token_ratio, _partial_token_ratio)
    ]


def score(a, b):
    """Return the weighted similarity ratio as an exact fraction."""
    if not a or not b or (not set(a) & set(b) and not set(a) & set(WHITESPACE)):
        return 0
    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    if length_ratio < Fraction(3, 2):
        return max(_ratio(a, b), Fraction(95, 100) * _token_ratio(a, b))
    scale = Fraction(9 if length_ratio <= 8 else 6, 10)
    return max(
        _ratio(a, b),
        scale * _partial_ratio(a, b),
        Fraction(95, 100) * scale * _partial_token_ratio(a, b),
    )


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def parse_strict_json(text):
    try:
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict | list) else None


def extract_bracketed_text(reply):
    starts = [i for i, c in enumerate(reply or "") if c in "{["]
    ends = [i for i, c in enumerate(reply or "") if c in "}]"]
    return reply[starts[0] : ends[-1] + 1] if starts and ends else None


def json_kind(value):
    return {dict: "object", list: "array"}.get(type(value))


class _TableCellParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self.open = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
            self.open = None
        elif tag in ("td", "th"):
            self.open = {"text": "", "colspan": 1, "rowspan": 1} | dict(attrs)
            self.rows[-1].append(self.open)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.open = None

    def handle_data(self, data):
        if self.open:
            self.open["text"] += data


def parse_html_rows(markup):
    parser = _TableCellParser()
    parser.feed(markup or "")
    parser.close()
    grid = {}
    for y, row in enumerate(parser.rows):
        for cell in row:
            text = " ".join(words(cell["text"])) or None
            if text and re.fullmatch(r"[-+]?\d{1,3}(,\d{3})+(\.\d+)?", text, re.ASCII):
                text = text.replace(",", "")
            x = next(x for x in range(len(grid) + 1) if (y, x) not in grid)
            for dy in range(int(cell["rowspan"])):
                grid.update(
                    {(y + dy, x + dx): text for dx in range(int(cell["colspan"]))}
                )
    widths = [
        max((x + 1 for row, x in grid if row == y), default=0)
        for y in range(len(parser.rows))
    ]
    return [[grid.get((y, x)) for x in range(width)] for y, width in enumerate(widths)]
