"""Edge-case input rows for every job. All data is synthetic, including the model replies."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2025, 4, 14, 12, tzinfo=UTC)
END_OF_DAY = datetime(2025, 4, 14, 23, 59, 59, 999_999, tzinfo=UTC)
MIDNIGHT = datetime(2025, 4, 15, tzinfo=UTC)
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
COLUMN_HEADERS = ["項次", "品號", "品名", "數量", "單位", "單價", "小計"]

CATALOG = 9001
NAMELESS = 9002
EMPTY_FIRST = 9003
NEW_CATALOG = 9004
PDF, PHOTO, ROWS, WIDE_ROWS, LINES, LOST_LINES, BLANK_PDF, BLANK_PHOTO, EMPTY_FILE = (
    range(2**53 + 1, 2**53 + 10)
)
MISREAD_LINES_DOC_ID = -100

SPECIAL_CHARS_NAME = ' 白菜,"大"\\小\r\n次日\r到 '

PRODUCTS = [
    ("G005010", "豆干"),
    (None, "苦瓜"),
    ("D011010", "苦瓜"),
    ("N001020", None),
    ("N001020", "光鴨"),
    ("007", "frozen mild pickle"),
    ("A000001", "𩵚魠魚片"),
    ("A000002", " "),
    ("", SPECIAL_CHARS_NAME),
    ("A000003", "Frozen Mild Pickle"),
    ("A000003", "醃黃瓜"),
    ("A000004", "急凍山藥丁"),
]

TABLE_ROWS = [
    None,
    [None] * 7,
    [" No. ", "SKU", "品名", "Qty", "unit", "Price", "qty"],
    ["1", "G005010", "豆干", "15", "", "40", "600"],
    ["2", "光鴨", "N001020", "斤", "360", "3", "120"],
    ["3", "N001020", None, "2", "斤", "50", None],
    [None, None, "苦瓜", None, "斤", "0", "10"],
    ["5", " ", "豆干", "3×4", "斤", None, "1,200"],
    ["7", "D011010N001020", f"苦瓜{WIDE_SPACE}光鴨", "2 3", "斤", "10 20", "20 60"],
    [None, "D011010 N001020", None, None, None, None, None],
    ["8 9", None, None, None, None, None, None],
    ["備註", "冷藏", "請早上送到", "abc", "公斤公斤公斤", "$5", "12d"],
    ["", "", "", "", "", "", ""],
    ["１２", "tofu", "tofu", "１.５", "kg", "٣", "."],
    ["13", "123", "豆干", "1\n", "斤", "2", "2"],
    COLUMN_HEADERS,
    [" No. ", "SKU", "品名", "Qty", "unit", "Price", "qty"],
    ["only", "two"],
    [],
]

TABLE_HTML = (
    "<TABLE><thead><tr>"
    + "".join(f"<th>{header}</th>" for header in COLUMN_HEADERS)
    + "</tr></thead>"
    "<tr><td>1<td>G005010<td><b>豆</b>干<br/>&lt;新&gt;&nbsp;<td>2<td rowspan=3>斤<td>600<td>1,200.50"
    "<TR><TD>2</TD><td colspan='2'>光鴨</td><td>3&#215;4</td><td>1,20</td><td></td></TR>"
    '<tr><td colspan="2" rowspan="9">合計</td></tr><tr></tr><tr><td>結束'
)

FIRST_PAGE_TEXTS = ["狀態:待處理", None, "備註:冷藏", "電話：1", ":", "簽名:甲"]
SECOND_PAGE_TEXTS = [
    "狀態: 處理中 ",
    "狀態:x",
    "狀態: 處理中 ",
    "下單日期:2025-03-25 10:30",
]

CELL_VALUES = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "None",
    "007",
    "1,200",
    "１２",
    "３．５",
    "（2＋3）x4",
    "1/0",
    "3-5",
    "1e3",
    "-.5",
    "5.",
]

ORDER_ITEM_NAMES = [
    None,
    "",
    " ",
    WIDE_SPACE,
    "豆干",
    "苦瓜",
    "𩵚魠片",
    "pickle mild frozen",
    "FROZEN MILD PICKLE",
    f"frozen{NO_BREAK}frozen",
    "豆干" + "，請分兩袋" * 60,
    SPECIAL_CHARS_NAME,
    "急冻山药丁",
    "急山丁",
    "無關",
    "豆千",
]

MODEL_REPLIES = [
    (
        "realign",
        5,
        '好的：\n```json\n[{"\\u54c1名": "光鴨", "數量": 1.50, "數量": 3e0, "單價": true, "小計": null}]\n```',
    ),
    ("realign", 5, '[1, {"品名": "光鴨"}]'),
    ("fill", 6, '[{"品名": "光鴨"}]'),
    ("fill", 6, '{"品名": "光鴨", "單位": ["斤"], "小計": -0}'),
    ("fill", 4, '{"品名": "豆干"}'),
    ("fill", None, "{}"),
    ("goods", None, '[{"品名": "豆干", "數量": "2x3"}, null, [], {}]'),
    ("goods", None, '{"品名": "豆干"}'),
    (
        "header",
        None,
        '{"customer_name": 7, "order_date": " 2025-3-1", "status": "Pending"}',
    ),
    ("header", None, '{"a": NaN}'),
    ("header", None, '{"a": 1} {"b": 2}'),
    ("header", None, '{"a": [1,]}'),
    ("header", None, '{"a": "line\nbreak"}'),
    ("header", None, f"```JSON\n[]\n``` ```{WIDE_SPACE}[]```"),
    ("header", None, f"```json{WIDE_SPACE}[]```"),
    ("header", None, "} ``` {"),
    ("header", None, None),
]

DATE_STRINGS = [
    "2025-3-5 10:30",
    "2025年12月31日",
    "20240229",
    "2025/02/29",
    "2025-3/5",
    "1899.1.1",
    "２０２５-3-5",
    "2025-13-1",
]


def workbook(rows_xml: str, shared: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet, stored as ``sheet2.xml``, contains the given ``row`` elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(**targets):
        entries = [
            f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{path}"/>'
            for rel_id, (rel_type, path) in targets.items()
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheets_xml = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    parts = {
        "_rels/.rels": build_rels_xml(a=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>',
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


WORKBOOK = workbook(
    '<row><c r="B1" t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c><c r="AB1" t="s"><v>0</v></c></row>'
    '<row><c r="B2" t="inlineStr"><is><r><t> 雞</t></r><r><t>蛋 </t></r></is></c><c r="AA2"><v>1.2E3</v></c></row>'
    '<row><c r="A3"><v>5</v></c><c r="B3"/></row><row><c r="AA9"><v>1.5</v></c></row>',
    shared="<si><r><t>品</t></r><r><t>名</t></r></si><si><t>品號</t></si>",
)

CATALOG_FILES = [
    (NEW_CATALOG, "new.XLSX", WORKBOOK),
    (CATALOG, "cut.xlsx", WORKBOOK[:300]),
    (CATALOG, "untitled.xlsx", workbook('<row><c r="A1"><v>1</v></c></row>')),
    (CATALOG, "none.xlsx", None),
    (
        CATALOG,
        "update.csv",
        '品名,品號,品名\r\n"老""豆"",干\r\n\\",G005010,x\r\n\r\n,\r\n鴨\r\n全鴨,N001020'.encode(
            "utf-8-sig"
        ),
    ),
    (
        CATALOG,
        "later.Csv",
        "品號,品名\nZ000002,無關物\nB000001,甲\nB000001,乙\n".encode(),
    ),
    (CATALOG, "wide.csv", "品號,品名\nA,B\n".encode("utf-16")),
    (CATALOG, "untitled.csv", "品號, 品名\nA,B\n".encode()),
    (CATALOG, "empty.csv", b""),
    (CATALOG, "notes.csv.txt", b"ignored"),
]


def _make_word(symbols, *vertices):
    return {
        "symbols": symbols,
        "box": [vertex and dict(zip("xy", vertex)) for vertex in vertices],
    }


def _make_table(html, texts):
    return {"html": html, "texts": texts}


def _make_header_fields(**fields):
    return [{"field": field, "field_value": value} for field, value in fields.items()]


OCR_WORDS = [
    _make_word(["斤", None], (50, 10), None, (61, 31)),
    _make_word(["豆", "干"], (None, None), None, (21, 10)),
    _make_word(["遠"], (-9, 30), None, (None, 42)),
    _make_word(["短"], (1, 1), (2, 2)),
    _make_word(None, None, None, None),
    None,
]

ROWS_BY_TABLE = {
    "uploads": [
        *[(PDF, CATALOG, "pdf/a.b.PDF", "image/png", b"%PDF", END_OF_DAY)] * 3,
        (PHOTO, CATALOG, "pdf/.jpeg", "image/jpg", b"", MIDNIGHT),
        (ROWS, CATALOG, "rows.pdf", "application/pdf", None, END_OF_DAY),
        (LINES, None, "lines.png", "image/png", b"x", NOON),
        (BLANK_PDF, CATALOG, "blank.pdf", "application/pdf", b"x", NOON),
        (BLANK_PHOTO, NAMELESS, "blank.jpg", "image/jpeg", b"x", NOON),
        (EMPTY_FILE, CATALOG, "empty.pdf", "application/pdf", b"", NOON),
        (-1, None, "a.pdf/b", "application/pdf", b"x", NOON),
        (-2, None, "a.", "application/pdf", b"x", NOON),
        (-3, None, "a.pdf ", "application/pdf", b"x", NOON),
        (-4, None, "a.pdf", "Application/PDF", b"x", NOON),
        (-5, None, "", None, None, NOON),
    ],
    "ocr_pages": [
        *[
            (
                PDF,
                1,
                2,
                FIRST_PAGE_TEXTS,
                [
                    _make_table(TABLE_HTML, ["備註:冷藏", None]),
                    _make_table(None, ["簽名:甲"]),
                ],
                NOON,
            )
        ]
        * 2,
        (PDF, 2, None, SECOND_PAGE_TEXTS, [None, _make_table(TABLE_HTML, None)], NOON),
        (PDF, 5000, 1, None, [_make_table(TABLE_HTML, [])], NOON),
        (BLANK_PDF, 2, 2, ["收件者:乙"], None, NOON),
        (BLANK_PDF, 3, None, [], [], NOON),
        (PHOTO, 1, 0, ["收件者:丙"], [], NOON),
    ],
    "ocr_layout": [
        *[
            (
                PDF,
                1,
                [
                    None,
                    {"paragraphs": None},
                    {"paragraphs": [None, {"words": None}, {"words": OCR_WORDS}]},
                ],
            )
        ]
        * 2,
        (PDF, 2, None),
    ],
    "text_lines": [
        *(
            (PHOTO, position * 1500, text)
            for position, text in enumerate(
                [
                    None,
                    "3斤",
                    "G005010豆干",
                    " ",
                    "3×12",
                    "斥",
                    "40 600 7",
                    "苦爪(5入) (2",
                    "包",
                    "G0050109",
                    "鴨\n1,2 5 x",
                ],
                1,
            )
        ),
        *[(PHOTO, 2**31 - 1, "𩵚魠魚片2尾")] * 2,
        (BLANK_PHOTO, 1, None),
        (BLANK_PHOTO, 2, WIDE_SPACE),
        (-1, 1, None),
    ],
    "raw_rows": [
        *(
            (ROWS, 1 + i // 8 * 5000, 1 + i // 4 % 2, 1 + i % 4 * 3000, cells)
            for i, cells in enumerate(TABLE_ROWS)
        ),
        *[(ROWS, 1, 1, 1, None)] * 2,
        (WIDE_ROWS, 1, 1, 1, COLUMN_HEADERS),
        (WIDE_ROWS, 1, 1, 2, ["1", "G005010", "tofu", "1", "kg", "2", "2", "ok"]),
        (
            WIDE_ROWS,
            1,
            1,
            3,
            ["x", "G005010", "123", "1", "kg", "2", "2", "a remark that is too long"],
        ),
        (WIDE_ROWS, 2, 1, 1, [*COLUMN_HEADERS, None]),
        (-1, 1, 1, 1, []),
    ],
    "raw_headers": [
        *[
            (
                LINES,
                1,
                _make_header_fields(
                    請款對象="甲",
                    客戶名稱=f"{WIDE_SPACE}乙 ",
                    狀態="其他",
                    訂單狀態="已完成",
                    訂單日期="2025.3.30",
                ),
            )
        ]
        * 2,
        (
            LINES,
            3,
            [
                None,
                {"field": None, "field_value": "x"},
                *_make_header_fields(請款對象="丙"),
                *_make_header_fields(請款對象=None),
            ],
        ),
        (LINES, 4, None),
        (LOST_LINES, 0, _make_header_fields(狀態="已結清")),
        *(
            (-10 - i, 2, _make_header_fields(下單日期=text))
            for i, text in enumerate(DATE_STRINGS)
        ),
        (-1, 1, []),
    ],
    "raw_lines": [
        *(
            (
                LINES,
                i // 2 * 3000,
                1 + i % 2,
                CATALOG,
                cell,
                "G005010",
                name,
                cell,
                "kg",
                CELL_VALUES[-i],
                CELL_VALUES[i - 3],
                END_OF_DAY,
            )
            for i, (name, cell) in enumerate(zip(ORDER_ITEM_NAMES, CELL_VALUES))
        ),
        *[
            (
                LINES,
                -7,
                1,
                EMPTY_FIRST,
                "1",
                "xA1234567A123456",
                "無關",
                "2",
                None,
                "3",
                "6.02",
                MIDNIGHT,
            )
        ]
        * 3,
        (LOST_LINES, 1, 1, None, None, None, "豆干", "1", None, None, "1/3", MIDNIGHT),
        (
            LOST_LINES,
            2,
            1,
            NAMELESS,
            None,
            None,
            "豆干",
            "1",
            None,
            None,
            "9" * 11,
            MIDNIGHT,
        ),
        (
            LOST_LINES,
            3,
            1,
            EMPTY_FIRST,
            None,
            None,
            "",
            "1",
            None,
            None,
            "1+" * 100 + "1",
            MIDNIGHT,
        ),
        (
            LOST_LINES,
            4,
            1,
            NEW_CATALOG,
            None,
            None,
            "雞蛋",
            "1",
            None,
            None,
            None,
            MIDNIGHT,
        ),
        *(
            (
                MISREAD_LINES_DOC_ID,
                row,
                1,
                CATALOG,
                None,
                None,
                "豆千",
                "1",
                None,
                None,
                None,
                NOON,
            )
            for row in (1, 2)
        ),
    ],
    "catalog_rows": [
        *((CATALOG, 2**53 + 3 * i, *product) for i, product in enumerate(PRODUCTS)),
        (NAMELESS, 1, "A000001", None),
        (EMPTY_FIRST, 1, "A000001", None),
        (EMPTY_FIRST, 2, "A000002", ""),
        (EMPTY_FIRST, 3, "A000003", "豆干"),
    ],
    "catalog_files": [(9000 + i, *file, NOON) for i, file in enumerate(CATALOG_FILES)],
    "model_replies": [
        *(
            (90_000 + i, ROWS, task, row, row and 1, reply, None, END_OF_DAY)
            for i, (task, row, reply) in enumerate(MODEL_REPLIES)
        ),
        *[(91_000, PHOTO, "goods", None, None, "[", "timeout", MIDNIGHT)] * 2,
        (91_001, PHOTO, "header", None, None, "[{}]", "timeout", MIDNIGHT),
    ],
    "review_decisions": [
        *[(90_001, LINES, 0, "assign", "X999999", 4.0, None, NOON)] * 2,
        (90_002, LINES, 0, "assign", None, None, None, END_OF_DAY),
        (90_004, LINES, 1, "drop", "G005010", 9.0, None, MIDNIGHT + timedelta(hours=7)),
        (
            90_003,
            LINES,
            1,
            "assign",
            "G005010",
            None,
            None,
            MIDNIGHT + timedelta(hours=7),
        ),
        (90_005, LINES, 2, "Assign", "G005010", None, None, NOON),
        (90_006, LINES, 5, "assign", "G005010", None, None, NOON),
        (90_007, LINES, 6, "assign", "D011010", 0.0, None, NOON),
        (90_008, LINES, 99, "drop", None, None, None, NOON),
        (90_009, LOST_LINES, 0, "drop", None, None, None, NOON),
        *(
            (
                90_010 + idx,
                MISREAD_LINES_DOC_ID,
                idx,
                "assign",
                "G005010",
                None,
                None,
                END_OF_DAY,
            )
            for idx in (0, 1)
        ),
    ],
    "dictated_lines": [
        *[(LINES, 1, 1, CATALOG, "豆甘")] * 2,
        (LINES, 2, 1, None, "豆甘"),
        (LINES, 3, 1, CATALOG, None),
    ],
    "char_readings": [("豆干", "dougan")],
    "text_variants": [
        ("typo", "𩵚", "土"),
        ("synonym", "無關", "豆千"),
        ("synonym", "豆千", "豆干"),
        ("synonym", "空", " "),
    ],
}


def write_edge_case_inputs(source_dir, target_dir) -> str:
    """Copy the tables from ``source_dir`` to ``target_dir``, adding the edge-case rows and randomizing row order."""
    for name, edge_case_rows in ROWS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist() + [
            dict(zip(table.column_names, row, strict=True)) for row in edge_case_rows
        ]
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
