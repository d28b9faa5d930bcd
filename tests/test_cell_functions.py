"""Tests for the cell-level number, date, text, HTML and JSON functions."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.functions.html import parse_table_runs
from orderloom.functions.json_text import extract_bracketed_text, decode_json
from orderloom.functions.numbers import (
    infer_cell_type,
    parse_cell_number,
    evaluate,
    deterministic_sum_sql,
)
from orderloom.functions.text import replace_characters, tokens, trim_space
from tests.plain import values


def evaluate_columns(spark, texts, *columns):
    """Map each input string to the results of the column expressions, which read it from the ``text`` column."""
    rows = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )
    return {
        text: results[0] if len(results) == 1 else tuple(results)
        for text, *results in rows
    }


def test_evaluates_quantity_expressions(spark):
    cases = {
        "1,200": 1200,
        "007": 7,
        "１2": 12,
        "12×1242": 14904,
        "（2＋3）x4": 20,
        "3-5": -2,
        "1/2": 0.5,
        "-(-.5) * 4.": 2,
    }
    cases |= {"1+" * 99 + "11": 110, "(" * 99 + "1" + ")" * 99: 1}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "nan",
            "inf",
            "12斤",
            "12d",
            "1e3",
            "2**3",
            "1/0",
            "1 2",
            "１+1",
            "1+" * 100 + "1",
        ]
    )
    assert evaluate_columns(spark, cases, evaluate("text")) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_random_cells_matches_python_reference(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(3)

    def generate_expression(depth):
        if depth == 0:
            return rng.choice(["0", "3", "07", ".1", "2.", "19.99"])
        template = rng.choice(
            ["{}+{}", "{} - {}", "{}×{}", "{}/{}", "({})", "-{}", "+{}"]
        )
        return template.format(
            generate_expression(depth - 1), generate_expression(rng.randrange(depth))
        )

    cells = {generate_expression(rng.randint(0, 5)) for _ in range(3000)}
    cells |= {
        "".join(rng.choices("0123１.,+-*/() x\n", k=rng.randint(0, 7)))
        for _ in range(12000)
    }
    actual = evaluate_columns(
        spark,
        cells,
        evaluate("text"),
        infer_cell_type("text"),
        parse_cell_number("text"),
    )
    assert actual == {
        cell: (values.evaluate_cell(cell), *values.coerce(cell)) for cell in cells
    }


def test_deterministic_sum_matches_decimal_sum_at_any_magnitude(spark):
    groups = {
        "cents": [0.1] * 30 + [0.2],
        "huge": [1e25, 1e200, 3.0],
        "mixed": [1e12, -0.25, None],
    }
    df = spark.createDataFrame(
        [(key, amount) for key, amounts in groups.items() for amount in amounts],
        ["key", "amount"],
    )
    sums_df = df.groupBy("key").agg(F.expr(deterministic_sum_sql("amount")))
    assert dict(sums_df.collect()) == {
        "cents": 3.2,
        "huge": 1e200,
        "mixed": 1e12 - 0.25,
    }


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_dates = [
        "2025-3-5",
        "2025/03/05 10:30",
        "2025.3.5",
        "2025年3月5日",
        "20250305",
    ]
    invalid_dates = [
        None,
        "",
        "2025-3/5",
        "2025-2-30",
        "2025-0-1",
        "1899-12-31",
        "114-3-5",
        "2025-3-5\n",
        "2025-3-5T1",
        "2025",
    ]
    cases = dict.fromkeys(valid_dates, datetime.date(2025, 3, 5)) | dict.fromkeys(
        invalid_dates
    )
    assert evaluate_columns(spark, cases, parse_date("text")) == cases


def test_trims_and_tokenizes_on_exactly_the_unicode_whitespace_set(spark):
    texts = [
        f"{c}a{c}b{c}"
        for c in map(
            chr, [*range(0x100), 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000, 0xFEFF]
        )
    ]
    assert evaluate_columns(spark, texts, trim_space("text"), tokens("text")) == {
        text: (text.strip(values.WHITESPACE), values.words(text)) for text in texts
    }


@pytest.mark.parametrize(
    "table", [{}, {"a": "b", "b": "𩵚", "𩵚": "a"}, {"a": "bb", "b": "", "𩵚": "a"}]
)
def test_replaces_characters_simultaneously(spark, table):
    texts = ["ab𩵚 c", "", None]
    assert evaluate_columns(spark, texts, replace_characters("text", table)) == {
        text: text and text.translate(str.maketrans(table)) for text in texts
    }


@pytest.mark.parametrize(
    ("markup", "grid"),
    [
        (
            "<tr><td>a<br>b</td><td> &nbsp;</td><td>-1,200.50</td><td>1,20",
            [["a b", None, "-1200.50", "1,20"]],
        ),
        (
            "<TR><TH><i>x</i>&lt;b&gt;&amp;lt;<!-- <td> --></TH>stray</TR>",
            [["x<b>&lt;"]],
        ),
        (
            "<tr><td rowspan=5 colspan='2'>a<td>b<tr><td>c<tr>",
            [["a", "a", "b"], ["a", "a", "c"], ["a", "a"]],
        ),
        (
            "<tr><td colspan=0>a<td colspan=x>1 < 2<td data-colspan=3>c",
            [["a", "1 < 2", "c"]],
        ),
        ("<td>no row</td><track><thead>", []),
    ],
)
def test_parses_html_tables(markup, grid):
    assert [
        [value for value, width, _ in runs for _ in range(width)]
        for runs in parse_table_runs(markup)
    ] == grid


def test_adversarial_json_replies_do_not_fail_the_job(spark):
    # Synthetic inputs: nesting deep enough to overflow the stack, a huge number and an unpaired surrogate.
    cases = {
        "[" * 200_000 + "]": None,
        '{"a": ' + "9" * 9000 + "}": "9" * 9000,
        r'{"a": "\ud800!"}': "?!",
    }
    decoded = decode_json(extract_bracketed_text("text"), ["a"])
    assert (
        evaluate_columns(
            spark, cases, F.get(decoded["objects"], 0)["members"][0]["text"]
        )
        == cases
    )
