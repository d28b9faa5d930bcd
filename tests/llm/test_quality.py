"""Test the quality filter cascade: metrics against a reference implementation, rule ordering and short-circuiting."""

import re
import time

from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs
from orderloom.llm.quality import DEFAULT_RULES, TextMetrics, apply_rules, plan_cascade
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    get_explain_output,
    random_prose,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    starts_by_trigram = {}
    for i in range(len(words) - 2):
        starts_by_trigram.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated_positions = {
        i + offset
        for starts in starts_by_trigram.values()
        if len(starts) > 1
        for i in starts
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "b", "é|", " ", " ", "\n", "\r", "\x1c", "\N{NO-BREAK SPACE}"]
        )
    ).map("".join)
)
def test_metrics_match_reference(text):
    assert tuple(
        getattr(TextMetrics(text.encode()), name) for name in METRIC_COLUMNS
    ) == reference_metrics(text)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents(spark):
    rules = {
        "slow": lambda metrics: time.sleep(0.005) or metrics.n_words < 90,
        "implied": lambda metrics: time.sleep(0.001) or metrics.n_words < 40,
        "quick": lambda metrics: metrics.n_words < 50,
    }
    docs = spark.createDataFrame(
        [(i, random_prose(i, i), None) for i in range(100)], DOCUMENTS_SCHEMA
    )
    steps = [step[:3] for step in plan_cascade(docs, rules)]
    assert steps == [("quick", 100, 50), ("slow", 50, 40), ("implied", 10, 0)]


def test_rejection_short_circuits_later_rules(spark):
    calls = spark.sparkContext.accumulator(0)
    rules = {
        "lenient": lambda metrics: calls.add(1) or False,
        "strict": lambda metrics: metrics.n_words < 80,
    }
    result_df = apply_rules(
        spark.createDataFrame(
            [(i, random_prose(i, i), None) for i in range(100)], DOCUMENTS_SCHEMA
        ),
        rules,
    )
    calls.value = 0
    assert to_multiset(result_df.select("kept", "rejected_by").collect()) == {
        (False, "strict"): 80,
        (True, None): 20,
    }
    assert calls.value == 20


def test_edge_case_results_match_evaluating_all_rules(odd_docs, capsys):
    result_df = apply_rules(odd_docs, report=METRIC_COLUMNS)
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        rejected = any(
            rule(TextMetrics((text or "").encode())) for rule in DEFAULT_RULES.values()
        )
        expected.append((doc_id, not rejected, *reference_metrics(text)))
    assert to_multiset(
        result_df.select("doc_id", "kept", *METRIC_COLUMNS).collect()
    ) == to_multiset(expected)
    plan = get_explain_output(result_df.where("kept"), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_table(no_docs):
    assert apply_rules(no_docs).collect() == []


def test_job_keeps_only_high_quality_documents(spark, corpus_dir, corpus_rows):
    rows_by_id = {
        row.doc_id: row for row in jobs.check_quality(spark, corpus_dir).collect()
    }
    assert {doc.doc_id: reference_metrics(doc.text) for doc in corpus_rows} == {
        doc_id: row[1:6] for doc_id, row in rows_by_id.items()
    }
    for label in spark.read.parquet(f"{corpus_dir}/labels.parquet").collect():
        assert rows_by_id[label.doc_id].kept == (
            label.quality == 1 and not rows_by_id[label.doc_id].base_failed
        )
