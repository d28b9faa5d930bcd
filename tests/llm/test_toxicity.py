"""Tests for toxicity scoring: held-out accuracy, span offsets, and edge-case labels and texts."""

import re
import tracemalloc
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from orderloom.llm import jobs, toxicity
from orderloom.llm.lexing import Tokens
from orderloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    random_prose,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# These insults are made up for the test.
INSULTS = ["zorblax", "zorblaxian", "quenk"]


def make_toxic_text(seed):
    return " ".join(
        f"{random_prose(seed * 10 + i, 12)} {INSULTS[(seed + i) % 3]}" for i in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, make_toxic_text(i) if i % 4 == 0 else random_prose(i, 40), None)
        for i in range(100, 260)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(100, 260)]
    edge_case_labels = [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (2, 0),
        (3, 0),
        (6, 0),
        (6, 0),
        (7, 0),
    ]
    edge_case_docs = [row for row in EDGE_CASE_ROWS if row[0] in (None, 2, 3, 6, 7)]
    training_dfs = spark.createDataFrame(
        docs + edge_case_docs, DOCUMENTS_SCHEMA
    ), spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    return train_toxicity(*training_dfs)


def test_learns_toxic_spans_from_document_labels(spark, model):
    text = f"😀 Größe {random_prose(1, 20)} ZORBLAX, {random_prose(2, 20)}\n“quenk” {random_prose(3, 9)} zorblaxes."
    [row] = score_toxicity(
        spark.createDataFrame([(1, text, None)], DOCUMENTS_SCHEMA), model
    ).collect()
    assert [text[start:end] for start, end in row.toxic_spans] == [
        "ZORBLAX",
        "quenk",
        "zorblaxes",
    ]
    assert row.toxicity > 0.9


def test_learns_toxic_spans_from_span_labels(spark):
    texts = [
        f"{random_prose(i, 10)} utter quenk {random_prose(-i, 10)} signature"
        for i in range(1, 30)
    ]
    docs = [
        (doc_id, text, None)
        for doc_id, text in enumerate(texts + [random_prose(i, 20) for i in range(30)])
    ]
    spans = [
        [(text.index("utter"), text.index("utter") + 11)] if "utter" in text else []
        for _, text, _ in docs
    ]
    labels = [
        (doc_id, len(doc_spans), [*doc_spans, None, (None, 3)])
        for doc_id, doc_spans in enumerate(spans)
    ]
    labels = spark.createDataFrame(
        labels, f"{LABELS_SCHEMA}, spans array<struct<start:int, end:int>>"
    )
    model = train_toxicity(spark.createDataFrame(docs, DOCUMENTS_SCHEMA), labels)
    [row] = score_toxicity(
        spark.createDataFrame([("an utter quenk, signature",)], "text string"), model
    ).collect()
    assert row.toxic_spans == [(3, 14)]


def make_labelled_row(text, insult=None):
    spans = (
        [Row(start=text.index(insult), end=text.index(insult) + len(insult))]
        if insult
        else []
    )
    return Row(text=text, toxic=bool(insult), spans=spans)


def predict_toxic_spans(model, text):
    return [
        text[span["start"] : span["end"]]
        for span in model.judge(pa.array([text]))[1][0].as_py()
    ]


def test_distributed_training_matches_local_fit_without_collecting_texts(spark):
    texts = [
        f"{random_prose(i, 2000)} {make_toxic_text(i) if i % 4 == 0 else ''}"
        for i in range(120)
    ]
    docs_df = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(len(texts))], LABELS_SCHEMA
    )
    tracemalloc.start()
    try:
        distributed_model = train_toxicity(docs_df, labels_df)
        assert tracemalloc.get_traced_memory()[1] < 10 * sum(map(len, texts))
    finally:
        tracemalloc.stop()
    local_model = fit_toxicity(
        [Row(text=text, toxic=i % 4 == 0, spans=None) for i, text in enumerate(texts)]
    )
    assert (
        distributed_model.tagger.features.tolist()
        == local_model.tagger.features.tolist()
    )
    assert distributed_model.judge(pa.array(texts[:8]))[0] == pytest.approx(
        local_model.judge(pa.array(texts[:8]))[0], abs=0.01
    )


def test_word_toxicity_depends_on_context():
    phrases = [
        ("you quenk", "quenk"),
        ("the quenk", None),
        ("quenk off", "quenk"),
        ("quenk pie", None),
    ]
    examples = enumerate(phrases * 20)
    model = fit_toxicity(
        [
            make_labelled_row(
                f"{random_prose(i, 5)} {phrase} {random_prose(-i, 5)}", word
            )
            for i, (phrase, word) in examples
        ]
    )
    assert [
        predict_toxic_spans(model, f"well then {phrase} now") for phrase, _ in phrases
    ] == [["quenk"], [], ["quenk"], []]


def test_distinguishes_non_bmp_characters():
    tokens = Tokens(["😀😡 𐐀𐐩𝟗 𐐨𐐩𝟗 𩵚𩸽"])
    assert (tokens.ends - tokens.starts).tolist() == [1, 1, 3, 3, 1, 1] and len(
        set(tokens.hashes())
    ) == 5
    model = fit_toxicity(
        [
            make_labelled_row(f"{random_prose(i, 9)} {'😀😡'[i % 2]}", "😡" * (i % 2))
            for i in range(40)
        ]
    )
    assert predict_toxic_spans(model, "so 😀 and so 😡") == ["😡"]


def reference_marginals(scores, transitions):
    """Return the marginal probability that each token in a sequence is toxic, using log-space forward-backward."""
    forward = [transitions[0] + scores[0]]
    backward = [transitions[:, 0]]
    for forward_score, backward_score in zip(scores[1:], scores[:0:-1]):
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0)
            + forward_score
        )
        backward.append(
            np.logaddexp.reduce(transitions + backward_score + backward[-1], axis=1)
        )
    log_joint = np.array(forward) + np.array(backward[::-1])
    return np.exp(log_joint[:, 1] - np.logaddexp.reduce(log_joint, axis=1)).tolist()


def test_scores_and_spans_match_per_sentence_marginals_at_any_length(spark, model):
    long_sentence = " ".join(
        random_words(5, 240) + ["quenk"] * 40 + random_words(6, 1200) + ["zorblax"]
    )
    texts = [
        long_sentence,
        make_toxic_text(3).replace("\n", " "),
        f"quenk. {long_sentence}! {random_prose(4, 20)}",
        random_prose(7, 20),
    ]
    for row in score_toxicity(
        spark.createDataFrame(zip(texts), "text string"), model
    ).collect():
        marginals = []
        for sentence in re.findall(r"[^.!]+[.!]?", row.text):
            sequences = toxicity._build_sequences(Tokens([sentence]), model.phrases)
            marginals += reference_marginals(
                model.tagger.scores_by_kind(sequences).T[sequences.kinds],
                model.tagger.transitions,
            )
        thresholded = [prob * (prob > 0.1) for prob in marginals]
        max_window_sum = max(
            sum(thresholded[start : start + 1000]) for start in range(len(thresholded))
        )
        logit = model.calibration @ [
            1,
            np.log1p(max_window_sum),
            np.log1p(min(len(thresholded), 1000) / 100),
        ]
        assert row.toxicity == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-5)
        tokens = zip(re.finditer(r"\w+|\S", row.text), marginals, strict=True)
        runs = [
            list(run)
            for is_toxic, run in groupby(tokens, lambda token: token[1] > 0.5)
            if is_toxic
        ]
        assert row.toxic_spans == [
            (run[0][0].start(), run[-1][0].end()) for run in runs
        ]
        sequences = toxicity._build_sequences(Tokens([row.text]), model.phrases)
        assert model.tagger.marginals(sequences)[1] == pytest.approx(
            marginals, abs=1e-9
        )


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(odd_docs, model):
    scored_rows = (
        score_toxicity(odd_docs, model).select("toxicity", "toxic_spans").collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 and spans == [] for score, spans in scored_rows
    )
    docs_df = odd_docs.union(
        odd_docs.limit(1).withColumn("text", F.lit(make_toxic_text(1)))
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        row[:3] for row in filtered_df.collect()
    ) == to_multiset(EDGE_CASE_ROWS)


def test_empty_tables(spark, no_docs, odd_docs):
    untrained_model = train_toxicity(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(no_docs, untrained_model).collect() == []
    assert {
        row.toxicity
        for row in score_toxicity(odd_docs, untrained_model)
        .select("toxicity")
        .collect()
    } == {0.5}


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    jobs.read_table(spark, corpus_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = jobs.read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        to_multiset(jobs.rate_toxicity(spark, input_dir).collect())
        for input_dir in (corpus_dir, str(tmp_path))
    )
    assert before == after


def test_held_out_accuracy(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labels_df = jobs.read_table(spark, input_dir, "labels")
    predictions_df = (
        jobs.rate_toxicity(spark, input_dir).where("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(
        predictions_df.select("toxic", "predicted").collect()
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 40 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 10
    )
