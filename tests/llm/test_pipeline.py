"""Test the corpus pipeline end to end, checking the output of each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.pii_patterns import find_pattern_spans
from orderloom.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, plain_ids, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_groups


def run_stages(spark, docs, input_dir):
    """Run the stages in order and return their rows by stage name. All but the last must preserve the schema."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, input_dir))
        assert name == "packing" or result_df.dtypes == docs.dtypes
        docs, results[name] = result_df, result_df.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_stages(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )


def test_drops_toxic_documents_and_keeps_clean_ones(spark, corpus_dir, results):
    retained_ids = {row.doc_id for row in results["toxicity"]}
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()
    outcomes = to_multiset((row.toxic, row.doc_id in retained_ids) for row in labels)
    assert outcomes[1, False] > 0 == outcomes[0, False]


def test_keeps_one_document_per_near_duplicate_group(results):
    expected = [
        doc_id
        for doc_id, _, _, is_kept in reference_groups(results["toxicity"], 5)
        if is_kept
    ]
    assert sorted(row.doc_id for row in results["near_dedup"]) == sorted(expected)
    assert len(expected) < len(results["toxicity"])


def test_redacts_pii_and_leaves_other_documents_unchanged(results):
    pii_free_rows = {
        row for row in results["near_dedup"] if not set(row.text) & set("0123456789@")
    }
    assert pii_free_rows <= set(results["pii"]) != set(results["near_dedup"])
    assert all(
        not find_pattern_spans(row.text) and row.n_chars == len(row.text)
        for row in results["pii"]
    )


def test_mixing_meets_source_targets(results):
    word_counts = Counter()
    max_doc_words = max(len(split_words(row.text)) for row in results["pii"])
    for row in results["mixing"]:
        word_counts[row.source] += len(split_words(row.text))
    targets = reference_targets([(row.text, row.source) for row in results["pii"]])
    assert all(
        abs(word_counts[source] - target) <= max_doc_words / 2 + 1
        for source, target in targets.items()
    )


def test_packs_all_tokens_from_mixing_stage(spark, corpus_dir, results):
    chunks = results["packing"]
    assert sum(row.length for row in chunks) == sum(
        len(plain_ids(row.text)) + 1 for row in results["mixing"]
    )
    assert to_multiset(
        row[:5] for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == to_multiset(row[:5] for row in chunks)


def test_edge_case_rows(spark, odd_docs, corpus_dir):
    results = run_stages(
        spark, odd_docs.withColumn("n_chars", F.lit(None).cast("bigint")), corpus_dir
    )
    assert to_multiset(row[:3] for row in results["pii"]) == to_multiset(
        set(EDGE_CASE_ROWS)
    )
    assert (
        sum(row.piece == 0 for row in results["packing"]) == len(results["mixing"]) > 0
    )


def test_empty_table(spark, no_docs, corpus_dir):
    assert not any(run_stages(spark, no_docs, corpus_dir).values())
