"""Test source mixing against reference targets and check that the schedule interleaves sources evenly."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    random_prose,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(docs):
    sizes = Counter()
    for text, source in docs:
        sizes[source] += len(split_words(text))
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            name: (sizes.total() - sum(capped.values()))
            * uncapped[name]
            / sum(uncapped.values())
            for name in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_meets_targets(rows, docs):
    targets = reference_targets(docs)
    sampled_words = Counter()
    for row in rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert len(rows) == len(docs) and all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in targets
    )


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, random_prose(i, 5 + i % 60), "aaabbcd"[i % 7]) for i in range(350)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("a", 1.0), ("b", 3.0), ("c", 1.0), ("c", 1.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(docs, weights):
    return plan_mix(docs, weights, budget=9000, block_words=20)


def test_blocks_are_full_and_every_schedule_prefix_follows_weights(mix):
    blocks = defaultdict(list)
    words_used = defaultdict(int)
    for row in (
        mix.segments.join(mix.documents.drop("doc_id"), "row_no")
        .orderBy("slot", "offset")
        .collect()
    ):
        assert row.offset == sum(previous.length for previous in blocks[row.slot])
        assert (
            row.start == words_used[row.doc_id, row.epoch]
            and row.start + row.length <= row.size
        )
        blocks[row.slot].append(row)
        words_used[row.doc_id, row.epoch] += row.length
    assert len(blocks) == 450 and {
        sum(row.length for row in block) for block in blocks.values()
    } == {20}
    block_counts = Counter()
    for block in blocks.values():
        [source] = {row.source for row in block}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight / 6 * block_counts.total()) <= 4
            for name, weight in zip("abcd", (1, 3, 2, 0))
        )


def test_plan_depends_on_seed_but_not_partitioning(docs, weights, mix):
    def collect_segments(plan):
        return to_multiset(plan.segments.drop("row_no").collect())

    assert collect_segments(
        plan_mix(docs.repartition(7), weights, budget=9000, block_words=20)
    ) == collect_segments(mix)
    assert collect_segments(
        plan_mix(docs, weights, budget=9000, block_words=20, seed=1)
    ) != collect_segments(mix)


def test_whole_documents_meet_targets_within_half_a_document(docs, mix):
    rows = mix.whole_documents(docs).collect()
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == pytest.approx(
        {"a": 1500, "b": 4500, "c": 3000}, abs=32
    ) and set(rows) <= set(docs.collect())


def test_whole_documents_are_written_in_schedule_order(docs, mix, tmp_path):
    sizes = dict(mix.documents.select("doc_id", "size").collect())
    words_by_doc_epoch = Counter()
    for row in mix.segments.orderBy("slot", "offset").collect():
        words_by_doc_epoch[row.doc_id, row.epoch] += row.length
    mix.whole_documents(docs).write.parquet(str(tmp_path / "mix"))
    written_ids = [
        row["doc_id"]
        for part in sorted(tmp_path.glob("mix/part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
    assert written_ids == [
        doc_id
        for (doc_id, _), sampled_words in words_by_doc_epoch.items()
        if 2 * sampled_words >= sizes[doc_id]
    ]


def test_usage_reports_first_slot_per_document(mix):
    first_slots = dict.fromkeys(range(350)) | dict(
        mix.segments.orderBy(F.desc("slot")).select("doc_id", "slot").collect()
    )
    assert dict(mix.usage().select("doc_id", "first_slot").collect()) == first_slots


def test_edge_case_rows(odd_docs):
    mix = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, (1, 2, 3)))
    assert_meets_targets(mix.usage().collect(), [row[1:] for row in EDGE_CASE_ROWS])
    mixed_df = mix.whole_documents(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    assert to_multiset(
        mixed_df.where("source = 'books'").select("doc_id").collect()
    ) == {(6,): 6, (11,): 3}


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, " ", None)]])
def test_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    usage_df = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).usage()
    assert to_multiset(usage_df.collect()) == to_multiset(
        (doc_id, 0, 0, 0.0, 0, source, None) for doc_id, _, source in rows
    )


def test_job_meets_targets(spark, corpus_dir, corpus_rows):
    assert_meets_targets(
        jobs.mix_sources(spark, corpus_dir).collect(),
        [(doc.text, doc.source) for doc in corpus_rows],
    )
