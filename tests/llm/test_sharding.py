"""Test sharding against a sequential reference implementation of consistent hashing with bounded loads."""

import bisect
import math
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset


def assert_balanced(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assigns_keys_to_first_clockwise_shard_with_capacity(spark, slack):
    num_shards, num_vnodes, num_docs = 7, 5, 500
    docs = spark.range(num_docs).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    vnodes_df = spark.range(num_shards).selectExpr(
        "id", f"explode(sequence(1, {num_vnodes})) AS node"
    )
    ring = sorted(vnodes_df.select(F.xxhash64("id", "node"), "id").collect())
    even_capacities = [
        num_docs // num_shards + (shard < num_docs % num_shards)
        for shard in range(num_shards)
    ]
    capacities = (
        [math.ceil((1 + slack) * num_docs / num_shards)] * num_shards
        if slack
        else even_capacities
    )
    loads, expected = Counter(), set()
    for doc_id, position in sorted(docs.collect(), key=lambda row: row.hash):
        start = bisect.bisect_left(ring, (position, 0))
        clockwise_shards = [shard for _, shard in ring[start:] + ring[:start]]
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        expected.add((doc_id, shard, loads[shard], clockwise_shards[0]))
        loads[shard] += 1

    sharded_df = assign_shards(docs, num_shards, virtual_nodes=num_vnodes, slack=slack)
    assert set(map(tuple, sharded_df.drop("hash").collect())) == expected
    assert any(shard != home_shard for _, shard, _, home_shard in expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        sorted(assign_shards(docs, num_shards).collect()) for num_shards in (24, 25)
    )
    assert_balanced(after, 25)
    assert all(
        new.home_shard in (old.home_shard, 24) for old, new in zip(before, after)
    )
    assert sum(old.shard != new.shard for old, new in zip(before, after)) < 0.08 * len(
        before
    )


def test_hot_key_overflows_across_shards(spark):
    docs = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    assert_balanced(assign_shards(docs, 24).collect(), 24)


def test_edge_case_rows_preserve_columns_and_are_written_once(
    spark, odd_docs, tmp_path
):
    sharded_df = assign_shards(odd_docs, 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    assert {(row.position, row["a.b"]) for row in rows} == {
        ("extra", "extra")
    } and "Shard" not in sharded_df.columns
    assert_balanced(rows, 4)


def test_empty_table(no_docs):
    assert assign_shards(no_docs, 24).collect() == []


def test_job_reports_sizes_and_checksums(spark, corpus_dir, corpus_rows):
    rows = jobs.shard_documents(spark, corpus_dir).collect()
    assert_balanced(rows, 24)
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 8, crc32(doc.text.encode()), "rows")
        for doc in corpus_rows
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
