"""Test bin-packing local search against brute-force swaps, and packed sequences against tokenizer output."""

import math
import random
from collections import defaultdict
from itertools import combinations, permutations, product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs, packing
from orderloom.llm.bin_search import best_fit_decreasing, improve_packing
from orderloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    plain_ids,
    get_explain_output,
)


def reference_chunks(docs, capacity):
    for doc_id, text, *_ in docs:
        ids = np.array([*plain_ids(text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def collect_and_validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_reaches_local_optimum(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, lengths, 30)
    assert sorted(item for items in bins for item in items) == list(
        range(len(lengths))
    ) and len(bins) <= len(initial_bins)
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(0 < sum(item_lengths) <= 30 for item_lengths in lengths_by_bin)
    for fuller, emptier in permutations(lengths_by_bin, 2):
        for num_removed, num_added in (
            ((0, 1), (1, 1), (2, 1), (1, 2)) if sum(fuller) >= sum(emptier) else ()
        ):
            swaps = product(
                combinations(fuller, num_removed), combinations(emptier, num_added)
            )
            gains = [sum(added) - sum(removed) for removed, added in swaps]
            assert not any(0 < gain <= 30 - sum(fuller) for gain in gains)


def test_local_search_uses_fewer_bins_than_best_fit():
    rng, lengths = random.Random(0), []
    for _ in range(100):
        first = rng.randint(600, 760)
        second = rng.randint(600, 760)
        lengths += [first, second, 2048 - first - second]
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert (
        len(initial_bins) == 110
        and len(improve_packing(initial_bins, lengths, 2048)) <= 102
    )


def test_underfull_sequences_are_repacked_across_tasks(spark):
    # Each task sees documents of a single length, and no two long documents fit in one sequence.
    long_rows, short_rows = (
        [(i, "the" + " the" * (num_tokens - 2), None) for i in range(40)]
        for num_tokens in (40, 24)
    )
    docs = spark.createDataFrame(long_rows, DOCUMENTS_SCHEMA).union(
        spark.createDataFrame(short_rows, DOCUMENTS_SCHEMA)
    )
    assert (
        len(
            collect_and_validate_sequences(
                pack_documents(docs, capacity=64).collect(), 64
            )
        )
        == 40
    )


@pytest.mark.parametrize("numbered", [True, False])
def test_length_sorted_input_packs_close_to_lower_bound(spark, numbered):
    # Short documents can fill sequences on their own, but each long one needs seven short ones to fill its sequence.
    lengths = [4] * 7000 + [36] * 1000
    rows = [
        (i if numbered else None, "the" + " the" * (num_tokens - 2), None)
        for i, num_tokens in enumerate(lengths)
    ]
    chunks = pack_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), capacity=64
    ).collect()
    assert sorted(row.length for row in chunks) == lengths
    num_sequences = len(collect_and_validate_sequences(chunks, 64))
    assert num_sequences <= 1.03 * sum(lengths) / 64


def test_repacking_scales_task_count_not_task_size(spark, capsys):
    pooled_df = packing._repartition_underfull(
        spark.range(8000).selectExpr("id DIV 2 AS sequence_id"), pool_pieces=100
    )
    pool_counts_df = (
        pooled_df.selectExpr("spark_partition_id() AS task", "pool")
        .distinct()
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in pool_counts_df.collect()] == [
        packing.POOLS_PER_TASK
    ] * 10
    assert (
        get_explain_output(
            pooled_df.groupBy("pool").applyInArrow(lambda pool: pool, pooled_df.schema),
            capsys,
        ).count("Exchange")
        == 1
    )


def test_edge_case_rows_are_packed_losslessly_with_small_pools(odd_docs):
    chunks_df = pack_documents(odd_docs, capacity=512, pool_pieces=5)
    rows = chunks_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_chunks(EDGE_CASE_ROWS, 512)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in collect_and_validate_sequences(rows, 512).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    } == expected
    assert all(
        4 * row.sequence_length == len(expected[row.sequence_id]) for row in rows
    )


def test_empty_table(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_job_sequence_count_is_within_one_of_lower_bound(
    spark, corpus_dir, corpus_rows
):
    rows = jobs.pack_sequences(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*row[:4], crc32(row[4])) for row in reference_chunks(corpus_rows, 2048)
    )
    assert (
        len(collect_and_validate_sequences(rows, 2048))
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
