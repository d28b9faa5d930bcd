"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs, near_duplicates
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    random_words,
    split_words,
)

FRAGMENTS = ["a", "A", "b", "É", "é" * 9, "\0", " ", "\n", "\x1c"]


def reference_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_groups(docs, width):
    shingle_sets = {
        doc_id: reference_shingles(text, width) for doc_id, text, *_ in docs
    }
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return words


def make_near_duplicate_docs():
    """Build copies near the similarity threshold, a transitive chain with dissimilar ends, and texts sharing only a passage."""
    rng, texts = random.Random(0), []
    for seed in range(4):
        texts += [
            apply_random_edits(random_words(seed, 150), rng.randint(0, 4), rng)
            for _ in range(40)
        ]
    texts.append(random_words("chain", 120))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        random_words("passage", 80) + random_words(seed, 15) for seed in range(100, 130)
    ]
    # The first two texts share 8 of 10 shingles, exactly meeting the Jaccard threshold.
    texts += [
        list("abcdefghijklmn"),
        list("ABCDEFGHIJKL"),
        ["É"],
        ["é"],
        ["short", "one"],
        ["Short\tone"],
        [],
        [],
    ]
    ids = rng.sample(range(10_000), len(texts))
    return [(doc_id, " ".join(words), None) for doc_id, words in zip(ids, texts)]


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    hashes, offsets = MinHash(3).shingle_sets(pa.array(texts))
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    reference_sets = [reference_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in reference_sets]
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(reference_sets, 2)
    ]


def test_pruning_thresholds_match_posterior():
    minhash = MinHash(miss_probability=0.006)
    rates = np.linspace(0, 1, 200_001)
    for num_compared, min_matches in minhash.least_matches.items():
        densities = (
            rates**matches * (1 - rates) ** (num_compared - matches)
            for matches in (min_matches - 1, min_matches)
        )
        pruned_prob, retained_prob = (
            density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
            for density in densities
        )
        assert pruned_prob < 0.001 <= retained_prob


def test_prunes_dissimilar_pairs_and_keeps_similar_pairs():
    minhash = MinHash()
    rng = random.Random(1)
    words = random_words(1, 400)
    texts = [
        " ".join(apply_random_edits(words, num_edits, rng))
        for num_edits in [0] + [8] * 50 + [40] * 50
    ]
    sizes, _, signatures = minhash.sign(pa.array(texts))
    zeros = np.zeros(len(texts), np.int64)
    row_ids = np.arange(len(texts))
    tile = {
        "bucket": zeros,
        "low_block": zeros,
        "high_block": zeros + 1,
        "block": np.minimum(row_ids, 1),
    }
    batch = pa.record_batch(
        tile | {"label": row_ids, "n_shingles": sizes, "signature": signatures}
    )
    assert np.concatenate(
        [right for _, right in minhash.survivors(batch)]
    ).tolist() == list(range(1, 51))


@pytest.mark.parametrize("block_units", [512, 6])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, configure, block_units
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs = make_near_duplicate_docs()
    groups_df = find_near_duplicates(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), block_units=block_units
    )
    assert to_multiset(groups_df.drop("row_key").collect()) == to_multiset(
        reference_groups(docs, 5)
    )


def make_templated_docs(count, unique_word_count_fn):
    template = random_words("template", 200)
    return [
        (i, " ".join(template + random_words(i, unique_word_count_fn(i))), None)
        for i in range(count)
    ]


def test_templated_doc_groups_match_brute_force(spark):
    # Two of these documents are near-duplicates if they have at most 49 non-template words combined.
    docs, rng = make_templated_docs(150, lambda i: 20 + i % 25), random.Random(2)
    docs += [
        (1000 + doc_id, " ".join(apply_random_edits(text.split(), 4, rng)), None)
        for doc_id, text, _ in docs[::3]
    ]
    docs += [
        (2000 + doc_id, " ".join(text.split()[40:]), None)
        for doc_id, text, _ in docs[:150:7]
    ]
    groups_df = find_near_duplicates(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), block_units=16
    )
    assert to_multiset(groups_df.drop("row_key").collect()) == to_multiset(
        reference_groups(docs, 5)
    )


def test_docs_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    tile_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    groups_df = find_near_duplicates(
        spark.createDataFrame(make_templated_docs(600, lambda _: 36), DOCUMENTS_SCHEMA),
        block_units=64,
    )
    assert (
        groups_df.where("kept").count() == 600
        and tile_dfs[0].count() > 600
        and tile_dfs[1].isEmpty()
    )


def test_edge_case_rows(spark, odd_docs):
    null_id_copy_df = odd_docs.where("doc_id = 1").withColumn(
        "doc_id", odd_docs.doc_id + None
    )
    docs = odd_docs.union(null_id_copy_df)
    expected = [
        (doc_id, len(reference_shingles(text, 5)), doc_id, i != 6)
        for i, (doc_id, text, _) in enumerate(EDGE_CASE_ROWS)
    ]
    assert to_multiset(
        find_near_duplicates(docs).drop("row_key").collect()
    ) == to_multiset([*expected, (None, 116, 1, False)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and to_multiset(
        row[:3] for row in deduplicated_df.collect()
    ) == to_multiset(set(EDGE_CASE_ROWS))


def test_empty_table(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_job_uses_four_word_shingles(spark, corpus_dir, corpus_rows):
    assert to_multiset(
        jobs.group_near_duplicates(spark, corpus_dir).collect()
    ) == to_multiset(reference_groups(corpus_rows, 4))
