"""Round-trip tests for patched frame-of-reference (PFOR) block encoding and token files."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs, patched_blocks
from orderloom.llm.token_files import read_ids, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, plain_ids

UINT32_VALUES = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))


def stored(text):
    return np.array([*plain_ids(text), 2], "<u4").tobytes()


@given(
    st.lists(st.tuples(UINT32_VALUES, st.integers(1, 90)), min_size=1),
    st.sampled_from([0, 50, 90, 100]),
)
def test_block_encoding_round_trips(runs, percentile):
    values = np.repeat(*np.array(runs).T).astype(np.uint32)
    data, offsets = patched_blocks.encode(values, percentile)
    assert (
        patched_blocks.decode(data, offsets[:-1])[: len(values)].tolist()
        == values.tolist()
    )
    last_block = values[(len(offsets) - 2) * patched_blocks.BLOCK_SIZE :]
    assert (
        patched_blocks.decode(data, offsets[-2:-1])[: len(last_block)].tolist()
        == last_block.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[17] += 8 * 300
    data, _ = patched_blocks.encode(values, 90)
    assert data[:7].tobytes() == (1_000_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[7 + 3 * 16 :].tobytes() == bytes([17]) + (300).to_bytes(2, "little")
    assert len(patched_blocks.encode(values, 100)[0]) == 7 + 12 * 16


@pytest.fixture(scope="module")
def written(odd_docs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token files") / "with space")
    return write_token_files(odd_docs, output_dir, end_id=2), output_dir


def test_edge_case_rows_round_trip_as_contiguous_stream_ordered_by_id(written):
    rows = read_token_files(*written).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        (doc_id, stored(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        sum(len(row.ids) for row in rows[:i]) // 4 for i in range(len(rows))
    ]


def test_reads_individual_documents(written):
    index_df, output_dir = written
    rows = (
        read_token_files(index_df.where("doc_id IN (1, 5, 11)"), output_dir)
        .select("doc_id", "ids")
        .collect()
    )
    assert to_multiset(rows) == to_multiset(
        (doc_id, stored(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id in (1, 5, 11)
    )


def test_missing_footer_raises():
    with pytest.raises(ValueError, match="Not a token file"):
        read_ids(pa.BufferReader(bytes(100)), 0, 1)


def test_empty_table(no_docs, tmp_path):
    assert (
        read_token_files(
            write_token_files(no_docs, str(tmp_path), end_id=2), str(tmp_path)
        ).collect()
        == []
    )


def test_job_matches_tokenizer_output(spark, corpus_dir, corpus_rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = [], 0
    for doc in sorted(corpus_rows):
        expected.append(
            (doc.doc_id, start, len(stored(doc.text)) // 4, crc32(stored(doc.text)))
        )
        start += expected[-1][2]
    assert to_multiset(
        jobs.export_token_ids(spark, corpus_dir).collect()
    ) == to_multiset(expected)
