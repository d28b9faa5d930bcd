"""Test corpus job output schemas, parity with reference SQL queries, and the CLI."""

import duckdb
import pytest

from orderloom.llm import jobs, statements
from orderloom.llm.__main__ import JOBS, main
from tests.llm.corpora import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA, to_multiset
from tests.llm.test_warc import PAGES_SCHEMA

SCHEMAS_BY_JOB = {
    jobs.archive_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    jobs.check_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.export_token_ids: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.find_personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    jobs.fingerprint_documents: "doc_id bigint, n_paragraphs bigint, fingerprint string",
    jobs.group_duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.group_near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.group_spelling_variants: "word string, form string, root string, n bigint, n_near bigint, form_n bigint",
    jobs.mix_sources: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, "
    "first_slot bigint",
    jobs.pack_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    jobs.rate_toxicity: "doc_id bigint, held_out boolean, score double, predicted int, spans string",
    jobs.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int, home_shard int",
    jobs.whiten_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
    "explained double, identity_error double",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty corpus")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, toxic int",
        "pages": PAGES_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_writes_empty_output_with_expected_schema(
    spark, empty_dir, tmp_path, job
):
    main([job.__name__, "--input", empty_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / job.__name__))
    assert (
        ", ".join(map(" ".join, output_df.dtypes)) == SCHEMAS_BY_JOB[job]
        and output_df.isEmpty()
    )


STATEMENTS_BY_JOB = {
    jobs.archive_pages: statements.ARCHIVED_PAGES,
    jobs.group_duplicate_embeddings: statements.DUPLICATE_EMBEDDING_GROUPS,
    jobs.group_near_duplicates: statements.NEAR_DUPLICATE_GROUPS,
    jobs.group_spelling_variants: statements.SPELLING_VARIANTS,
}


@pytest.mark.parametrize("job", STATEMENTS_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    conn = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    assert to_multiset(job(spark, corpus_dir).collect()) == to_multiset(
        conn.sql(STATEMENTS_BY_JOB[job]).fetchall()
    )
