"""Fixtures for the corpus operators: an edge-case corpus, an empty corpus and the smallest dataset."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` in several partitions, with extra columns that collide with operator column names."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus_rows(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
