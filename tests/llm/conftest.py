"""Fixtures for sample documents and the edge-case and empty inputs every operator must handle."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
