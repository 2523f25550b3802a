"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import make_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return `(doc_id, text)` pairs for 1,000 realistic documents."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
