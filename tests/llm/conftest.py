import pyarrow.parquet as pq
import pytest

from marginbook.sources.constants import create_constant_table


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the directory containing 1,000 sample documents with their labels, benchmark and conversations."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    """Return the sample texts keyed by document ID."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: create_constant_table(spark, rows, "doc_id bigint, text string")
