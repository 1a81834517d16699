import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_tables):
    """The sample corpus as (doc_id, text) tuples."""
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
