import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small_tables) -> dict[int, str]:
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
