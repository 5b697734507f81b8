import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(medium_dir) -> dict[int, str]:
    """Return the text of each sample document, keyed by document ID."""
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
