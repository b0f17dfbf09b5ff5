import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes DataFrames as Parquet tables and returns their directory."""

    def write_tables(**dataframes) -> str:
        for name, df in dataframes.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables
