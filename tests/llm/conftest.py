import pyarrow.parquet as pq
import pytest

from tests.datasets import get_dataset_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def stored(corpus_dir):
    """Return a function that reads selected columns of a stored table as tuples."""

    def read_columns(table, *columns):
        rows = pq.read_table(
            f"{corpus_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_columns
