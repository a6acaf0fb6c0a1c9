"""Fixtures for the text operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_table(larger_sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{larger_sample_dir}/{name}.parquet").to_pylist()
