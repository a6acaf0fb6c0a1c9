"""Shared test fixtures."""

import os
from functools import partial

import pytest

from citeloom import build_session
from tests.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1",
        "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("citeloom tests", "local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample corpus large enough to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small corpus with nulls, duplicates, edge-case strings and skewed keys."""
    return write_corpus(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a corpus of empty tables."""
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_corpus(tmp_path_factory):
    """Return a factory that writes a corpus from rows keyed by table name."""
    return partial(write_corpus, tmp_path_factory.mktemp("corpus"))
