"""Tests that results do not change when shuffle output is lost and stages are retried."""

from functools import partial

from citeloom.jobs import JOBS
from citeloom.session import run_in_parallel
from tests.helpers import (
    to_multiset,
    losing_shuffle_files,
    rows,
    sql,
    get_reference_sql,
)

# These jobs assign row numbers or are iterative, so a stage retry could change their results.
RETRY_SENSITIVE_JOBS = [
    "coauthor_network_nodes",
    "citation_components",
    "coauthor_dense_core",
]


def test_jobs_recover_from_shuffle_file_loss(spark, sample_dir):
    def run_job(name: str):
        return rows(JOBS[name](spark, sample_dir))

    with losing_shuffle_files(spark):
        results = run_in_parallel(
            spark, *(partial(run_job, name) for name in RETRY_SENSITIVE_JOBS)
        )
    for name, result in zip(RETRY_SENSITIVE_JOBS, results):
        assert result == to_multiset(
            sql(sample_dir, get_reference_sql(name)).fetchall()
        )
