"""Tests that text jobs return the same rows when lost shuffle output forces stage retries."""

from functools import partial

from citeloom.llm import jobs
from citeloom.session import run_in_parallel
from tests.helpers import losing_shuffle_files, rows

# These jobs assign row numbers, range-partition or append to a table, so a retry could alter results.
RETRY_SENSITIVE_JOBS = [
    jobs.near_duplicate_groups,
    jobs.source_mix,
    jobs.token_files,
    jobs.token_counts,
]


def test_jobs_recover_from_executor_shuffle_file_loss(spark, sample_dir):
    def run_job(job):
        return rows(job(spark, sample_dir))

    job_runners = [partial(run_job, job) for job in RETRY_SENSITIVE_JOBS]
    baseline = run_in_parallel(spark, *job_runners)
    with losing_shuffle_files(spark):
        assert run_in_parallel(spark, *job_runners) == baseline
