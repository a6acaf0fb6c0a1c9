"""Tests that streaming results match the batch SQL after incremental runs and interruptions."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citeloom import storage
from citeloom.session import CLUSTER_DEFAULTS, run_in_parallel
from citeloom.sources.stages import StaleStateError
from citeloom.streaming import jobs, jobs_sql
from tests.corpora import write_table
from tests.helpers import to_multiset, read_json, rows, settings, sql

FEEDS = {
    "stream_unique_papers": ["paper_extract"],
    "stream_dashboard": ["paper_extract"],
    "stream_extract_quality": ["paper_extract"],
    "stream_cohort_members": ["paper_author_affiliation", "paperfields"],
    "stream_citation_degrees": ["paperrefs"],
    "stream_coauthor_links": ["author_papers"],
}


def run(spark, name, data_dir, folder, **arguments):
    dir_kwargs = {"feed_dir": str(folder / "feed"), "output_dir": str(folder)}
    return rows(getattr(jobs, name)(spark, data_dir, **dir_kwargs, **arguments))


def write_feed_batch(folder, table, batch_id, records):
    write_table(folder / "feed" / table / f"{batch_id}.parquet", table, records)


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory):
    """Return each job's result after processing two batches and reprocessing the second."""

    def ingest_and_resume(name, folder):
        for batch_id in range(2):
            for table in FEEDS[name]:
                records = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
                random.Random(1).shuffle(records)
                write_feed_batch(folder, table, batch_id, records[batch_id::2])
            run(spark, name, odd_dir, folder)
        # Simulate a crash after the tables are written but before Spark commits the batch.
        (folder / "progress" / "commits" / "1").unlink()
        (folder / "progress" / "commits" / ".1.crc").unlink(missing_ok=True)
        return run(spark, name, odd_dir, folder)

    runs = [
        partial(ingest_and_resume, name, tmp_path_factory.mktemp(name))
        for name in FEEDS
    ]
    return dict(zip(FEEDS, run_in_parallel(spark, *runs)))


@pytest.mark.parametrize("name", FEEDS)
def test_batch_reprocessing_is_idempotent(resumed, odd_dir, name):
    assert resumed[name] == to_multiset(
        sql(odd_dir, getattr(jobs_sql, name.upper())).fetchall()
    )


def test_links_are_retracted_when_team_exceeds_max_authors_despite_crash(
    spark, tmp_path, monkeypatch
):
    run_stream = partial(
        run, spark, "stream_coauthor_links", "unused", tmp_path, max_authors=3
    )
    authorships = [("A", "W1"), ("B", "W1"), ("C", "W1"), ("A", "W2"), ("B", "W2")]
    write_feed_batch(
        tmp_path,
        "author_papers",
        0,
        [(author, "Li", paper) for author, paper in authorships],
    )
    assert run_stream() == to_multiset([("A", "B", 2), ("A", "C", 1), ("B", "C", 1)])

    original_write = storage.write_text

    def fail_on_links_commit(session, path, text):
        if "/links/" in path:
            raise InterruptedError
        original_write(session, path, text)

    write_feed_batch(
        tmp_path, "author_papers", 1, [("D", "Li", "W1"), ("A", "Lee", "W2")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "write_text", fail_on_links_commit)
        run_stream()
    assert run_stream() == to_multiset([("A", "B", 1)])


def test_late_row_with_lower_row_order_updates_paper_year(spark, tmp_path):
    for batch_id, (row_order, year) in enumerate([(9, 2021), (1, 2020)]):
        row_without_id = {
            "row_order": row_order,
            "year": str(year),
            "patent_count": "2",
        }
        write_feed_batch(tmp_path, "paper_extract", batch_id, [row_without_id])
        assert run(spark, "stream_dashboard", "unused", tmp_path) == to_multiset(
            [(year, 2, 1)]
        )
        timeline = read_json(tmp_path / "dashboard.json")["timeline"]
        assert timeline == [{"year": year, "paper_count": 1}]


def test_replay_uses_multiple_batches_and_is_ingested_once(spark, sample_dir, tmp_path):
    first_run, second_run = (
        rows(jobs.stream_extract_quality(spark, sample_dir, output_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(list((tmp_path / "daily_quality").iterdir())) == 3


def test_empty_feed_returns_empty_result_with_expected_columns(
    spark, empty_dir, tmp_path
):
    def get_empty_result_columns(name):
        dir_kwargs = {"feed_dir": str(tmp_path), "output_dir": str(tmp_path / name)}
        result_df = getattr(jobs, name)(spark, empty_dir, **dir_kwargs)
        assert result_df.collect() == []
        return result_df.columns

    for name, columns in zip(
        FEEDS,
        run_in_parallel(
            spark, *(partial(get_empty_result_columns, name) for name in FEEDS)
        ),
    ):
        assert columns == [
            x[0] for x in sql(empty_dir, getattr(jobs_sql, name.upper())).description
        ]


def test_rejects_state_from_different_arguments_or_job(spark, tmp_path):
    write_feed_batch(
        tmp_path, "author_papers", 0, [(author, "Li", "W1") for author in "ABCDEFG"]
    )
    assert not run(spark, "stream_coauthor_links", "unused", tmp_path, max_authors=3)
    with pytest.raises(StaleStateError, match="max_authors"):
        run(spark, "stream_coauthor_links", "unused", tmp_path, max_authors=10)
    with pytest.raises(StaleStateError):
        run(spark, "stream_dashboard", "unused", tmp_path)


@pytest.mark.parametrize(
    "file", ["paper_extract.parquet", "paper_extract.parquet/first.parquet"]
)
def test_replay_ingests_new_files_and_rejects_modified_files(spark, tmp_path, file):
    def run_stream():
        result_df = jobs.stream_unique_papers(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
        return rows(result_df, "paperid", "row_count")

    write_table(tmp_path / file, "paper_extract", [(1, "W1")])
    assert run_stream() == to_multiset([("W1", 1)])
    if "/" in file:
        new_file = (tmp_path / file).with_name("second.parquet")
        write_table(new_file, "paper_extract", [(2, "W1"), (3, "W2")])
        assert run_stream() == to_multiset([("W1", 2), ("W2", 1)])
    write_table(tmp_path / file, "paper_extract", [(1, "W1"), (4, "W3")])
    with pytest.raises(StaleStateError):
        run_stream()


def test_rocksdb_state_is_restored_after_restart(spark, tmp_path):
    with settings(spark, CLUSTER_DEFAULTS):
        for batch_id in range(2):
            write_feed_batch(
                tmp_path,
                "paper_extract",
                batch_id,
                [(batch_id, "W1", f"202{batch_id}")],
            )
            (row,) = run(spark, "stream_unique_papers", "unused", tmp_path)
    assert (row[1], row[-1]) == (2020, 2)
    assert list(tmp_path.glob("progress/state/**/*.changelog"))


def test_batch_writes_one_file_per_bucket(spark, tmp_path):
    write_feed_batch(tmp_path, "paper_extract", 0, [(i, f"W{i}") for i in range(500)])
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        assert len(run(spark, "stream_unique_papers", "unused", tmp_path)) == 500
    files = tmp_path.glob("unique_papers/*/bucket=*/*.parquet")
    assert sorted(file.parent.name for file in files) == [
        f"bucket={n}" for n in range(6)
    ]
