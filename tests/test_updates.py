"""Tests for in-place updates to stored tables."""

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from citeloom import storage
from citeloom.plans import updates
from citeloom.plans.shared_sql import COAUTHORS
from citeloom.sources.keyed_table import KeyedTable
from citeloom.sources.stages import StaleStateError
from citeloom.streaming.incremental import IncrementalCoauthorLinks
from tests.helpers import to_multiset, make_df, rows, settings, sql

SCHEMA = "key string, value int"


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


@pytest.mark.parametrize("buckets", [1, 3])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, buckets):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2, buckets=buckets)
    rng, expected = random.Random(5), {}
    for version in range(6):
        changes = {
            key: rng.randrange(3) for key in rng.sample([None, "", "a", "b", "c"], 3)
        }
        table.commit(
            version,
            make_df(spark, SCHEMA, changes.items()),
            delete_if=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert rows(table.read()) == to_multiset(expected.items())
    active_paths = {str(local(file).parent) for file in table.read().inputFiles()}
    assert len(active_paths) <= 3 * buckets
    assert (
        set(table.superseded_paths())
        == set(map(str, tmp_path.glob("*/bucket=*"))) - active_paths
    )


def test_table_is_rebucketed_when_buckets_exceed_size_limit(spark, tmp_path):
    def make_range_df(start: int, end: int, value: int):
        return spark.range(start, end).selectExpr(
            "sha1(string(id)) AS key", f"{value} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=1, bucket_bytes=40_000)
    table.commit(0, make_range_df(0, 3000, 1))
    table.commit(
        1,
        make_range_df(0, 10, 0).union(make_range_df(2990, 3010, 2)),
        col("value") == 0,
    )
    table.commit(2, make_range_df(10, 11, 3))
    bucket_counts = [
        len(list(version.glob("bucket=*"))) for version in sorted(tmp_path.iterdir())
    ]
    assert bucket_counts[0] == bucket_counts[2] == 1 and bucket_counts[1] >= 4
    expected_df = (
        make_range_df(10, 11, 3)
        .union(make_range_df(11, 2990, 1))
        .union(make_range_df(2990, 3010, 2))
    )
    assert rows(table.read()) == rows(expected_df)
    assert rows(table.read(0)) == rows(make_range_df(0, 3000, 1))
    matched_df = table.read(keys=make_range_df(10, 11, 0))
    assert rows(matched_df) == rows(make_range_df(10, 11, 3))
    assert len({local(file).parent.name for file in matched_df.inputFiles()}) == 1


def test_interrupted_commit_preserves_previous_version(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.commit(0, make_df(spark, SCHEMA, [("a", 1)]))

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", fail_write)
        table.commit(1, make_df(spark, SCHEMA, [("a", 2)]))
    assert rows(table.read()) == to_multiset([("a", 1)])
    assert table.commit(1, make_df(spark, SCHEMA, [("a", 3)]))
    assert not table.commit(1, make_df(spark, SCHEMA, [("a", 4)]))
    assert (rows(table.read()), rows(table.read(0))) == (
        to_multiset([("a", 3)]),
        to_multiset([("a", 1)]),
    )


def test_upsert_paper_counts_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        updates.upsert_paper_counts(spark, odd_dir, output_dir=str(tmp_path)).collect()
        for _ in range(2)
    )
    assert {row.change_type for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert to_multiset(second_run) == to_multiset(
        (*row[:-1], "unchanged") for row in first_run
    )


def test_window_roll_matches_full_rebuild(spark, odd_dir, tmp_path):
    def roll_window(end_year: int):
        job = updates.coauthor_window_roll
        return rows(job(spark, odd_dir, end_year=end_year, output_dir=str(tmp_path)))

    roll_window(2024)
    assert roll_window(2025) == roll_window(2025)
    rebuild_sql = f"""
        WITH {COAUTHORS}
        SELECT source, target, count(*), list(paperid ORDER BY paperid) FROM pairs
        WHERE paperid IN (SELECT paperid FROM papers WHERE NOT is_retracted
                          GROUP BY ALL HAVING max(year) BETWEEN 2021 AND 2025)
        GROUP BY source, target"""
    stored_df = KeyedTable(spark, str(tmp_path / "links"), ["source", "target"]).read()
    assert rows(stored_df) == to_multiset(sql(odd_dir, rebuild_sql).fetchall())
    with pytest.raises(ValueError, match="one year at a time"):
        roll_window(2027)


def test_window_roll_applies_changes_in_overlapping_years(
    spark, make_corpus, tmp_path, monkeypatch
):
    def roll_window(end_year, *papers, **options):
        data_dir = make_corpus(
            papers=[
                {"paperid": p, "year": year, "is_retracted": retracted}
                for p, year, retracted in papers
            ],
            author_papers=[
                (author, "Li", team) for team, *_ in papers for author in team
            ],
        )
        job = partial(updates.coauthor_window_roll, output_dir=str(tmp_path), **options)
        return rows(job(spark, data_dir, end_year=end_year), "target", "change_type")

    def fail_on_links_commit(session, path, text, original_write=storage.write_text):
        if "/links/" in path:
            raise InterruptedError
        original_write(session, path, text)

    roll_window(2024, ("AB", 2022, False), ("AC", 2022, False), ("AD", 2023, False))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", fail_on_links_commit)
        roll_window(2025, ("AB", 2022, False), ("AZ", 2022, False))
    current_papers = (
        ("AB", 2022, False),
        ("AC", 2022, True),
        ("AD", 2019, False),
        ("AE", 2024, False),
    )
    expected_changes = {
        "B": "unchanged",
        "C": "deleted",
        "D": "deleted",
        "E": "inserted",
    }
    assert roll_window(2025, *current_papers) == to_multiset(expected_changes.items())
    with pytest.raises(StaleStateError):
        roll_window(2025, *current_papers, max_authors=5)


def test_small_batch_reads_only_buckets_containing_its_keys(spark, tmp_path):
    authorships_df = spark.range(4000).selectExpr(
        "concat('A', id) AS authorid",
        "'Li' AS display_name",
        "concat('W', id div 2) AS paperid",
    )
    network = IncrementalCoauthorLinks(spark, str(tmp_path), max_authors=60)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        network.add(authorships_df, 0)
    paper_key_df = make_df(spark, "paperid string", [("new",)])
    link_key_df = make_df(spark, "source string, target string", [("A0", "A1")])
    required_files = network.teams.read(keys=paper_key_df).inputFiles()
    required_files += network.links.read(keys=link_key_df).inputFiles()
    pruned_files = set(tmp_path.glob("*/*/bucket=*/*.parquet")) - set(
        map(local, required_files)
    )
    assert (len(required_files), len(pruned_files)) == (2, 30)
    for file in pruned_files:
        file.write_bytes(
            b"Deliberately corrupted, so that opening this bucket would fail."
        )
    network.add(
        authorships_df.filter("paperid = 'W0'").withColumn("paperid", lit("new")), 1
    )
    assert rows(network.links.read(keys=link_key_df)) == to_multiset([("A0", "A1", 2)])
