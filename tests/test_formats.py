"""Tests for reading, writing and converting tables across file formats."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom import Corpus, storage
from citeloom.operators.papers import dedup_keep_first
from citeloom.plans import dashboards, files
from citeloom.schemas import MissingColumnsError
from citeloom.sources.readers import (
    CSV_MULTILINE_KEY,
    load_ordered_table,
    load_table,
    scan_csv,
)
from tests.corpora import EDGE_CASE_NAMES
from tests.helpers import to_multiset, read_csv, read_json, read_jsonl, rows, settings

SCHEMA = {"paperid": "string", "year": "int"}
RECORDS = [
    {"PaperID": "007", " year ": "2020.0", "note": "x"},
    {"PaperID": "NA", " year ": "?"},
]


@pytest.mark.parametrize(
    "suffix", ["csv", "CSV", "json", "js", "JsonL", "parquet", "PQ"]
)
def test_infers_format_from_extension_and_normalizes_column_names(
    spark, tmp_path, suffix
):
    path = tmp_path / f"papers.{suffix}"
    match path.suffix.lower():
        case ".csv":
            path.write_bytes(b"PaperID, year ,note\r\n007,2020.0,x\r\nNA,?,\r\n")
        case ".json" | ".js":
            path.write_text(json.dumps(RECORDS, indent=2))
        case ".jsonl":
            path.write_text("\n".join(map(json.dumps, RECORDS)))
        case _:
            pq.write_table(pa.Table.from_pylist(RECORDS), path)
    assert rows(load_table(spark, str(path), SCHEMA)) == to_multiset(
        [("007", 2020), ("NA", None)]
    )


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("paperid\nW1\n")
    with pytest.raises(ValueError, match="Unsupported file type"):
        load_table(spark, str(tmp_path / "ids.txt"))
    with pytest.raises(FileNotFoundError, match="papers.parquet"):
        Corpus(spark, str(tmp_path)).read("papers")
    with pytest.raises(
        MissingColumnsError, match="ids.csv lacks required columns: year"
    ):
        load_table(spark, str(tmp_path / "ids.csv"), SCHEMA)


def test_read_casts_numeric_ids_and_drops_extra_columns(spark, tmp_path):
    table = pa.table({"score": [0.5], "fieldid": [7], "paperid": [12]})
    pq.write_table(table, tmp_path / "paperfields.parquet")
    assert rows(Corpus(spark, str(tmp_path)).read("paperfields")) == to_multiset(
        [("12", "7")]
    )


def test_csv_types_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "t.csv").write_text("paperid,year\nW1,2020\n")
    df = scan_csv(spark, str(tmp_path / "t.csv"), infer_types=True)
    assert df.dtypes == [("paperid", "string"), ("year", "int")]


def test_dedup_keeps_first_row_in_file_order_across_splits(spark, tmp_path):
    input_dir = tmp_path / "extract.jsonl"
    input_dir.mkdir()
    for name, years in (("a", range(300)), ("b", range(300, 2000))):
        lines = (
            json.dumps({"paperid": f"W{year % 400}", "year": year}) for year in years
        )
        (input_dir / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        deduped_df = dedup_keep_first(
            load_ordered_table(spark, str(input_dir), SCHEMA), "paperid"
        )
        assert rows(deduped_df, "year") == to_multiset((year,) for year in range(400))


def test_conversion_preserves_edge_case_strings_and_overwrites_output(
    spark, make_corpus, tmp_path
):
    input_rows = [(name, name, name) for name in [*EDGE_CASE_NAMES, None, None]]
    data_dir = make_corpus(author_papers=input_rows)
    for _ in range(2):
        result = files.convert_table_formats(spark, data_dir, output_dir=str(tmp_path))

    expected = to_multiset([value or None for value in row] for row in input_rows)
    assert rows(result) == expected
    assert (
        to_multiset(
            list(r.values()) for r in read_jsonl(tmp_path / "author_papers.jsonl")
        )
        == expected
    )
    csv_records = read_csv(tmp_path / "author_papers.csv")
    assert (
        to_multiset(
            [value or None for value in record.values()] for record in csv_records
        )
        == expected
    )


@pytest.mark.parametrize("table", ["papers", "affiliations", "selected_papers"])
def test_typed_tables_round_trip_through_all_formats(
    spark, sample_dir, tmp_path, table
):
    formats = ("csv", "json", "jsonl", "parquet")
    result = files.convert_table_formats(
        spark, sample_dir, table=table, formats=formats, output_dir=str(tmp_path)
    )
    original = rows(Corpus(spark, sample_dir).read(table))
    assert rows(result) == original
    assert (
        len(read_json(tmp_path / f"{table}.json" / "records_1.json"))
        == original.total()
    )


def test_year_partitions_are_self_contained_and_stale_ones_removed(
    spark, make_corpus, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for papers in (
            [("W0", 1999)],
            [("W1", 2020), ("W1", 2020), ("W2", 2021), ("W3", None)],
        ):
            data_dir = make_corpus(papers=papers)
            files.partition_papers_by_year(spark, data_dir, output_dir=str(tmp_path))
    table_dir = tmp_path / "papers_by_year.parquet"
    assert len(list(table_dir.glob("year=*"))) == 3
    assert pq.read_table(table_dir / "year=2020")["paperid"].to_pylist() == ["W1"]


def test_sources_config_supports_per_table_paths_formats_and_column_subsets(
    spark, tmp_path
):
    paths = {
        "papers": "raw",
        "paperfields": "f.csv",
        "paper_author_affiliation": "seats.jsonl",
    }
    paper = {"paperid": "W1", "year": 2020, "patent_count": 0, "is_retracted": False}
    pq.write_table(pa.Table.from_pylist([paper]), tmp_path / "raw")
    (tmp_path / "f.csv").write_text("PaperID,fieldid\nW1,C1\n")
    (tmp_path / "seats.jsonl").write_text('{"paperid": "W1", "institutionid": "I1"}')
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps({table: str(tmp_path / name) for table, name in paths.items()})
    )
    timelines = dashboards.all_cohort_timelines(spark, str(config_path))
    assert rows(timelines) == to_multiset([("I1", "C1", 2020, 1)])
    with pytest.raises(FileNotFoundError, match="no path for paperrefs"):
        Corpus(spark, str(config_path)).citation_ends()


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (path := tmp_path / "ids.csv").write_text(
        "paperid\n" + "".join(f"W{n}\n" for n in range(5000))
    )
    for multiline in ("true", "false"):
        options = {
            CSV_MULTILINE_KEY: multiline,
            "spark.sql.files.maxPartitionBytes": "8k",
        }
        with settings(spark, options):
            ids = (
                scan_csv(spark, str(path))
                .selectExpr("paperid", "spark_partition_id()")
                .collect()
            )
        assert sorted(row[0] for row in ids) == sorted(f"W{n}" for n in range(5000))
        assert len({row[1] for row in ids}) == (1 if multiline == "true" else 4)


def test_fingerprint_tracks_file_changes_and_ignores_directory_mtime(spark, tmp_path):
    (part_file := tmp_path / "part").write_text("old")
    initial_fingerprint = storage.fingerprint(spark, str(tmp_path))
    os.utime(tmp_path, (1, 1))
    assert storage.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    part_file.write_text("new")
    assert storage.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_conversion_output_uses_source_name_or_explicit_target(spark, tmp_path):
    (source := tmp_path / "fields.csv").write_text("paperid,fieldid\nW1,C1\n")
    target_options = {
        "target_path": str(tmp_path / "elsewhere"),
        "target_format": "jsonl",
    }
    files.convert_table_formats(spark, "", source_path=str(source), **target_options)
    files.convert_table_formats(
        spark, "", source_path=str(source), output_dir=f"{tmp_path}/o"
    )
    for output_dir in ("elsewhere", "o/fields.jsonl"):
        assert read_jsonl(tmp_path / output_dir) == [{"paperid": "W1", "fieldid": "C1"}]
    with pytest.raises(ValueError, match="replace its source"):
        files.convert_table_formats(
            spark, "", source_path=str(source), output_dir=str(tmp_path)
        )


def test_conversion_overwrites_only_previous_output(spark, tmp_path):
    (source := tmp_path / "fields.csv").write_text("paperid,fieldid\nW1,C1\n")
    (unrelated_file := tmp_path / "notes.txt").write_text("keep")

    def convert(target):
        paths = {"source_path": str(source), "target_path": str(target)}
        files.convert_table_formats(spark, "", target_format="jsonl", **paths)

    for existing_path in (tmp_path, unrelated_file):
        with pytest.raises(ValueError, match="no earlier output"):
            convert(existing_path)
    assert unrelated_file.read_text() == "keep"
    for _ in range(2):
        convert(tmp_path / "converted")
    assert read_jsonl(tmp_path / "converted") == [{"paperid": "W1", "fieldid": "C1"}]


def test_dashboard_combines_timeline_and_distribution_files(spark, tmp_path):
    timeline = [{"year": 2020, "paper_count": 2}]
    bins = [{"patent_count": 0, "paper_count": 2}]
    paths = {
        name: tmp_path / f"{name}.json"
        for name in ("timeline_path", "distribution_path")
    }
    for path, content in zip(paths.values(), (timeline, {"histogram": bins})):
        path.write_text(json.dumps(content))
    options = {name: str(path) for name, path in paths.items()}
    dashboards.dashboard_from_aggregates(
        spark, "unused", output_dir=str(tmp_path), **options
    )
    dashboard = read_json(tmp_path / "dashboard.json")
    assert (dashboard["timeline"], dashboard["defaultPatentHistogram"]) == (
        timeline,
        bins,
    )
