"""Tests for paper deduplication rules and chart JSON documents, using a hand-checked extract."""

import json
import logging

import pytest

from citeloom.plans import dashboards, extracts
from citeloom.schemas import MissingColumnsError
from tests.helpers import to_multiset, read_csv, read_json, read_jsonl, rows

# Synthetic export with deliberately malformed values.
EXTRACT_CSV = """\
paperid, year ,Patent_Count,date,cited_by_count,reference_count,citation_count
W1,2020,1,,1.0,,
W1,2021,5,2021-03-04,7,,
W2,,2,,,,
W2,2019,0,,,,
W3,2024,x,,,,
W4,2024,3.7,,,,
,2020,0,,,,
,2021,9,,,,
"""
TIMELINE = [
    {"year": 2001, "paper_count": "2", "note": "kept"},
    {"year": 1999.0, "paper_count": 1},
]
DISTRIBUTION = {"title": "Stored", "histogram": [{"patent_count": 4, "paper_count": 3}]}


def make_entries(key: str, counts: dict[int, int]) -> list[dict]:
    return [{key: value, "paper_count": count} for value, count in counts.items()]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a CSV extract and writes its output to `tmp_path`."""

    def run_job(job, csv_text=EXTRACT_CSV, **kwargs):
        path = tmp_path / "extract.csv"
        path.write_text(csv_text)
        return job(
            spark, "unused", extract_path=str(path), output_dir=str(tmp_path), **kwargs
        )

    return run_job


@pytest.fixture
def stored_files(tmp_path):
    paths = {
        "timeline_path": tmp_path / "t.json",
        "distribution_path": tmp_path / "d.json",
    }
    for path, document in zip(paths.values(), (TIMELINE, DISTRIBUTION)):
        path.write_text(json.dumps(document, indent=2))
    return {name: str(path) for name, path in paths.items()}


def test_merged_papers_are_saved_in_ranked_order(run, tmp_path):
    ranked_df = run(extracts.unique_papers_by_patents)
    assert rows(
        ranked_df, "sort_position", "paperid", "year", "patent_count"
    ) == to_multiset(
        [(1, "W1", 2020, 5), (2, "W4", 2024, 3), (3, "W2", 2019, 2), (4, "W3", 2024, 0)]
    )
    saved_rows = read_csv(tmp_path / "unique_papers.csv")
    assert [row["paperid"] for row in saved_rows] == ["W1", "W4", "W2", "W3"]
    assert (saved_rows[0]["date"], saved_rows[0]["cited_by_count"]) == (
        "2021-03-04",
        "7",
    )


def test_distribution_document(run, tmp_path):
    run(extracts.patent_distribution, title="Our patents")
    document = read_json(tmp_path / "patent_distribution.json")
    assert list(document) == ["title", "total_unique_papers", "histogram"]
    assert (document["title"], document["total_unique_papers"]) == ("Our patents", 4)
    assert document["histogram"] == make_entries(
        "patent_count", {0: 1, 2: 1, 3: 1, 5: 1}
    )


def test_timeline_excludes_paper_whose_first_row_has_no_year(run, tmp_path):
    run(extracts.paper_timeline)
    assert read_json(tmp_path / "timeline.json") == make_entries(
        "year", {2020: 2, 2024: 2}
    )


def test_recent_papers_writes_sorted_csv_and_report(run, tmp_path):
    run(extracts.recent_papers)
    saved_rows = read_csv(tmp_path / "recent_papers.csv")
    assert [row["patent_count"] for row in saved_rows] == [
        "1",
        "0",
        "5",
        "9",
        "x",
        "3.7",
    ]
    report = read_json(tmp_path / "recent_papers_report.json")
    assert report == {
        "start_year": 2020,
        "end_year": 2024,
        "rows_before": 8,
        "rows_after": 6,
    }


def test_recent_papers_preserves_extra_columns(run):
    recent_df = run(
        extracts.recent_papers, "note,year,paperid\nold,2020,W1\nnew,2021,W2\n", years=1
    )
    assert rows(recent_df) == to_multiset([("new", 2021, "W2")])


def test_dashboard_uses_first_row_with_year_per_paper(run, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "citeloom"):
        run(dashboards.dashboard_from_papers)
    document = read_json(tmp_path / "dashboard.json")
    assert list(document) == [
        "title",
        "description",
        "timeline",
        "patentHistogramByYear",
    ]
    assert document["timeline"] == make_entries("year", {2019: 1, 2020: 2, 2024: 2})
    assert list(document["patentHistogramByYear"].items()) == [
        ("2019", make_entries("patent_count", {0: 1})),
        ("2020", make_entries("patent_count", {0: 1, 1: 1})),
        ("2024", make_entries("patent_count", {0: 1, 3: 1})),
    ]
    assert "2019, 2020, 2024" in caplog.text


def test_year_bounds_apply_after_deduplication(run):
    histogram_df = run(dashboards.dashboard_from_papers, start_year=2021)
    assert rows(histogram_df, "year", "patent_count") == to_multiset(
        [(2024, 0), (2024, 3)]
    )


def test_dashboard_requires_year_and_patent_count_but_not_id(run):
    histogram_df = run(
        dashboards.dashboard_from_papers, "YEAR,patent_count\n2020,1\n2020,1\n"
    )
    assert rows(histogram_df) == to_multiset([(2020, 1, 2, 2)])
    with pytest.raises(MissingColumnsError, match="patent_count"):
        run(dashboards.dashboard_from_papers, "paperid,year\nW1,2020\n")


def test_yearly_histogram_metadata_includes_total_and_year_range(run, tmp_path):
    run(dashboards.yearly_histogram_document)
    document = read_json(tmp_path / "patent_histogram_by_year.json")
    assert document["metadata"]["total_unique_papers"] == 4
    assert document["metadata"]["year_range"] == {"start": 2019, "end": 2024}
    assert document["metadata"]["source_file"].endswith("extract.csv")
    assert document["patentHistogramByYear"]["2024"] == make_entries(
        "patent_count", {0: 1, 3: 1}
    )


def test_stored_documents_are_embedded_unchanged(run, tmp_path, stored_files):
    run(dashboards.dashboard_with_stored_aggregates, start_year=2020, **stored_files)
    document = read_json(tmp_path / "dashboard.json")
    assert (document["timeline"], document["globalPatentHistogram"]) == (
        TIMELINE,
        DISTRIBUTION,
    )
    assert list(document["patentHistogramByYear"]) == ["2020", "2024"]


def test_dashboard_accepts_single_stored_document(run, tmp_path, stored_files):
    kwargs = {"distribution_path": stored_files["distribution_path"]}
    run(dashboards.dashboard_with_stored_aggregates, start_year=2024, **kwargs)
    document = read_json(tmp_path / "dashboard.json")
    assert document["timeline"] == make_entries("year", {2024: 2})
    assert document["globalPatentHistogram"] == DISTRIBUTION


def test_two_stored_files_merge_into_a_dashboard(spark, tmp_path, stored_files):
    dashboards.dashboard_from_aggregates(
        spark, "unused", output_dir=str(tmp_path), **stored_files
    )
    (document,) = read_jsonl(tmp_path / "dashboards.jsonl")
    assert document["timeline"] == make_entries("year", {1999: 1, 2001: 2})
    assert document["defaultPatentHistogram"] == DISTRIBUTION["histogram"]
    assert document["metadata"]["total_unique_papers"] is None


def test_invalid_aggregates_are_reported(spark, make_corpus, tmp_path):
    aggregate_rows = [
        (1, "[]", '{"histogram": []}'),
        (2, "[", json.dumps(DISTRIBUTION)),
        (3, "[]", "{}"),
    ]
    data_dir = make_corpus(stored_aggregates=aggregate_rows)
    dashboards.dashboard_from_aggregates(spark, data_dir, output_dir=str(tmp_path))
    assert [
        d["metadata"]["aggregate_id"] for d in read_jsonl(tmp_path / "dashboards.jsonl")
    ] == [1]
    assert {
        r["aggregate_id"] for r in read_csv(tmp_path / "unusable_aggregates.csv")
    } == {"2", "3"}


def test_writes_one_document_per_institution(spark, sample_dir, tmp_path):
    histogram_df = dashboards.all_institution_dashboards(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    documents = read_jsonl(tmp_path / "institution_dashboards.jsonl")
    flattened = [
        (
            document["institutionid"],
            int(year),
            entry["patent_count"],
            entry["paper_count"],
        )
        for document in sorted(
            documents, key=lambda document: document["institutionid"]
        )
        for year, histogram in document["patentHistogramByYear"].items()
        for entry in histogram
    ]
    assert flattened == sorted(row[:4] for row in histogram_df.collect())
