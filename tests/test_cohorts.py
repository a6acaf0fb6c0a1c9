"""Tests for cohort jobs chained through their output files."""

from citeloom import Corpus
from citeloom.plans import coauthor_networks, cohorts, extracts
from tests.corpora import EDGE_CASE_NAMES
from tests.helpers import to_multiset, read_csv, rows


def test_ror_lookup_uses_unanchored_case_insensitive_regex(
    spark, make_corpus, tmp_path
):
    institutions = [
        ("I1", 'The "One", Inc.', "https://ror.example/0AB1"),
        ("I2", "", "0ab2"),
        ("I3",),
    ]
    data_dir = make_corpus(affiliations=[*institutions, ("I4", "", "0abx")])
    result = cohorts.resolve_institution(
        spark, data_dir, ror_pattern=r"0ab\d", output_dir=str(tmp_path)
    )
    assert rows(result, "institution_id") == to_multiset([("I1",), ("I2",)])
    assert (
        read_csv(tmp_path / "institutions.csv")[0]["display_name"] == 'The "One", Inc.'
    )


def test_each_job_reads_upstream_output(spark, make_corpus, tmp_path):
    paper_defaults = {"is_retracted": False}
    data_dir = make_corpus(
        paper_author_affiliation=[
            (key, "I7") for key in ("01", "01", "", None, "W2", "W3", "W4")
        ],
        paperfields=[(key, "C7") for key in ("01", "1", "", None, "W3", "W4", "W9")],
        papers=[
            {**paper_defaults, "paperid": "01", "year": 2015},
            {**paper_defaults, "paperid": "01", "year": 2015},
            {**paper_defaults, "paperid": "W3", "year": 2020},
            {**paper_defaults, "paperid": "W4", "year": 2020, "is_retracted": None},
        ],
    )
    output_dir = str(tmp_path)
    cohorts.institution_papers(
        spark, data_dir, institution_id="I7", output_dir=output_dir
    )
    cohort = cohorts.field_cohort(
        spark,
        data_dir,
        field_id="C7",
        ids_path=f"{output_dir}/institution_papers.csv",
        output_dir=output_dir,
    )
    assert rows(cohort) == to_multiset([("01",), ("",), ("W3",), ("W4",)])

    cohorts.cohort_paper_extracts(
        spark, data_dir, ids_path=f"{output_dir}/cohort.csv", output_dir=output_dir
    )
    assert len(read_csv(tmp_path / "papers_since_2014.csv")) == 3
    assert [row["paperid"] for row in read_csv(tmp_path / "papers_since_2019.csv")] == [
        "W3"
    ]
    timeline = extracts.paper_timeline(
        spark, data_dir, extract_path=f"{output_dir}/papers_since_2014.csv"
    )
    assert rows(timeline) == to_multiset([(2015, 1), (2020, 1)])


def test_author_names_round_trip_through_authorships_csv(spark, make_corpus, tmp_path):
    authors = [(f"A{i}", name) for i, name in enumerate(EDGE_CASE_NAMES)]
    data_dir = make_corpus(
        author_papers=[(*a, "W1") for a in authors], selected_papers=[("W1",)]
    )
    cohorts.cohort_authorships(spark, data_dir, output_dir=str(tmp_path))
    csv_path = tmp_path / "authorships.csv"
    assert to_multiset(
        (row["authorid"], row["display_name"]) for row in read_csv(csv_path)
    ) == to_multiset(authors)
    nodes = coauthor_networks.coauthor_network_nodes(
        spark, data_dir, authorships_path=str(csv_path)
    )
    assert rows(nodes, "id", "name") == to_multiset(authors)


def test_saved_csv_distinguishes_null_from_empty_id(spark, make_corpus, tmp_path):
    data_dir = make_corpus(
        paper_author_affiliation=[(key, "I1000") for key in ("W1", "", None)]
    )
    paper_ids_df = cohorts.institution_papers(spark, data_dir, output_dir=str(tmp_path))
    csv_path = tmp_path / "institution_papers.csv"
    assert sorted(row["paperid"] for row in read_csv(csv_path)) == ["", "W1", r"\N"]
    assert rows(Corpus(spark, data_dir).cohort_ids(str(csv_path))) == rows(paper_ids_df)


def test_recent_papers_includes_row_order_column_only_if_in_input(spark, tmp_path):
    for header in ("row_order,paperid,year", "note,paperid,year"):
        (path := tmp_path / f"{header[:3]}.csv").write_text(f"{header}\n7,W1,2020\n")
        recent_df = extracts.recent_papers(spark, "unused", extract_path=str(path))
        assert recent_df.columns == header.split(",")
