"""Tests for citation and co-authorship networks and their exports, using hand-computed results."""

import pytest

from citeloom.plans import citation_networks, coauthor_networks
from tests.corpora import write_corpus
from tests.helpers import to_multiset, read_csv, read_json, read_jsonl, rows

YEARS = {"W1": 2019, "W2": 2020, "W3": 2021, "W4": 2022, "W5": 2017, "W9": 2020}
CITATIONS = [
    ("W2", "W1"),
    ("W2", "W1"),
    ("W3", "W1"),
    ("W3", "W3"),
    ("W2", "W5"),
    ("W9", "W1"),
]
TEAMS = {
    "W1": "A1 A2 A2",
    "W2": "A1 A2 A10",
    "W3": "A1",
    "W4": "A1 A2 A3 A4",
    "W5": "A3",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    authorships = [
        (author, "Li", paper)
        for paper, team in TEAMS.items()
        for author in team.split()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("networks"),
        papers=[
            {"paperid": paper, "year": YEARS[paper], "is_retracted": paper == "W3"}
            for paper in YEARS
        ],
        selected_papers=[(paper,) for paper in ("W1", "W1", "W2", "W3", "W4", "W5")],
        paperrefs=[(citing, cited, YEARS[citing]) for citing, cited in CITATIONS],
        author_papers=[
            *authorships,
            ("A1", "Lee", "W1"),
            ("A1", "Aaron", "W3"),
            ("A5", None, "W5"),
        ],
    )


def test_connected_network_counts_duplicate_and_self_citations(
    spark, data_dir, tmp_path
):
    job = citation_networks.citation_network_connected_nodes
    nodes = job(spark, data_dir, output_dir=str(tmp_path))
    expected_degrees = [("W1", 3, 0), ("W2", 0, 3), ("W3", 1, 2), ("W5", 1, 0)]
    assert rows(nodes, "id", "in_degree", "out_degree") == to_multiset(expected_degrees)
    assert to_multiset(
        list(node.values()) for node in read_jsonl(tmp_path / "nodes.jsonl")
    ) == rows(nodes)
    assert list(read_csv(tmp_path / "nodes.csv")[0]) == nodes.columns
    for links in (
        read_csv(tmp_path / "links.csv"),
        read_jsonl(tmp_path / "links.jsonl"),
    ):
        assert to_multiset(
            (link["source"], link["target"]) for link in links
        ) == to_multiset(CITATIONS[:5])


def test_full_network_keeps_isolated_papers(spark, data_dir):
    nodes = citation_networks.citation_network_full_nodes(
        spark, data_dir, start_year=2020
    )
    assert rows(nodes, "id", "total_degree") == to_multiset(
        [("W2", 0), ("W3", 2), ("W4", 0)]
    )


def test_overview_lists_only_links_among_its_nodes(spark, data_dir):
    overview = citation_networks.citation_overview(spark, data_dir, size=2)
    assert rows(overview) == to_multiset([("W1", 1, 3, []), ("W3", 2, 3, ["W1", "W3"])])


def test_year_subgraph_writes_links(spark, data_dir, tmp_path):
    nodes = citation_networks.citation_year_subgraph(
        spark,
        data_dir,
        first_selected=2019,
        last_selected=2020,
        output_dir=str(tmp_path),
    )
    assert rows(nodes) == to_multiset([("W1", 2019, 3, 2), ("W2", 2020, 3, 2)])
    assert [link["source"] for link in read_jsonl(tmp_path / "links.jsonl")] == [
        "W2",
        "W2",
    ]


def test_coauthor_network_is_written_in_rank_order_with_metadata(
    spark, data_dir, tmp_path
):
    paths = {"output_dir": str(tmp_path), "document_path": str(tmp_path / "graph.json")}
    coauthor_networks.coauthor_network_nodes(spark, data_dir, max_authors=3, **paths)
    assert read_json(tmp_path / "graph.json") == {
        "metadata": read_json(tmp_path / "metadata.json"),
        "nodes": read_jsonl(tmp_path / "nodes.jsonl"),
        "links": read_jsonl(tmp_path / "links.jsonl"),
    }
    assert [tuple(node.values()) for node in read_jsonl(tmp_path / "nodes.jsonl")] == [
        ("A1", "Lee", 2, 2, "author"),
        ("A2", "Li", 2, 2, "author"),
        ("A10", "Li", 1, 2, "author"),
    ]
    assert [tuple(link.values()) for link in read_jsonl(tmp_path / "links.jsonl")] == [
        ("A1", "A2", 2, 2, ["W1", "W2"], "collaboration"),
        ("A1", "A10", 1, 1, ["W2"], "collaboration"),
        ("A10", "A2", 1, 1, ["W2"], "collaboration"),
    ]
    assert list(read_json(tmp_path / "metadata.json").items())[3:] == [
        ("total_papers_before_filter", 5),
        ("kept_papers", 4),
        ("excluded_huge_author_papers", 1),
        ("max_authors_per_paper", 3),
        ("total_nodes", 3),
        ("total_links", 3),
        ("min_shared_papers", 1),
        ("min_author_papers", 1),
    ]


@pytest.mark.parametrize(
    ("rule", "collaborators", "links"), [("min_shared", 1, 1), ("min_papers", 2, 3)]
)
def test_min_thresholds_filter_links_or_only_nodes(
    spark, data_dir, rule, collaborators, links
):
    thresholds = {"max_authors": 3, rule: 2}
    nodes = coauthor_networks.coauthor_network_nodes(spark, data_dir, **thresholds)
    expected = [("A1", 2, collaborators), ("A2", 2, collaborators)]
    assert rows(nodes, "id", "paper_count", "collaborator_count") == to_multiset(
        expected
    )
    metadata = coauthor_networks.coauthor_network_metadata(
        spark, data_dir, **thresholds
    )
    assert rows(metadata, "total_nodes", "total_links") == to_multiset([(2, links)])


def test_author_overview_breaks_ties_by_collaborators_then_id(spark, make_corpus):
    teams = {"W1": "A B", "W2": "C D E", "W3": "A F"}
    authorships = [
        (author, "Li", paper)
        for paper, team in teams.items()
        for author in team.split()
    ]
    overview = coauthor_networks.coauthor_overview(
        spark, make_corpus(author_papers=authorships), size=3
    )
    assert rows(overview) == to_multiset(
        [("A", 1, 2, 2, []), ("C", 2, 1, 2, ["D"]), ("D", 3, 1, 2, ["C"])]
    )
