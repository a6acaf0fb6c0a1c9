"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict

import pytest

from citeloom.plans import estimates
from citeloom.plans.shared_sql import PAPER_FIELDS, PAPER_YEARS, coauthor_ctes
from tests.helpers import coauthor_weights, neighbor_sets, rows, settings, sql


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_author_counts(spark, data_dir):
    query = f"""
        WITH {PAPER_YEARS}
        SELECT institutionid, year, count(DISTINCT authorid)
        FROM paper_author_affiliation JOIN paper_years USING (paperid)
        WHERE institutionid IS NOT NULL AND authorid IS NOT NULL
        GROUP BY institutionid, ROLLUP (year)"""
    exact = {row[:2]: row[2] for row in sql(data_dir, query).fetchall()}
    result = estimates.approx_institution_author_counts(spark, data_dir).collect()
    assert {row[:2]: row[2] for row in result} == pytest.approx(exact, rel=0.06, abs=1)


def test_network_sizes(spark, data_dir):
    result = estimates.approx_network_size_by_cap(spark, data_dir).collect()
    assert [row.max_authors for row in result] == [20, 50, 60, 100]
    for max_authors, *sizes in result:
        count_query = (
            "SELECT (SELECT count(*) FROM authors), (SELECT count(*) FROM links)"
        )
        exact = sql(
            data_dir, f"WITH {coauthor_ctes(max_authors)} {count_query}"
        ).fetchone()
        assert sizes == pytest.approx(list(exact), rel=0.03)


def test_two_hop_reach(spark, data_dir):
    neighbors = neighbor_sets(coauthor_weights(data_dir))
    result = estimates.approx_two_hop_reach(spark, data_dir).collect()
    assert {row.id: row.collaborator_count for row in result} == {
        author: len(coauthors) for author, coauthors in neighbors.items()
    }
    num_within_tolerance = 0
    for author, collaborator_count, estimate in result:
        exact = len(
            neighbors[author].union(
                *(neighbors[coauthor] for coauthor in neighbors[author])
            )
        )
        assert estimate > collaborator_count
        num_within_tolerance += abs(estimate - exact) <= exact / 10
    assert num_within_tolerance >= 0.98 * len(result)


def test_two_hop_reach_is_independent_of_partitioning(spark, make_corpus, monkeypatch):
    teams = [("hub", f"A{n}", f"B{n}") for n in range(600)] + [("hub", "")]
    teams += [("", f"C{n}") for n in range(300)] + [
        (f"A{n}", f"D{n // 30}") for n in range(600)
    ]
    teams += [(f"B{n}", *(f"E{n} {i}" for i in range(40))) for n in range(20)]
    authorships = [
        (author, "Li", f"W{paper}")
        for paper, team in enumerate(teams)
        for author in team
    ]
    data_dir = make_corpus(author_papers=authorships)
    baseline = rows(estimates.approx_two_hop_reach(spark, data_dir))
    neighbors = neighbor_sets(coauthor_weights(data_dir))
    assert sorted(row[0] for row in baseline.elements()) == sorted(neighbors)
    for author, collaborator_count, estimate in baseline:
        exact = len(
            neighbors[author].union(
                *(neighbors[coauthor] for coauthor in neighbors[author])
            )
        )
        assert (collaborator_count, estimate) == (
            len(neighbors[author]),
            pytest.approx(exact, rel=0.1),
        )

    monkeypatch.setattr("citeloom.algorithms.reach._ENDS_PER_SLICE", 35)
    monkeypatch.setattr("citeloom.algorithms.reach._BLOCK_BITS", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert rows(estimates.approx_two_hop_reach(spark, data_dir)) == baseline


def test_citation_quantiles(spark, data_dir):
    query = f"""
        WITH {PAPER_FIELDS}
        SELECT fieldid, max(citation_count) AS citations
        FROM papers JOIN paper_fields USING (paperid)
        WHERE NOT is_retracted AND citation_count IS NOT NULL
        GROUP BY fieldid, paperid ORDER BY citations"""
    sorted_citations = defaultdict(list)
    for field, citations in sql(data_dir, query).fetchall():
        sorted_citations[field].append(citations)
    result = estimates.approx_citation_quantiles(spark, data_dir).collect()
    assert {row.fieldid: row.paper_count for row in result} == {
        field: len(counts) for field, counts in sorted_citations.items()
    }
    for field, count, *quantiles in result:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted_citations[field], 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 1 + count / 1000
            )
