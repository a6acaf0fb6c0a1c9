"""Tests for graph algorithms against brute force on chains, hubs and other difficult topologies.

The hub and long-list thresholds are lowered so that small graphs exercise those code paths too.
"""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from citeloom import Graph
from citeloom.algorithms import overlap
from citeloom.algorithms.components import connected_components
from citeloom.algorithms.cores import k_core
from citeloom.algorithms.disruption import disruption_index
from citeloom.algorithms.traversal import hops_from_seeds
from citeloom.models.recommendations import recommend_links
from tests.helpers import (
    to_multiset,
    count_jobs,
    make_df,
    neighbor_sets,
    rows,
    settings,
)

LINKS_SCHEMA = "source string, target string"


def make_random_links(n_nodes: int, n_links: int, hubs: int) -> list[tuple[str, str]]:
    rng = random.Random(11)
    ids = [f"N{i}" for i in range(n_nodes)]
    pairs = [rng.sample(ids, 2) for _ in range(n_links)]
    pairs += [
        (hub, node) for hub in ids[:hubs] for node in rng.sample(ids, n_nodes // 2)
    ]
    return sorted({(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]})


@pytest.fixture(scope="module")
def reference_lists() -> dict[str, set[str]]:
    """Build reference lists of varying length, with near-duplicates. Most cite one hub paper."""
    rng = random.Random(2)
    reference_ids = [f"R{i}" for i in range(90)]
    ref_sets = [
        set(rng.sample(reference_ids, size)) | {"R0"}
        for size in [70, 60, 50, 40, *range(2, 20)] * 2
    ]
    ref_sets += [
        set(rng.sample(sorted(refs), math.ceil(0.6 * len(refs))))
        for refs in ref_sets[::2]
    ]
    return {f"W{i}": cited for i, cited in enumerate(ref_sets)}


def make_citations_df(spark, refs_by_paper):
    return make_df(
        spark,
        LINKS_SCHEMA,
        [(paper, cited) for paper in refs_by_paper for cited in refs_by_paper[paper]],
    )


def test_connected_components_on_long_chain(spark):
    chain = [f"N{i}" for i in random.Random(4).sample(range(300), 300)]
    links = [
        *zip(chain, chain[1:]),
        ("loop", "loop"),
        ("x", "y"),
        ("y", "x"),
        ("x", "unknown"),
    ]
    links += [("unknown", "alone"), (None, "alone")]
    nodes = make_df(
        spark, "id string", [(node,) for node in [*chain, "loop", "x", "y", "alone"]]
    )
    random.Random(4).shuffle(links)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        result = connected_components(
            Graph(nodes, make_df(spark, LINKS_SCHEMA, links)), piece_size=40
        )
    expected = [(node, "N0", 300) for node in chain]
    expected += [
        ("loop", "loop", 1),
        ("x", "x", 2),
        ("y", "x", 2),
        ("alone", "alone", 1),
    ]
    assert rows(result) == to_multiset(expected)


def test_traversal_has_no_depth_limit(spark):
    links = [(f"N{i}", f"N{i + 1}") for i in range(20)]
    links += [("N20", "N0"), ("N3", "N3"), ("Z", "N1"), ("Z", "Y"), ("upstream", "N0")]
    nodes = make_df(spark, "id string", [(node,) for node in neighbor_sets(links)])
    links += [("N2", "unknown"), ("unknown", "N19")]
    seeds = make_df(spark, "id string", [("N0",), ("Z",), ("unknown",)])
    reachable = hops_from_seeds(
        Graph(nodes, make_df(spark, LINKS_SCHEMA, links)), seeds
    )
    expected = [(f"N{i}", i, "N0") for i in range(21)]
    assert rows(reachable) == to_multiset([*expected, ("Z", 0, "Z"), ("Y", 1, "Z")])


@pytest.mark.parametrize(("k", "anchors"), [(2, []), (4, list("abcde"))])
def test_k_core_matches_iterative_peeling(spark, k, anchors):
    tail = [(f"T{i:02}", f"T{i + 1:02}") for i in range(25)]
    star = [("star", f"tip{i}") for i in range(12)]
    links = [
        *make_random_links(80, 150, hubs=1),
        *combinations("abcde", 2),
        *tail,
        *star,
    ]
    links += [
        ("N1", "T00"),
        ("N2", "star"),
        *((f"N{n}", a) for n in (5, 6) for a in "abcd"),
    ]
    neighbors = neighbor_sets(links)
    core = set(neighbors)
    while low_degree_nodes := {
        node for node in core if len(neighbors[node] & core) < k
    }:
        core -= low_degree_nodes
    anchors_df = make_df(spark, "id string", [(node,) for node in anchors])
    result = k_core(make_df(spark, LINKS_SCHEMA, links), k, anchors_df)
    assert rows(result) == to_multiset((node,) for node in core)


@pytest.mark.parametrize("long_list", [10, 1000])
def test_co_citations_are_exact_for_lists_of_any_length(
    spark, reference_lists, long_list
):
    citation_counts = Counter(
        paper for cited in reference_lists.values() for paper in cited
    )
    pair_counts = Counter(
        p for cited in reference_lists.values() for p in combinations(sorted(cited), 2)
    )
    expected = [
        (a, b, weight, weight / math.sqrt(citation_counts[a] * citation_counts[b]))
        for (a, b), weight in pair_counts.items()
        if weight >= 3
    ]
    result = overlap.co_cited_pairs(
        make_citations_df(spark, reference_lists), 3, long_list
    )
    assert rows(result) == to_multiset(expected)


@pytest.mark.parametrize(
    ("threshold", "long_list"), [(0.6, 10), (0.6, 1000), (0.25, 30)]
)
def test_similar_reference_lists_finds_all_matching_pairs(
    spark, reference_lists, threshold, long_list
):
    eligible = {
        paper: cited for paper, cited in reference_lists.items() if len(cited) >= 5
    }
    expected = [
        (a, b, len(refs_a & refs_b), len(refs_a & refs_b) / len(refs_a | refs_b))
        for (a, refs_a), (b, refs_b) in combinations(sorted(eligible.items()), 2)
    ]
    citations = make_citations_df(spark, reference_lists)
    result = overlap.similar_reference_lists(citations, 5, threshold, long_list)
    assert rows(result) == to_multiset(
        pair for pair in expected if pair[3] >= threshold
    )


@pytest.mark.parametrize("hub_degree", [4, 20, 10**9])
def test_recommendations_match_resource_allocation_index_at_any_hub_threshold(
    spark, hub_degree
):
    links = make_random_links(90, 70, hubs=3)
    neighbors, expected = neighbor_sets(links), []
    for node, adjacent in neighbors.items():
        scores = {
            candidate: sum(
                Fraction(1, len(neighbors[common]))
                for common in adjacent & neighbors[candidate]
            )
            for candidate in neighbors.keys() - adjacent - {node}
        }
        top_k = sorted(
            filter(scores.get, scores),
            key=lambda candidate: (-scores[candidate], candidate),
        )[:5]
        expected += [
            (node, candidate, float(scores[candidate]), rank)
            for rank, candidate in enumerate(top_k, 1)
        ]
    assert rows(
        recommend_links(make_df(spark, LINKS_SCHEMA, links), 5, hub_degree)
    ) == to_multiset(expected)


@pytest.mark.parametrize("hub_citers", [0, 6])
def test_disruption_index_is_exact_at_any_hub_threshold(spark, hub_citers):
    links = [link[::-1] for link in make_random_links(70, 250, hubs=3)]
    years = {f"N{i}": 2000 + i % 7 for i in range(65)}
    refs_by_paper = {
        paper: {cited for citing, cited in links if citing == paper} for paper in years
    }
    expected = []
    for paper in filter(refs_by_paper.get, years):
        later_refs = (
            refs_by_paper[other] for other in years if years[other] > years[paper]
        )
        counts = Counter(
            (paper in cited, bool(cited & refs_by_paper[paper])) for cited in later_refs
        )
        n_focal_only = counts[True, False]
        n_both = counts[True, True]
        n_refs_only = counts[False, True]
        index = (
            (n_focal_only - n_both) / total
            if (total := n_focal_only + n_both + n_refs_only)
            else None
        )
        expected.append((paper, years[paper], n_focal_only, n_both, n_refs_only, index))
    years_df = make_df(spark, "id string, year int", years.items())
    assert rows(
        disruption_index(make_df(spark, LINKS_SCHEMA, links), years_df, hub_citers)
    ) == to_multiset(expected)


def test_spark_job_count_stays_far_below_chain_depth(spark):
    chain = [f"N{i}" for i in random.Random(4).sample(range(2000), 2000)]
    links = make_df(
        spark, LINKS_SCHEMA, [*zip(chain, chain[1:]), (chain[-1], chain[-3])]
    )
    nodes = make_df(spark, "id string", [(node,) for node in chain])
    seeds = nodes.filter(nodes.id == chain[0])
    reachable, n_jobs = count_jobs(
        spark, lambda: rows(hops_from_seeds(Graph(nodes, links), seeds))
    )
    assert reachable == to_multiset(
        (node, hops, chain[0]) for hops, node in enumerate(chain)
    )
    assert 0 < n_jobs < 250
    core, n_jobs = count_jobs(spark, lambda: rows(k_core(links, 2, nodes.limit(0))))
    assert core == to_multiset((node,) for node in chain[-3:])
    assert 0 < n_jobs < 100
