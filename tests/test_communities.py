"""Tests for community detection, community edge bundling and network layout."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from citeloom.algorithms.communities import modularity_communities
from citeloom.plans import citation_networks_sql
from citeloom.plans.both_networks import network_layout
from citeloom.plans.coauthor_structure import (
    coauthor_communities,
    coauthor_community_bundles,
)
from citeloom.session import run_in_parallel
from tests.helpers import to_multiset, coauthor_weights, make_df, neighbor_sets, sql


def modularity(weights: dict, community_by_node: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for pair, weight in weights.items():
        for node in pair:
            volumes[community_by_node[node]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def make_planted_partition_weights() -> Counter:
    """Generate edge weights for a graph with eight sparse (non-clique) planted communities.

    The graph also has a hub linked to half of the nodes and a disconnected two-node component.
    """
    rng = random.Random(8)
    num_nodes = 600
    num_communities = 8
    pairs = [("hub", f"N{i}") for i in range(0, num_nodes, 2)] + [("far", "away")]
    for node in list(range(num_nodes)) * 5:
        is_internal = rng.random() < 0.82
        neighbor = (
            rng.randrange(node % num_communities, num_nodes, num_communities)
            if is_internal
            else rng.randrange(num_nodes)
        )
        pairs.append((f"N{node}", f"N{neighbor}"))
    return Counter((min(pair), max(pair)) for pair in pairs if pair[0] != pair[1])


@pytest.fixture(scope="module")
def found(spark, sample_dir) -> dict[str, list]:
    """Collect the results under test in parallel, since each job alone leaves most cores idle."""
    repartitioned_session = spark.newSession()
    repartitioned_session.conf.set("spark.sql.shuffle.partitions", "3")
    repartitioned_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    weighted_edges = [
        (*pair, weight) for pair, weight in make_planted_partition_weights().items()
    ]
    planted_df = make_df(
        spark, "source string, target string, weight bigint", weighted_edges
    )
    jobs = {
        "communities": lambda: coauthor_communities(spark, sample_dir).collect(),
        "repartitioned": lambda: coauthor_communities(
            repartitioned_session, sample_dir
        ).collect(),
        "bundles": lambda: coauthor_community_bundles(spark, sample_dir).collect(),
        "planted": lambda: modularity_communities(planted_df).collect(),
        "layout": lambda: network_layout(
            spark, sample_dir, max_animated_nodes=300
        ).collect(),
    }
    return dict(zip(jobs, run_in_parallel(spark, *jobs.values())))


def test_communities_have_high_modularity_and_are_labeled_by_min_id(found, sample_dir):
    weights = coauthor_weights(sample_dir)
    members = defaultdict(list)
    for row in found["communities"]:
        members[row.community_id, row.community_size].append(row.id)
    assert sorted(row.id for row in found["communities"]) == sorted(
        neighbor_sets(weights)
    )
    assert all((min(ids), len(ids)) == label for label, ids in members.items())
    assert (
        modularity(weights, {row.id: row.community_id for row in found["communities"]})
        > 0.55
    )


def test_communities_are_independent_of_partitioning(found):
    assert to_multiset(found["repartitioned"]) == to_multiset(found["communities"])


def test_detects_sparse_communities_in_graph_with_hub(found):
    community_by_node = {row.id: row.community_id for row in found["planted"]}
    assert modularity(make_planted_partition_weights(), community_by_node) > 0.5
    assert {
        node for node in community_by_node if community_by_node[node] == "away"
    } == {"far", "away"}


def test_bundles_aggregate_links_by_community_pair(found, sample_dir):
    community_by_node = {row.id: row.community_id for row in found["communities"]}
    bundle_weights = defaultdict(list)
    for pair, weight in coauthor_weights(sample_dir).items():
        bundle_weights[tuple(sorted(map(community_by_node.get, pair)))].append(weight)
    expected = [
        (*pair, len(weights), sum(weights)) for pair, weights in bundle_weights.items()
    ]
    assert to_multiset(found["bundles"]) == to_multiset(expected)


def test_layout_keeps_linked_nodes_close_and_spans_canvas(found, sample_dir):
    layout = found["layout"]
    layout_modes = {(row.network, row.is_static) for row in layout}
    assert layout_modes == {("citation", False), ("coauthor", True)}
    assert all(0 <= row.x <= 1 and 0 <= row.y <= 1 for row in layout)

    positions = {row.id: (row.x, row.y) for row in layout if row.network == "coauthor"}
    links = coauthor_weights(sample_dir)
    assert positions.keys() == neighbor_sets(links).keys() and len(
        set(positions.values())
    ) == len(positions)
    mean_pairwise_distance = mean(
        math.dist(a, b) for a, b in combinations(positions.values(), 2)
    )
    assert mean_pairwise_distance > 0.35
    assert (
        mean(math.dist(positions[a], positions[b]) for a, b in links)
        < mean_pairwise_distance / 4
    )


def test_citation_layout_positions_all_papers_and_keeps_linked_papers_close(
    found, sample_dir
):
    positions = {
        row.id: (row.x, row.y) for row in found["layout"] if row.network == "citation"
    }
    nodes = sql(
        sample_dir, citation_networks_sql.CITATION_NETWORK_FULL_NODES
    ).fetchall()
    links = sql(
        sample_dir, citation_networks_sql.CITATION_NETWORK_FULL_LINKS
    ).fetchall()
    assert positions.keys() == {node[0] for node in nodes} and len(
        set(positions.values())
    ) == len(positions)
    mean_pairwise_distance = mean(
        math.dist(a, b) for a, b in combinations(positions.values(), 2)
    )
    assert mean_pairwise_distance > 0.35
    assert (
        mean(math.dist(positions[a], positions[b]) for a, b, *_ in links)
        < mean_pairwise_distance / 2
    )
