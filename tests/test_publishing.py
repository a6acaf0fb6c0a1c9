"""Tests for published networks, validated by reading the output files without Spark."""

import json
from collections import Counter

import pytest

from citeloom import Graph
from citeloom.operators.packing import pack_links
from citeloom.plans.citation_networks import citation_network_full_nodes
from citeloom.sources.writers import sink_graph_document
from tests.helpers import to_multiset, make_df, read_json

MAX_FILE_BYTES = 4096


def values(records: list[dict]) -> Counter:
    return to_multiset(list(record.values()) for record in records)


def ends(document: dict) -> list[str]:
    return sorted(
        {
            link[endpoint]
            for link in document["links"]
            for endpoint in ("source", "target")
        }
    )


def check_site(
    site_dir, summary_df, nodes: list, links: list, overview_ids: list[str]
) -> dict:
    """Validate a published network against the expected graph and return its manifest."""
    manifest = read_json(site_dir / "manifest.json")
    file_paths = {
        str(path.relative_to(site_dir)): path for path in site_dir.glob("*/*.json")
    }
    documents = {name: read_json(path) for name, path in file_paths.items()}
    sizes = {name: path.stat().st_size for name, path in file_paths.items()}
    assert values(manifest["files"]) == to_multiset(
        (name, len(document["nodes"]), len(document["links"]), sizes[name])
        for name, document in documents.items()
    )
    assert (manifest["nodeCount"], manifest["linkCount"]) == (len(nodes), len(links))

    files_by_kind = {kind: manifest[kind] or [] for kind in ("parts", "isolated")}
    for name in files_by_kind["parts"]:
        assert sorted(node["id"] for node in documents[name]["nodes"]) == ends(
            documents[name]
        )
    data_files = files_by_kind["parts"] + files_by_kind["isolated"]
    assert all(
        sizes[name] <= MAX_FILE_BYTES or len(documents[name]["links"]) == 1
        for name in data_files
    )
    assert values(
        [link for name in data_files for link in documents[name]["links"]]
    ) == to_multiset(links)
    assert set(
        values([n for name in data_files for n in documents[name]["nodes"]])
    ) == set(to_multiset(nodes))

    overview_docs = [documents[name] for name in manifest["overview"]]
    assert [
        *{node["id"]: 1 for doc in overview_docs for node in doc["nodes"]}
    ] == overview_ids
    expected_overview_links = to_multiset(
        link for link in links if set(link[:2]) <= set(overview_ids)
    )
    assert (
        values([link for doc in overview_docs for link in doc["links"]])
        == expected_overview_links
    )

    files_by_kind["overview"] = manifest["overview"]
    assert sorted(sum(files_by_kind.values(), [])) == sorted(file_paths)
    for kind, *metrics in summary_df.collect():
        assert metrics == [
            len(
                {
                    node["id"]
                    for name in files_by_kind[kind]
                    for node in documents[name]["nodes"]
                }
            ),
            sum(len(documents[name]["links"]) for name in files_by_kind[kind]),
            len(files_by_kind[kind]),
            max((sizes[name] for name in files_by_kind[kind]), default=0),
        ]
    return manifest


def test_pack_links_fills_document_to_exact_byte_limit(spark):
    graph = Graph(
        make_df(spark, "id string", [("\N{GRINNING FACE}",), ("b",)]),
        make_df(
            spark,
            "source string, target string",
            [("\N{GRINNING FACE}", "b"), ("b", "b")],
        ),
    )
    (document,) = pack_links(graph, 1000).collect()
    exact_bytes = len(document.text.encode()) + 1
    assert [
        pack_links(graph, limit).count() for limit in (exact_bytes, exact_bytes - 1, 1)
    ] == [1, 2, 2]


def test_sink_graph_document_rejects_oversized_graph(spark, tmp_path):
    graph = Graph(spark.range(100), make_df(spark, "source bigint, target bigint", []))
    with pytest.raises(ValueError, match="in parts"):
        sink_graph_document(graph, str(tmp_path / "graph.json"), max_bytes=500)
