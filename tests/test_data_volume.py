"""Tests for shuffle volume and per-task memory usage."""

import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, spark_partition_id

from citeloom import Graph, storage
from citeloom.algorithms.disruption import disruption_index
from citeloom.jobs import JOBS
from citeloom.operators import packing
from citeloom.operators.rows import explode_adjacency_lists
from citeloom.sources.keyed_table import KeyedTable
from tests.corpora import write_corpus
from tests.helpers import to_multiset, get_executed_plan, measure_shuffle_bytes

TEAMS, TEAM_SIZE = 20, 60
AUTHOR_COUNT = TEAMS * (TEAM_SIZE - 1) + 1
LINK_COUNT = TEAMS * TEAM_SIZE * (TEAM_SIZE - 1) // 2


@pytest.fixture(scope="module")
def chained_teams(tmp_path_factory):
    """Write a corpus of large teams, each sharing one author with the next. IDs are synthetic."""
    authors = [f"A{n}" for n in random.Random(3).sample(range(10**9), AUTHOR_COUNT)]
    authorships = [
        (author, f"W{team}")
        for team in range(TEAMS)
        for author in authors[team * (TEAM_SIZE - 1) :][:TEAM_SIZE]
    ]
    papers = [{"paperid": f"W{team}", "year": 2020} for team in range(TEAMS)]
    return write_corpus(
        tmp_path_factory.mktemp("teams"),
        author_papers=[(author, "Li", paper) for author, paper in authorships],
        paper_author_affiliation=[
            (paper, "I1", author) for author, paper in authorships
        ],
        papers=papers,
        selected_papers=[(paper["paperid"],) for paper in papers],
        graph_requests=[(1, "author", authors[0])],
    )


@pytest.mark.parametrize(
    ("job", "row_count", "bytes_per_link"),
    [
        ("collaborator_recommendations", 5 * AUTHOR_COUNT, 117),
        ("network_layout", AUTHOR_COUNT + TEAMS, 50),
        ("coauthor_dense_core", AUTHOR_COUNT, 75),
        ("coauthor_community_bundles", 46, 60),
        ("coauthor_communities", AUTHOR_COUNT, 40),
        ("coauthor_network_nodes", AUTHOR_COUNT, 33),
        ("coauthor_network_links", LINK_COUNT, 24),
        ("coauthor_ego_networks", LINK_COUNT // TEAMS, 45),
        ("approx_two_hop_reach", AUTHOR_COUNT, 15),
    ],
)
def test_shuffle_size_is_bounded_for_large_teams(
    spark, chained_teams, job, row_count, bytes_per_link
):
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: JOBS[job](spark, chained_teams)
    )
    assert len(result) == row_count
    assert shuffle_bytes / LINK_COUNT < bytes_per_link


def test_disruption_index_does_not_shuffle_citing_paper_pairs(spark):
    papers = spark.range(1000).selectExpr("string(id) AS id", "int(id % 200) AS year")
    citations = papers.selectExpr(
        "id AS source", "concat('R', int(id) div 200) AS target"
    )
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: disruption_index(citations, papers)
    )
    assert len(result) == 1000
    assert all(row.cites_references_only == 199 - row.year for row in result)
    assert shuffle_bytes / sum(row.cites_references_only for row in result) < 8


def test_skewed_adjacency_lists_are_partitioned_by_target(spark):
    adjacency_lists = spark.range(400).selectExpr(
        "'hub' AS source", "sequence(id, id + 4) AS targets"
    )
    pairs = explode_adjacency_lists(adjacency_lists, 32_000_000, lit(32_000_000))
    target_partitions = pairs.select("target", spark_partition_id()).collect()
    assert to_multiset(row[0] for row in target_partitions) == to_multiset(
        n + offset for n in range(400) for offset in range(5)
    )
    assert len(set(target_partitions)) == 404
    assert (
        max(to_multiset(row[1] for row in target_partitions).values())
        < len(target_partitions) / 8
    )


def test_directory_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    names = sorted(f"é, %20 {i}" for i in range(1000))
    for name in (*names, "_SUCCESS", ".hidden"):
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert storage.list_names(spark, str(tmp_path)) == names
    assert 0 < sum(calls) < 50


def test_node_records_are_not_shuffled_per_link(spark):
    text = concat(*(sha2(concat_ws(" ", "id", lit(salt)), 512) for salt in range(8)))
    nodes = spark.range(200).select("id", text.alias("text"))
    links = spark.range(20_000).selectExpr("id % 200 AS source", "id div 100 AS target")
    (document,), shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: packing.pack_links(Graph(nodes, links), 2**20)
    )
    assert (document.text.count('"text"'), document.text.count('"source"')) == (
        200,
        20_000,
    )
    assert shuffle_bytes / 20_000 < 100


def link_batches(make_node_record, memory_samples: list):
    """Yield batches of small links with large node records, sampling Arrow memory before each."""
    for _ in range(100):
        memory_samples.append(pa.total_allocated_bytes())
        node_records = [[make_node_record()] for _ in range(100)]
        yield pa.record_batch({"record": [b"{}"] * 100, "shared": node_records})


def test_packer_flushes_as_soon_as_node_records_reach_size_limit():
    packer = packing._make_document_packer(packing._LINK_DOCUMENT_TEMPLATE, 150_000)
    memory_samples = []
    next(packer(link_batches(lambda: os.urandom(1000), memory_samples)))
    assert len(memory_samples) == 2


def test_packer_deduplicates_buffered_node_records():
    packer = packing._make_document_packer(packing._LINK_DOCUMENT_TEMPLATE, 150_000)
    memory_samples = []
    assert len(list(packer(link_batches(lambda: b"x" * 1000, memory_samples)))) == 1
    assert max(memory_samples) - memory_samples[0] < 500_000


def measure_peak_memory(document_batches) -> tuple[list[int], int]:
    """Consume a task's documents and return their sizes and the peak Python plus Arrow memory."""
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(proxy_pool := pa.proxy_memory_pool(default_pool))
    tracemalloc.start()
    try:
        sizes = [batch["text"].total_values_length for batch in document_batches]
        return sizes, tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)


def test_task_keeps_single_copy_of_node_records():
    schema = pa.schema(
        {"record": pa.binary(), "ids": pa.list_(pa.string()), "node": pa.binary()}
    )
    link_batch = pa.record_batch([[b"{}"], [["0", "19999"]], [None]], schema=schema)

    def generate_batches():
        for start in range(0, 20_000, 200):
            ids = [[str(start + offset)] for offset in range(200)]
            yield pa.record_batch(
                [[None] * 200, ids, [b"x" * 1000] * 200], schema=schema
            )
        yield link_batch

    packer = packing._with_node_records(
        packing._make_document_packer(packing._LINK_DOCUMENT_TEMPLATE, 150_000)
    )
    sizes, peak_bytes = measure_peak_memory(packer(generate_batches()))
    assert len(sizes) == 1 and peak_bytes < 1.5 * 20_000 * 1000


def test_packer_does_not_copy_completed_document():
    shared_columns = ([[os.urandom(10_000)] for _ in range(10)] for _ in range(100))
    batches = [
        pa.record_batch({"record": [b"{}"] * 10, "shared": column})
        for column in shared_columns
    ]
    (document_bytes,), peak_bytes = measure_peak_memory(
        packing._make_document_packer(packing._LINK_DOCUMENT_TEMPLATE, 2**24)(
            iter(batches)
        )
    )
    assert document_bytes > 10**7 and peak_bytes < 2.5 * document_bytes


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        ("institution_coauthor_networks", LINK_COUNT),
        ("paper_detail_records", 2 * TEAMS * TEAM_SIZE),
    ],
)
def test_aggregation_partition_count_scales_with_row_count(
    spark, chained_teams, monkeypatch, job, row_count
):
    monkeypatch.setattr(
        "citeloom.operators.rows._ROWS_PER_TASK", row_count // 150, raising=False
    )
    plan = (
        JOBS[job](spark, chained_teams)._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan))) > 150
    )


def test_keyed_table_with_many_changes_is_read_in_one_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    ids_df = spark.range(150_000)
    table.commit(0, ids_df.withColumn("value", lit("old")))
    changes_df = ids_df.filter("id >= 10").withColumn("value", lit("new"))
    table.commit(1, changes_df, delete_if=col("id") >= 30)
    assert to_multiset(row.value for row in table.read().collect()) == {
        "old": 10,
        "new": 20,
    }
    assert get_executed_plan(table.read()).count("Exchange") == 1
