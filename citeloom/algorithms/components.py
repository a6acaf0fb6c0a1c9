"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from citeloom.algorithms.steps import label_groups, number_links, number_nodes
from citeloom.operators.graph import Graph
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.scratch import materialize, release, scratch_scope


def connected_components(
    graph: Graph, *aggregates: Column, piece_size: int = 1_000_000
) -> DataFrame:
    """Label each node with `component_id` (the smallest reachable id) and `component_size`.

    `aggregates` are additional aggregations over each component's nodes.
    """
    with scratch_scope() as keep:
        node_index = number_nodes(graph.nodes)
        links = materialize(
            number_links(graph.links.select("source", "target"), node_index)
        )
        members = node_index.withColumnRenamed("node", "group")
        labelled_nodes = keep(
            materialize(_propagate_labels(members, component_labels(links, piece_size)))
        )
    return label_groups(labelled_nodes, "component", *aggregates)


def component_labels(links: DataFrame, piece_size: int = 1_000_000) -> DataFrame:
    """Map each linked `id` to a `group`, the representative id of its component.

    `links` must be materialized and use integer node indices. Each iteration assigns every node to
    the lowest-hash node it is known to be connected to, and the links between groups form the next,
    smaller graph. All direct neighbours are considered, so each iteration removes a constant
    fraction of the nodes and the iteration count is logarithmic, even on a long chain.
    """
    with scratch_scope() as keep:
        links, mappings = links.select("source", "target"), []
        while (link_count := links.count()) or not mappings:
            coalesced_links = links.coalesce(1 + link_count // piece_size)
            mappings.append(
                materialize(_elect_leaders(coalesced_links, len(mappings), piece_size))
            )
            if link_count < piece_size:
                # All links fit in one chunk, so none remain between groups.
                break
            previous_links, links = links, materialize(
                _contract_links(links, mappings[-1])
            )
            release(previous_links)

        # Compose the mappings in reverse, smallest first, so the large tables are read only once.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _propagate_labels(mapping, labels)
        return keep(materialize(labels) if mappings else labels)


def _elect_leaders(links: DataFrame, seed: int, piece_size: int) -> DataFrame:
    """Set each linked node's `group` to its lowest-hash leader across all chunks of links.

    A chunk has about `piece_size` links. A node's leader within a chunk is the lowest-hash node
    reachable through those links.
    """

    def find_local_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, *endpoint_hashes = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        hashes, first_indices, endpoints = np.unique(
            np.append(*endpoint_hashes), return_index=True, return_inverse=True
        )
        nodes = np.append(source, target)[first_indices]
        endpoints = endpoints.reshape(2, -1)
        leader = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(leader, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(leader, leader[leader]):
                leader = leader[leader]
            endpoints = leader[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"id": nodes, "leader": nodes[leader], "hash": hashes[leader]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= piece_size:
                yield find_local_leaders(chunk)
                chunk = []
        if chunk:
            yield find_local_leaders(chunk)

    # This hash is one-to-one on 64-bit integers, so it also uniquely identifies each node.
    hash_cols = (
        xxhash64(lit(seed), end).alias(f"{end}_hash") for end in ("source", "target")
    )
    return (
        links.select("source", "target", *hash_cols)
        .mapInArrow(process_partition, "id bigint, leader bigint, hash bigint")
        .groupBy("id")
        .agg(min_by("leader", "hash").alias("group"))
    )


def _contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoint_cols = ("source_group", "target_group")
    cross_group_links = join_link_endpoints(links, leaders).filter(
        col(endpoint_cols[0]) != col(endpoint_cols[1])
    )
    return (
        cross_group_links.select(least(*endpoint_cols), greatest(*endpoint_cols))
        .toDF("source", "target")
        .distinct()
    )


def _propagate_labels(members: DataFrame, final_labels: DataFrame) -> DataFrame:
    """Replace each member's group with its final label. Groups without links keep their label."""
    joined = left_or_inner_lookup_join(
        members, final_labels.toDF("group", "final"), "group", "left"
    )
    return joined.withColumn("group", coalesce("final", "group")).select(
        *members.columns
    )
