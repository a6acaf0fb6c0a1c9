"""The k-core: the largest subgraph in which every node has at least k neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
)

from citeloom.algorithms.components import connected_components
from citeloom.operators.graph import Graph, symmetrize_links
from citeloom.operators.joins import join_link_endpoints
from citeloom.scratch import materialize, materialize_all, release, scratch_scope

# Finding cascading removals costs several peeling rounds. Only do it when this many rounds have not
# halved the removals per round, since a cascade that decays faster soon ends on its own.
_PEELS_TO_HALVE = 8
# Broadcast up to this many removed ids to avoid shuffling the links.
_MAX_BROADCAST_IDS = 500_000
_LINKS_PER_BLOCK = 100_000


def k_core(links: DataFrame, k: int, anchors: DataFrame) -> DataFrame:
    """Return the `id`s in the k-core of a graph with one link per unordered pair.

    `anchors` are distinct ids known to be in the core, such as the members of large cliques. Only
    the other nodes are peeled, and each round updates only the neighbours of newly removed nodes.
    A node of degree k is removed once any neighbour is, so whole chains can be removed in one step.
    """
    with scratch_scope() as keep:
        anchor_flags = anchors.withColumn("anchor", lit(1))
        flagged_links = join_link_endpoints(
            symmetrize_links(links), anchor_flags, "left"
        )
        links_to_non_anchors = materialize(
            flagged_links.filter(isnull("target_anchor"))
        )
        removable_links = links_to_non_anchors.filter(isnull("source_anchor")).select(
            "source", "target"
        )
        degrees = links_to_non_anchors.groupBy(col("target").alias("id")).agg(
            count("*").alias("degree")
        )
        active_nodes, adjacency_lists = materialize_all(
            degrees, _build_adjacency_lists(removable_links)
        )
        removal_history = []
        while removed_count := (
            removed := active_nodes.filter(col("degree") < k).select("id")
        ).count():
            removal_history.append(removed_count)
            if (
                len(removal_history) >= _PEELS_TO_HALVE
                and 2 * removed_count > removal_history[-_PEELS_TO_HALVE]
            ):
                removed, removal_history = (
                    _find_cascading_removals(active_nodes, removable_links, k),
                    [],
                )
                remaining = active_nodes.join(removed, "id", "left_anti")
            else:
                removed = (
                    broadcast(removed)
                    if removed_count <= _MAX_BROADCAST_IDS
                    else removed
                )
                remaining = active_nodes.filter(col("degree") >= k)
            removed_links = (
                adjacency_lists.join(removed, "id", "left_semi")
                .select(explode("ids"))
                .toDF("target")
            )
            updated_nodes = materialize(_decrement_degrees(remaining, removed_links))
            release(active_nodes, removed)
            active_nodes = updated_nodes
        return anchors.union(keep(active_nodes).select("id"))


def _build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Collect the neighbour `ids` of each `id` from materialized, symmetric links.

    Every peeling round reads the result, and arrays are far more compact than rows. Lists are built
    per block of rows, so a high-degree node has several.
    """
    blocks = links.withColumn(
        "block", floor(monotonically_increasing_id() / _LINKS_PER_BLOCK)
    )
    grouped = blocks.groupBy(col("target").alias("id"), "block")
    return grouped.agg(collect_list("source").alias("ids")).drop("block")


def _decrement_degrees(nodes: DataFrame, removed_links: DataFrame) -> DataFrame:
    """Subtract removed incoming links from `degree` in one shuffle. Input degrees must be > 0."""
    deltas = nodes.union(removed_links.select("target", lit(-1))).groupBy("id")
    totals = deltas.agg(
        F.sum("degree").alias("degree"), (F.max("degree") > 0).alias("is_node")
    )
    return totals.filter("is_node").select(*nodes.columns)


def _find_cascading_removals(
    active_nodes: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Return nodes of degree below k, plus the chains of degree-k nodes connected to them."""
    with scratch_scope() as keep:
        low_degree_graph = Graph(active_nodes.filter(col("degree") <= k), links)
        components = connected_components(
            low_degree_graph, F.min("degree").alias("least")
        )
        return keep(materialize(components.filter(col("least") < k).select("id")))
