"""A graph backed by node and link DataFrames, and operators shared by all network types."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from citeloom.functions.numbers import zero_if_null
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.operators.ranking import Order, top_rows
from citeloom.operators.rows import distinct_non_null, filter_years
from citeloom.scratch import materialize

DEGREES = ("in_degree", "out_degree", "total_degree")


@dataclass(frozen=True)
class Graph:
    """A graph of `nodes`, unique by `id`, and `source` to `target` `links`, which may repeat."""

    nodes: DataFrame
    links: DataFrame


def induced_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links with both endpoints in `nodes`."""
    return join_link_endpoints(links, nodes.select("id"), "left_semi").select(
        *links.columns
    )


def split_dangling(graph: Graph) -> tuple[Graph, DataFrame]:
    """Remove links with an endpoint not in the nodes; return the graph and the removed links."""
    joined = join_link_endpoints(
        graph.links, graph.nodes.select("id", lit(1).alias("_node")), "left"
    )
    is_dangling = (isnull("source__node") | isnull("target__node")).alias("_dangles")
    links = materialize(joined.select(*graph.links.columns, is_dangling))
    valid_links = links.filter("not _dangles").drop("_dangles")
    return Graph(graph.nodes, valid_links), links.filter("_dangles").drop("_dangles")


def link_ends(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each link into two rows, one per endpoint `id`."""
    return links.select(explode(array("source", "target")).alias("id"), *extra_cols)


def symmetrize_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each link and its reverse in a single pass over the links."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return links.select(inline(array(forward, backward)), *extra_cols)


def degree_counts(links: DataFrame) -> DataFrame:
    """Compute in-, out- and total degree per linked node. Duplicates count; a self-loop adds 2."""
    endpoints = links.select(
        posexplode(array("source", "target")).alias("is_target", "id")
    )
    return endpoints.groupBy("id").agg(
        F.sum("is_target").alias("in_degree"),
        F.sum(1 - col("is_target")).alias("out_degree"),
        count("*").alias("total_degree"),
    )


def count_link_ends(links: DataFrame, output_col: str) -> DataFrame:
    """Count link endpoints per linked node.

    This equals the node's neighbour count if each unordered pair has only one link.
    """
    return link_ends(links).groupBy("id").agg(count("*").alias(output_col))


def attach_degrees(graph: Graph, *, keep_isolated: bool = True) -> Graph:
    """Add degree columns. Isolated nodes get zeros if `keep_isolated` and are otherwise dropped."""
    nodes = graph.nodes.join(
        degree_counts(graph.links), "id", "left" if keep_isolated else "inner"
    )
    return Graph(
        nodes.withColumns({name: zero_if_null(name) for name in DEGREES}), graph.links
    )


def isolated_nodes(graph: Graph) -> DataFrame:
    """Return the nodes that have no links."""
    return graph.nodes.join(link_ends(graph.links).distinct(), "id", "left_anti")


def top_k_overview(graph: Graph, order: Order, k: int) -> Graph:
    """Return the subgraph induced by the top `k` nodes, with their `sort_position`."""
    nodes = materialize(top_rows(graph.nodes, order, k))
    return Graph(nodes, induced_links(graph.links, nodes))


def with_target_lists(overview: Graph, output_col: str) -> DataFrame:
    """Return the nodes with a sorted adjacency list of target ids, empty if there are none."""
    targets = overview.links.groupBy(col("source").alias("id")).agg(
        sort_array(collect_list("target")).alias(output_col)
    )
    return overview.nodes.join(targets, "id", "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def year_subgraph(graph: Graph, start: int | None, end: int | None) -> Graph:
    """Return the subgraph induced by the nodes in the year range, ignoring the links' own years."""
    nodes = filter_years(graph.nodes, start, end)
    return Graph(nodes, induced_links(graph.links, nodes))


def clicked_nodes(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct `id`s of the papers or authors that visitors have clicked."""
    return distinct_non_null(requests.filter(col("kind") == kind), "node_id").toDF("id")


def neighborhood_links(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return links among the distinct seeds and their neighbours, with a `touches_seed` flag."""
    symmetric = symmetrize_links(links)
    seed_links = left_or_inner_lookup_join(
        symmetric, seeds.select(col("id").alias("source")), "source", "left_semi"
    )
    nodes = degree_counts(seed_links).select(
        "id", (col("out_degree") > 0).alias("is_seed")
    )
    touches_seed = col("source_is_seed") | col("target_is_seed")
    return join_link_endpoints(links, nodes).select(
        *links.columns, touches_seed.alias("touches_seed")
    )


def shared_members(
    links: DataFrame, memberships: DataFrame, member_col: str
) -> DataFrame:
    """Intersect the member sets of each link's endpoints, returning one row per link and member.

    `memberships` holds distinct `(id, member)` pairs, such as papers and their authors. The smaller
    set is looked up in the larger, so a paper with thousands of authors does not fan out for every
    citation.
    """
    source_is_smaller = col("source_count") <= col("target_count")
    oriented = join_link_endpoints(links, memberships.groupBy("id").count()).select(
        *links.columns,
        when(source_is_smaller, col("source"))
        .otherwise(col("target"))
        .alias("smaller"),
        when(source_is_smaller, col("target")).otherwise(col("source")).alias("larger"),
    )
    return (
        oriented.join(memberships.withColumnRenamed("id", "smaller"), "smaller")
        .join(
            memberships.withColumnRenamed("id", "larger"),
            ["larger", member_col],
            "left_semi",
        )
        .select(*links.columns, member_col)
    )
