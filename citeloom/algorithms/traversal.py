"""Multi-source shortest paths, with pointer jumping along chains."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from citeloom.algorithms.steps import number_links, number_nodes
from citeloom.operators.graph import Graph
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.rows import union_all
from citeloom.scratch import materialize, materialize_all, release, scratch_scope

_STEPS_PER_MERGE = 8


def hops_from_seeds(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return every node reachable from a seed along directed links, at any depth.

    `hops` is the shortest distance from any seed, and `nearest_seed` is the smallest seed at that
    distance. Each iteration expands only the nodes improved by the previous one. Nodes with a
    single outgoing link also get shortcuts that double in length each iteration, so a chain of n
    nodes takes O(log n) iterations. Suboptimal paths found through a shortcut are relaxed later.
    """
    with scratch_scope() as retain:
        node_index = retain(number_nodes(graph.nodes.select("id").orderBy("id")))
        links = number_links(graph.links.select("source", "target"), node_index)
        initial_path = struct(lit(0).alias("hops"), col("node").alias("seed")).alias(
            "path"
        )
        links, frontier = materialize_all(
            links.filter("source != target").distinct().withColumn("length", lit(1)),
            node_index.join(seeds, "id", "left_semi").select("node", initial_path),
        )
        out_degrees = links.groupBy("source").agg(
            F.min("target"), F.count("*").cast("int")
        )
        shortcuts = materialize(
            out_degrees.toDF(*links.columns).filter(col("length") == 1)
        )
        link_dfs, visited, max_doublings = (
            [links],
            [frontier],
            shortcuts.count().bit_length(),
        )
        for step in count():
            frontier = materialize(
                _relax_frontier(frontier, union_all(link_dfs), union_all(visited))
            )
            if frontier.isEmpty():
                break
            visited.append(frontier)
            if len(visited) > _STEPS_PER_MERGE:
                merged = materialize(_keep_shortest_paths(union_all(visited[:-1])))
                release(*visited[:-1])
                visited = [merged, frontier]
            if step < max_doublings and not shortcuts.isEmpty():
                link_dfs.append(shortcuts := materialize(_double_shortcuts(shortcuts)))
        reached = retain(
            materialize(
                _keep_shortest_paths(union_all(visited)).select("node", "path.*")
            )
        )
    with_seed_ids = left_or_inner_lookup_join(
        reached, node_index.toDF("nearest_seed", "seed"), "seed"
    )
    return with_seed_ids.join(node_index, "node").select("id", "hops", "nearest_seed")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def _relax_frontier(
    frontier: DataFrame, links: DataFrame, visited: DataFrame
) -> DataFrame:
    """Expand the frontier by one link or shortcut, keeping only new or improved paths."""
    extended_path = struct(
        (col("path.hops") + col("length")).alias("hops"), "path.seed"
    )
    messages = links.join(frontier.withColumnRenamed("node", "source"), "source")
    candidates = _keep_shortest_paths(
        messages.select(col("target").alias("node"), extended_path.alias("path"))
    )
    not_improved = (col("node") == col("old_node")) & (col("old_path") <= col("path"))
    return candidates.join(
        visited.toDF("old_node", "old_path"), not_improved, "left_anti"
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_hops = shortcuts.select(
        col("source").alias("target"), col("target").alias("further")
    )
    doubled = shortcuts.join(next_hops, "target").select(
        "source", "further", 2 * col("length")
    )
    return doubled.toDF(*shortcuts.columns)
