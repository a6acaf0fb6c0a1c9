"""Graph layout for networks that are too large for a force simulation in the browser."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    when,
)

from citeloom.algorithms.cliques import Cliques, build_link_cliques
from citeloom.algorithms.communities import hierarchical_communities
from citeloom.functions.hilbert import hilbert_index_to_cell
from citeloom.operators.graph import Graph
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.ranking import with_sort_position
from citeloom.operators.rows import repartition_by_row_count, sum_of
from citeloom.scratch import materialize

# Coordinates are integers of this many bits, so sums are exact and layouts are deterministic.
_BITS = 24
_AXES = ("x", "y")
# Cap the fraction of the distance to its neighbours a node moves per step, so cliques don't collapse.
_MAX_ATTRACTION = 2 / 3
_NODES_PER_AREA = 20_000


def layout(graph: Graph | Cliques, iterations: int = 2) -> DataFrame:
    """Compute node `x` and `y` in the unit square, keeping linked nodes close and clusters apart.

    A single sort replaces all-pairs repulsion. Nodes are ordered by their community hierarchy and
    spaced evenly along a Hilbert curve, which gives every group a compact area proportional to its
    size. A few iterations of spring attraction along the links then separate the groups.
    """
    cliques = (
        graph
        if isinstance(graph, Cliques)
        else build_link_cliques(_weighted_pairs(graph.links))
    )
    paths = hierarchical_communities(cliques)
    if cliques is not graph:
        paths = graph.nodes.select("id").join(paths, "id", "left")
    rank = col("sort_position")
    ranked = with_sort_position(paths, ["path", "id"]).withColumn(
        "node", coalesce("node", -rank)
    )
    node_count = max(graph.nodes.count(), 1)
    spacing = 4**_BITS // node_count
    cell = hilbert_index_to_cell(rank * spacing - spacing // 2, _BITS)
    area = floor(rank / _NODES_PER_AREA).alias("area")
    positions = ranked.withColumn("cell", cell).select("node", area, "cell.*")

    isolated_nodes = ranked.filter(col("node") < 0).select(
        "node", lit(0), array("node")
    )
    springs = materialize(cliques.circles())
    springs = springs.union(isolated_nodes.toDF(*springs.columns).to(springs.schema))
    total_springs = sum_of(springs, size("targets"))
    mean_springs = 1 + max(total_springs - node_count, 0) / node_count
    for _ in range(iterations):
        positions = _apply_spring_forces(
            positions, springs, total_springs, mean_springs
        )
    scaled_coords = ((col(axis) / 2**_BITS).alias(axis) for axis in _AXES)
    return positions.join(ranked.select("node", "id"), "node").select(
        "id", *scaled_coords
    )


def _weighted_pairs(links: DataFrame) -> DataFrame:
    endpoint_cols = ("source", "target")
    return (
        links.filter(col("source") != col("target"))
        .groupBy(
            least(*endpoint_cols).alias("source"),
            greatest(*endpoint_cols).alias("target"),
        )
        .agg(count("*").alias("weight"))
    )


def _apply_spring_forces(
    positions: DataFrame, springs: DataFrame, total_springs: int, mean_springs: float
) -> DataFrame:
    """Move each node towards the centroid of itself and its neighbours.

    Attraction grows with degree: an average node moves halfway, and dense groups contract the most.
    Nodes in one area share most neighbours, so forces are partially aggregated before the shuffle.
    """
    spring_count, new_coords = count("*"), []
    attraction = least(
        spring_count / (spring_count + mean_springs), lit(_MAX_ATTRACTION)
    )
    is_self_loop = col("source") == col("target")
    for axis in _AXES:
        coord = F.max(when(is_self_loop, col(axis)))
        new_coords.append(
            (coord + attraction * (F.sum(axis) / spring_count - coord))
            .cast("bigint")
            .alias(axis)
        )
    positioned_springs = left_or_inner_lookup_join(
        springs, positions.withColumnRenamed("node", "source"), "source"
    )
    contributions = repartition_by_row_count(
        positioned_springs, total_springs, "area", "slice"
    ).withColumn("target", explode("targets"))
    area = F.max(when(is_self_loop, col("area"))).alias("area")
    return contributions.groupBy(col("target").alias("node")).agg(area, *new_coords)
