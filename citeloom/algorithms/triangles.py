"""Triangle counting on an undirected graph with one link per unordered pair.

Each link is oriented from its lower-degree endpoint to avoid enumerating a hub's neighbour pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
)

from citeloom.algorithms.steps import number_nodes
from citeloom.functions.numbers import pair_count, zero_if_null
from citeloom.operators.graph import count_link_ends, shared_members, symmetrize_links
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.scratch import materialize


def local_clustering(links: DataFrame) -> DataFrame:
    """Compute each linked node's `degree`, `triangle_count` and `clustering` coefficient.

    Nodes are numbered by degree, and adjacency lists hold only higher-numbered neighbours. With m
    links, no list is longer than sqrt(2m), and a hub's list is almost empty.
    """
    nodes = number_nodes(count_link_ends(links, "degree").orderBy("degree", "id"))
    endpoints = ("source_node", "target_node")
    adjacency = materialize(
        join_link_endpoints(links, nodes)
        .groupBy(least(*endpoints).alias("node"))
        .agg(collect_list(greatest(*endpoints)).alias("above"))
    )
    oriented_links = adjacency.select(
        col("node").alias("low"), "above", explode("above").alias("middle")
    )
    common_neighbors = left_or_inner_lookup_join(
        oriented_links, adjacency.toDF("middle", "above_middle"), "middle"
    ).select("low", "middle", array_intersect("above", "above_middle").alias("tops"))
    # Both endpoints of a link belong to all its triangles; each common neighbour belongs to one.
    triangle_nodes = common_neighbors.select(
        size("tops").alias("fan"), posexplode(concat(array("low", "middle"), "tops"))
    )
    counts = triangle_nodes.groupBy(col("col").alias("node")).agg(
        F.sum(when(col("pos") < 2, col("fan")).otherwise(1)).alias("triangle_count")
    )
    triangle_count = zero_if_null("triangle_count")
    return nodes.join(counts, "node", "left").select(
        "id",
        "degree",
        triangle_count.alias("triangle_count"),
        (triangle_count / greatest(pair_count(col("degree")), lit(1))).alias(
            "clustering"
        ),
    )


def ego_networks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the links of the subgraph induced by each distinct seed and its neighbours."""
    neighbors = symmetrize_links(links).toDF("seed", "id")
    seed_neighbors = left_or_inner_lookup_join(
        neighbors, seeds.toDF("seed"), "seed", "left_semi"
    )
    ego_members = materialize(seed_neighbors.union(seeds.select("id", "id")))
    return shared_members(links, ego_members, "seed").select("seed", *links.columns)
