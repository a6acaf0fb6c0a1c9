"""Shared steps for the iterative graph algorithms."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.operators.ranking import with_sort_position
from citeloom.scratch import materialize

_NODES_PER_BUCKET = 100


def number_nodes(nodes: DataFrame) -> DataFrame:
    """Add a unique, non-consecutive `node` number that follows the input's sort order, if any.

    Numeric keys make iterative joins smaller and faster than string ids. The result is
    materialized so the numbers stay stable across task retries.
    """
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def rank_nodes(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add a consecutive `node` number from 1, as a 32-bit int if it fits, to keep arrays small."""
    ranked = with_sort_position(nodes, order_by)
    integer_type = "int" if ranked.count() < 2**31 else "bigint"
    return ranked.select(
        *nodes.columns, col("sort_position").cast(integer_type).alias("node")
    )


def neighborhood_min_hash() -> Column:
    """Aggregate a node's outgoing links into `home`, the MinHash of the node and its neighbours.

    The more neighbours two nodes share, the more likely they are to fall in the same bucket, so
    data that both need is shuffled only once.
    """
    return F.min(least(F.hash("source"), F.hash("target"))).alias("home")


def split_skewed_buckets(nodes: DataFrame) -> DataFrame:
    """Salt oversized `home` buckets, such as those formed by the neighbours of a hub."""
    salt_counts = nodes.groupBy("home").agg(
        ceil(count("*") / _NODES_PER_BUCKET).alias("rooms")
    )
    joined = left_or_inner_lookup_join(
        nodes, materialize(salt_counts.filter(col("rooms") > 1)), "home", "left"
    )
    salted_bucket = F.hash("home", pmod(xxhash64("id"), col("rooms")))
    return joined.withColumn("home", salted_bucket).select(*nodes.columns)


def number_links(links: DataFrame, node_index: DataFrame) -> DataFrame:
    """Return the links between indexed nodes, with node numbers as `source` and `target`."""
    numbered = join_link_endpoints(links, node_index.select("id", "node"))
    endpoints = {"source": col("source_node"), "target": col("target_node")}
    return numbered.withColumns(endpoints).select(*links.columns)


def propagate_state(links: DataFrame, state: DataFrame) -> GroupedData:
    """Send each `node`'s state along its links and group the messages by receiving `node`.

    The state is referenced only once, so repeated calls build a linear plan. Its steps reuse the
    shuffled links, and only the final result needs to be materialized.
    """
    messages = left_or_inner_lookup_join(
        links, state.withColumnRenamed("node", "source"), "source"
    )
    return messages.groupBy(col("target").alias("node"))


def label_groups(members: DataFrame, prefix: str, *aggregates: Column) -> DataFrame:
    """Replace `group` with `<prefix>_id` (its minimum id), `<prefix>_size` and any aggregates."""
    groups = members.groupBy("group").agg(
        F.min("id").alias(f"{prefix}_id"),
        count("*").alias(f"{prefix}_size"),
        *aggregates,
    )
    return left_or_inner_lookup_join(members, groups, "group").drop("group")
