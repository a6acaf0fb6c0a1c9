"""Link prediction using the resource allocation index (Zhou et al., 2009)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from citeloom.algorithms.cliques import Cliques, build_link_cliques
from citeloom.algorithms.steps import neighborhood_min_hash, split_skewed_buckets
from citeloom.functions.records import to_records
from citeloom.operators.graph import symmetrize_links
from citeloom.operators.joins import (
    join_link_endpoints,
    left_or_inner_lookup_join,
    salted_join,
)
from citeloom.operators.ranking import top_per_group, with_sort_position
from citeloom.operators.rows import repartition_by_row_count, sum_of
from citeloom.scratch import materialize, scratch_scope

# Divisible by all small degrees, so equal sums of their reciprocals stay equal in fixed point.
_FIXED_POINT_SCALE = math.lcm(*range(1, 31))


def recommend_links(
    links: DataFrame | Cliques, top_k: int, hub_degree: int = 1000
) -> DataFrame:
    """Return each node's `top_k` predicted new links: `source`, `target`, `score`, `sort_position`.

    `links` is either an edge list with one row per pair or a clique graph. Two unlinked nodes score
    1 / degree for each common neighbour. Rankings are exact, with ties broken by the smaller id.

    `hub_degree` affects only the query plan. Nodes with a higher degree are hubs, whose neighbours
    are never expanded into all pairs. Hub scores are instead joined onto the candidate pairs.
    """
    with scratch_scope() as keep:
        if not isinstance(links, Cliques):
            links = build_link_cliques(links.withColumn("weight", lit(1)))
        nodes = keep(links.nodes)
        existing_links = materialize(links.links())
        degrees = materialize(
            symmetrize_links(existing_links)
            .groupBy(col("source").alias("id"))
            .agg(count("*").alias("degree"), neighborhood_min_hash())
        )
        hubs = degrees.filter(col("degree") > hub_degree).select(
            "id", _inverse_degree(col("degree"))
        )
        hubs = materialize(hubs.toDF("source", "share"))
        hub_links = left_or_inner_lookup_join(
            symmetrize_links(existing_links), hubs, "source"
        )
        hub_neighbors = materialize(
            hub_links.groupBy(col("target").alias("id"))
            .agg(to_records("share", col("source").alias("hub")).alias("hubs"))
            .join(degrees.drop("home"), "id")
        )
        bucket = when(col("degree") <= hub_degree, col("home"))
        node_attrs = split_skewed_buckets(degrees).select("id", bucket.alias("home"))
        neighborhoods = _build_neighborhoods(
            existing_links,
            hubs,
            node_attrs.join(hub_neighbors.drop("degree"), "id", "left"),
        )
        hub_candidates = _add_hub_scores(
            _hub_candidates(neighborhoods, hub_links), hub_neighbors
        )
        top_links = materialize(
            _top_non_hub_candidates(neighborhoods, top_k).unionByName(
                _top_candidates(hub_candidates, top_k)
            )
        )
        top_links = keep(
            _add_hub_only_candidates(top_links, hub_neighbors, existing_links, top_k)
        )

    with_original_ids = join_link_endpoints(
        top_links, nodes.select("node", "id").toDF("id", "name")
    )
    return with_original_ids.select(
        col("source_name").alias("source"),
        col("target_name").alias("target"),
        (col("score") / _inverse_degree(lit(1))).alias("score"),
        "sort_position",
    )


def _inverse_degree(degree: Column) -> Column:
    """Return 1 / degree in fixed point so that sums and ties are deterministic."""
    return floor(lit(_FIXED_POINT_SCALE) / degree)


def _top_candidates(scored: DataFrame, top_k: int) -> DataFrame:
    return top_per_group(scored, ["source"], [desc("score"), "target"], top_k)


def _build_neighborhoods(
    existing_links: DataFrame, hubs: DataFrame, node_attrs: DataFrame
) -> DataFrame:
    """Collect the attributes of each non-hub `centre` and its neighbours into `members`."""
    with_self_loops = symmetrize_links(existing_links).union(
        node_attrs.select("id", "id")
    )
    non_hub_links = left_or_inner_lookup_join(
        with_self_loops, hubs, "source", "left_anti"
    ).toDF("centre", "id")
    members = to_records("id", "home", "hubs").alias("members")
    with_attrs = repartition_by_row_count(
        left_or_inner_lookup_join(non_hub_links, node_attrs, "id"),
        2 * existing_links.count(),
        "centre",
    )
    return materialize(with_attrs.groupBy("centre").agg(members))


def _top_non_hub_candidates(neighborhoods: DataFrame, top_k: int) -> DataFrame:
    """Return each non-hub node's top candidates from the neighbourhoods that contain it.

    Each neighbourhood is shuffled as a single array to each of its members' buckets (`home`).
    Pairs are generated, aggregated and ranked within the partition, so they are never shuffled. A
    node's own neighbourhood gets a `share` of zero, which flags its existing links.
    """
    bucket_members = F.filter("members", lambda member: member["home"] == col("home"))
    needs_hubs = exists("residents", lambda member: member["hubs"].isNotNull())
    bucketed = (
        neighborhoods.withColumn("home", explode(array_distinct("members.home")))
        .filter(col("home").isNotNull())
        .withColumn("residents", bucket_members)
        .select(
            "home",
            "centre",
            col("residents.id").alias("sources"),
            col("members.id").alias("targets"),
            when(needs_hubs, col("members.hubs")).alias("hubs"),
        )
    )
    source_position = array_position("targets", col("source")).cast("int")
    hub_scores = transform(
        "hubs", lambda target_hubs: _sum_hub_scores(array_intersect(target_hubs, "own"))
    )
    share = when(col("source") == col("centre"), 0).otherwise(
        _inverse_degree(size("targets") - 1)
    )
    n_paths = sum_of(neighborhoods, size("members").cast("bigint") * size("members"))
    scored = (
        repartition_by_row_count(bucketed, n_paths // 2, "home")
        .withColumn("source", explode("sources"))
        .withColumn("own", get("hubs", source_position - 1))
        .withColumns(
            {"share": share, "extras": when(col("own").isNotNull(), hub_scores)}
        )
        .select(
            "home",
            "source",
            "share",
            "extras",
            posexplode("targets").alias("at", "target"),
        )
        .groupBy("home", "source", "target")
        .agg(
            (F.sum("share") + zeroifnull(F.max(get("extras", col("at"))))).alias(
                "score"
            ),
            (F.min("share") > 0).alias("is_new"),
        )
    )
    sort_keys = [desc("score"), "target"]
    top_links = top_per_group(
        scored.filter("is_new"), ["source", "home"], sort_keys, top_k
    )
    return top_links.select("source", "target", "score", "sort_position")


def _hub_candidates(neighborhoods: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Score each hub's candidates from the neighbourhoods that contain it.

    Hubs have no `home` bucket because their candidates may not fit in a single task.
    """
    hub_ids = F.filter("members", lambda member: member["home"].isNull())["id"]
    return (
        neighborhoods.select(
            explode(hub_ids).alias("source"), col("members.id").alias("targets")
        )
        .withColumn("share", _inverse_degree(size("targets") - 1))
        .select("source", explode("targets").alias("target"), "share")
        .groupBy("source", "target")
        .agg(F.sum("share").alias("score"))
        .filter(col("source") != col("target"))
        .join(hub_links, ["source", "target"], "left_anti")
    )


def _sum_hub_scores(hubs: Column) -> Column:
    return aggregate(hubs, lit(0).cast("bigint"), lambda acc, hub: acc + hub["share"])


def _add_hub_scores(pairs: DataFrame, hub_neighbors: DataFrame) -> DataFrame:
    hub_score = zeroifnull(
        _sum_hub_scores(array_intersect("source_hubs", "target_hubs"))
    )
    with_hubs = join_link_endpoints(pairs, hub_neighbors.select("id", "hubs"), "left")
    return with_hubs.select(
        "source", "target", (col("score") + hub_score).alias("score")
    )


def _add_hub_only_candidates(
    top_links: DataFrame,
    hub_neighbors: DataFrame,
    existing_links: DataFrame,
    top_k: int,
) -> DataFrame:
    """Add pairs whose only common neighbours are hubs, if they could rank in a node's `top_k`.

    Candidates that share the same hubs with a node are tied, so the smallest ids rank first. Only
    the node and its neighbours can be excluded, so the scan is bounded by its degree plus `top_k`.
    """
    cutoffs = top_links.filter(col("sort_position") == top_k).select(
        col("source").alias("id"), "score"
    )
    can_reach_cutoff = zeroifnull("score") <= _sum_hub_scores(col("hubs"))
    eligible_nodes = materialize(
        hub_neighbors.join(cutoffs, "id", "left").filter(can_reach_cutoff).drop("score")
    )
    if eligible_nodes.isEmpty():
        return top_links
    overlaps = materialize(_find_overlapping_hub_sets(eligible_nodes, hub_neighbors))

    def key_by_common_hubs(nodes: DataFrame, side: str) -> DataFrame:
        singleton_sets = explode(transform("hubs", lambda hub: array(hub)))
        multi_hub_sets = overlaps.select(col(side).alias("hubs"), "common").distinct()
        return nodes.withColumn("common", singleton_sets).unionByName(
            nodes.join(multi_hub_sets, "hubs")
        )

    targets = key_by_common_hubs(hub_neighbors, "other").select(
        "common", col("id").alias("target")
    )
    ranked_targets = with_sort_position(targets, ["common", "target"])
    position_ranges = ranked_targets.groupBy("common").agg(
        F.min("sort_position").alias("start"), F.max("sort_position").alias("end")
    )
    end = least(col("start") + col("degree") + top_k, "end")
    lookup_positions = (
        key_by_common_hubs(eligible_nodes, "own")
        .join(materialize(position_ranges), "common")
        .select(col("id").alias("source"), explode(sequence("start", end)))
        .toDF("source", "sort_position")
    )
    candidates = (
        left_or_inner_lookup_join(
            lookup_positions, ranked_targets.drop("common"), "sort_position"
        )
        .filter(col("source") != col("target"))
        .join(symmetrize_links(existing_links), ["source", "target"], "left_anti")
        .withColumn("score", lit(0))
    )
    merged = top_links.drop("sort_position").union(
        _add_hub_scores(candidates, hub_neighbors)
    )
    merged = merged.groupBy("source", "target").agg(F.max("score").alias("score"))
    return materialize(_top_candidates(merged, top_k))


def _find_overlapping_hub_sets(
    eligible_nodes: DataFrame, hub_neighbors: DataFrame
) -> DataFrame:
    """Pair deduplicated hub sets, `own` and `other`, that have at least two hubs in `common`.

    Any such pair shares a hub that is not the largest in either set, so each set's largest hub is
    excluded from the join keys.
    """

    def explode_smaller_hubs(nodes: DataFrame, side: str) -> DataFrame:
        smaller_hubs = explode(F.slice("hubs.hub", 2, size("hubs")))
        return (
            nodes.select("hubs")
            .distinct()
            .select("hubs", smaller_hubs)
            .toDF(side, "hub")
        )

    set_pairs = salted_join(
        explode_smaller_hubs(eligible_nodes, "own"),
        explode_smaller_hubs(hub_neighbors, "other"),
        "hub",
    )
    overlaps = set_pairs.select(
        "own", "other", array_intersect("own", "other").alias("common")
    )
    return overlaps.filter(size("common") > 1)
