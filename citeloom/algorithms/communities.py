"""Modularity-based community detection, adapted from the Louvain method (Blondel et al., 2008).

Two phases alternate, each applying its updates synchronously. First, groups merge with their best
neighbour, which shrinks the graph quickly; then individual nodes move to their best group, which
corrects poor merges. A step is accepted only if it increases modularity, and a phase ends when the
gain drops below a tolerance.

Links have one row per unordered pair, with an integer `weight`. Sums are therefore exact, and since
ties are broken by id, the result is deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citeloom.algorithms.cliques import Cliques, build_link_cliques
from citeloom.algorithms.steps import label_groups
from citeloom.operators.graph import link_ends, symmetrize_links
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.operators.rows import repartition_by_row_count, sum_of
from citeloom.operators.teams import explode_pairs
from citeloom.scratch import materialize, materialize_all, release, scratch_scope


def modularity_communities(
    links: DataFrame | Cliques, tolerance: float = 0.01
) -> DataFrame:
    """Label each linked node with `community_id` (the smallest member id) and `community_size`."""
    with scratch_scope() as keep:
        optimizer = _ModularityOptimizer(links, tolerance)
        best = optimizer.singletons()
        while True:
            merged = optimizer.climb(best, optimizer.merge_groups)
            best = optimizer.climb(merged, optimizer.move_nodes)
            if best.modularity - merged.modularity < tolerance:
                members = keep(optimizer.nodes).join(keep(best.members), "node")
                return label_groups(members.select("id", "group"), "community")


def aggregate_community_links(graph: Cliques) -> DataFrame:
    """Aggregate `link_count` and `weight` between each pair of communities and within each one."""
    with scratch_scope() as keep:
        communities = modularity_communities(graph).join(graph.nodes, "id")
        members = materialize(communities.select("node", "community_id"))
        community_lookup = keep(
            materialize(members.groupBy("community_id").agg(F.min("node").alias("id")))
        )
        groups = left_or_inner_lookup_join(
            members, community_lookup, "community_id"
        ).select("node", "id")
        labelled_teams = graph.seated(groups.toDF("node", "group"))
        endpoint_cols = ("source.group", "target.group")
        pairs = explode_pairs(labelled_teams, "weight").select(
            least(*endpoint_cols),
            greatest(*endpoint_cols),
            "source.node",
            "target.node",
            "weight",
        )
        pairs = pairs.toDF("source", "target", "one", "other", "weight")
        community_links = (
            repartition_by_row_count(pairs, graph.pair_count, "one", "other")
            .groupBy("source", "target")
            .agg(count_distinct("one", "other"), F.sum("weight"))
            .toDF("source", "target", "link_count", "weight")
        )
        labelled_links = join_link_endpoints(
            keep(materialize(community_links)), community_lookup
        )
    id_cols = (col(f"{end}_community_id").alias(end) for end in ("source", "target"))
    return labelled_links.select(*id_cols, "link_count", "weight")


def hierarchical_communities(
    links: DataFrame | Cliques, tolerance: float = 0.03
) -> DataFrame:
    """Return each linked node's index and `path` in the merge hierarchy, coarsest group first."""
    with scratch_scope() as keep:
        optimizer = _ModularityOptimizer(links, tolerance)
        merged = optimizer.climb(optimizer.singletons(), optimizer.merge_groups)
        return (
            keep(optimizer.nodes)
            .join(keep(merged.members), "node")
            .select("id", "node", "path")
        )


@dataclass(frozen=True)
class _CommunityState:
    """An assignment of nodes to groups, with its modularity.

    `members` holds each node's group and path, and `links` the contracted graph of groups. `groups`
    holds each group's volume and merge target (`choice`): the neighbour with the highest positive
    gain, or else itself. `prospect` estimates the modularity gain from those merges. `links` is
    None in the initial singleton state, where the teams already represent the graph.
    """

    members: DataFrame
    links: DataFrame | None
    groups: DataFrame
    modularity: float
    prospect: float


class _ModularityOptimizer:
    """Modularity optimization steps for one graph. A node's volume is its weighted degree."""

    def __init__(self, links: DataFrame | Cliques, tolerance: float):
        self.graph = links if isinstance(links, Cliques) else build_link_cliques(links)
        self.nodes = self.graph.nodes
        self.total_volume = sum_of(self.nodes, "volume") or 1
        self.tolerance = tolerance
        self._turns = count()

    def climb(
        self, state: _CommunityState, step: Callable[[_CommunityState], _CommunityState]
    ) -> _CommunityState:
        """Repeat `step` until the modularity gain is below the tolerance; return the best state."""
        while True:
            candidate = step(state)
            gain = candidate.modularity - state.modularity
            state, discarded = (candidate, state) if gain > 0 else (state, candidate)
            if discarded is not state:
                tables = discarded.members, discarded.links, discarded.groups
                release(*(table for table in tables if table is not None))
            if gain < self.tolerance:
                return state

    def singletons(self) -> _CommunityState:
        """Return the initial state, with each node in its own group."""
        members = self.nodes.select("node", "node", array("node")).toDF(
            "node", "group", "path"
        )
        return self._rate(members, None, self.graph.outward(), "slice")

    def merge_groups(self, state: _CommunityState) -> _CommunityState:
        """Relabel each group with its merge target or that target's target, whichever is smaller.

        Two groups that target each other thus merge, along with all groups that target either one.
        """
        if state.prospect < self.tolerance:
            return state
        merge_targets = state.groups.select("id", "choice")
        leaders = left_or_inner_lookup_join(
            merge_targets, merge_targets.toDF("choice", "second"), "choice"
        ).select("id", least("choice", "second").alias("group"))
        extended_path = concat(array("leader"), "path")
        members = left_or_inner_lookup_join(
            state.members, leaders.toDF("group", "leader"), "group"
        ).select("node", col("leader").alias("group"), extended_path.alias("path"))
        if state.links is None:
            return self._divide(materialize(members))
        members, links = materialize_all(members, _contract_links(state.links, leaders))
        return self._rate(members, links, _symmetrize_with_volumes(links))

    def move_nodes(self, state: _CommunityState) -> _CommunityState:
        """Move nodes to their best group, freezing about a quarter to prevent oscillation."""
        is_frozen = pmod(xxhash64("id", lit(next(self._turns))), lit(4)) == 0
        members = materialize(
            self.nodes.join(state.members, "node").select(
                "node", "group", "volume", is_frozen.alias("sits_out")
            )
        )
        member_count = size(F.filter("groups", lambda group: group == col("option")))
        self_count = (col("group") == col("option")).cast("int")
        node_group_weights = (
            self.graph.seated(members.select("node", "group"))
            .withColumn("groups", col("members.group"))
            .withColumn("option", explode(array_distinct("groups")))
            .withColumn("seats", member_count)
            .select("option", "seats", "weight", inline("members"))
            .filter(col("seats") > self_count)
            .groupBy("node", "option")
            .agg(F.sum(col("weight") * (col("seats") - self_count)).alias("weight"))
        )
        volumes = state.groups.select("id", "volume").toDF("option", "option_volume")
        own_volume = when(col("option") == col("group"), col("volume")).otherwise(0)
        new_group = when(first("sits_out"), first("group")).otherwise(
            _argmax_gain("option")
        )
        updated_members = materialize(
            left_or_inner_lookup_join(node_group_weights, volumes, "option")
            .join(members, "node")
            .withColumn(
                "gain", self._gain(col("volume"), col("option_volume") - own_volume)
            )
            .groupBy("node")
            .agg(new_group.alias("group"))
            .withColumn("path", array("group"))
        )
        release(members)
        return self._divide(updated_members)

    def _divide(self, members: DataFrame) -> _CommunityState:
        """Build the state for materialized `members`, deriving group links from the teams."""
        labelled_teams = self.graph.seated(members.select("node", "group"))
        pairs = explode_pairs(
            labelled_teams.withColumn("members", sort_array("members.group")), "weight"
        )
        links = materialize(
            pairs.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        return self._rate(members, links, _symmetrize_with_volumes(links))

    def _gain(self, volume: Column, other_volume: Column) -> Column:
        """Return the observed link weight minus the weight expected under the null model."""
        return col("weight") - volume.cast("double") * other_volume / self.total_volume

    def _rate(
        self,
        members: DataFrame,
        links: DataFrame | None,
        symmetric_links: DataFrame,
        *slice_cols: str,
    ) -> _CommunityState:
        """Compute modularity and merge targets, pre-aggregating by `slice_cols` if given."""
        is_internal = col("source") == col("target")
        gain = when(
            ~is_internal, self._gain(col("source_volume"), col("target_volume"))
        )
        internal_weight = when(is_internal, col("weight")).otherwise(0)
        candidates = symmetric_links.withColumns(
            {"gain": gain, "inner": internal_weight}
        )
        if slice_cols:
            candidates = candidates.groupBy("source", *slice_cols).agg(
                *(F.sum(name).alias(name) for name in ("weight", "inner")),
                F.max("gain").alias("gain"),
                _argmax_gain("target").alias("target"),
            )
        groups = materialize(
            candidates.groupBy(col("source").alias("id"))
            .agg(
                F.sum("weight").alias("volume"),
                F.sum("inner").alias("inner"),
                greatest(F.max("gain"), lit(0.0)).alias("gain"),
                _argmax_gain("target").alias("best"),
            )
            .withColumn(
                "choice", when(col("gain") > 0, col("best")).otherwise(col("id"))
            )
        )
        expected_weight = col("volume") ** 2 / self.total_volume
        totals = groups.agg(
            F.sum(col("inner") - expected_weight), F.sum("gain")
        ).first()
        modularity, estimated_gain = (
            round((total or 0) / self.total_volume, 9) for total in totals
        )
        return _CommunityState(members, links, groups, modularity, estimated_gain)


def _compute_volumes(links: DataFrame) -> DataFrame:
    return link_ends(links, "weight").groupBy("id").agg(F.sum("weight").alias("volume"))


def _symmetrize_with_volumes(links: DataFrame) -> DataFrame:
    """Return links in both directions, with `weight`, `source_volume` and `target_volume`."""
    cols = ("source", "source_volume", "target", "target_volume")
    swapped_cols = (col(old).alias(new) for old, new in zip(cols[2:] + cols[:2], cols))
    both_directions = inline(array(struct(*cols), struct(*swapped_cols)))
    return join_link_endpoints(links, _compute_volumes(links)).select(
        both_directions, "weight"
    )


def _contract_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate links by their endpoints' groups. Links within a group become one self-loop."""
    endpoint_cols = ("source_group", "target_group")
    return (
        join_link_endpoints(links, groups)
        .groupBy(
            least(*endpoint_cols).alias("source"),
            greatest(*endpoint_cols).alias("target"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _argmax_gain(candidate_col: str) -> Column:
    return F.max(struct("gain", candidate_col))[candidate_col]
