"""A graph stored as cliques: teams whose members are all linked to one another.

A team of k members has k membership rows but k(k-1)/2 pairs. Node attributes are therefore joined
to the membership rows, and pairs are generated afterwards, within the task that needs them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from citeloom.algorithms.steps import rank_nodes
from citeloom.functions.records import to_records
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.rows import (
    repartition_by_row_count,
    sum_of,
    explode_adjacency_lists,
)
from citeloom.operators.teams import explode_members, explode_pairs
from citeloom.scratch import materialize


@dataclass(frozen=True)
class Cliques:
    """Materialized teams of integer-indexed nodes.

    `nodes` maps each `id` to its `node` index, assigned in id order, and its `volume` (weighted
    degree). `teams` holds the ascending `members`, their `volumes` and the `weight` of each pair.
    """

    nodes: DataFrame
    teams: DataFrame
    pair_count: int

    def links(self) -> DataFrame:
        """Return one row per linked pair, with the smaller node index as `source`."""
        return repartition_by_row_count(
            explode_pairs(self.teams), self.pair_count, "source", "target"
        ).distinct()

    def outward(self) -> DataFrame:
        """Return links in both directions, with `weight`, `source_volume` and `target_volume`.

        The result is partitioned by `source` and `slice`, so grouping by them needs no shuffle.
        """
        memberships = self.teams.select(
            "weight",
            arrays_zip("members", "volumes").alias("seats"),
            posexplode("members").alias("seat", "source"),
            "volumes",
        )
        adjacency_lists = memberships.select(
            "source",
            get("volumes", col("seat")).alias("source_volume"),
            F.filter("seats", lambda _, index: index != col("seat")).alias("targets"),
            "weight",
        )
        target = col("target.members").alias("target")
        target_volume = col("target.volumes").alias("target_volume")
        return (
            explode_adjacency_lists(
                adjacency_lists, 2 * self.pair_count, col("source_volume")
            )
            .select("source", "slice", "source_volume", target, target_volume, "weight")
            .groupBy("source", "slice", "source_volume", "target", "target_volume")
            .agg(F.sum("weight").alias("weight"))
        )

    def circles(self) -> DataFrame:
        """Return each `source` with itself and its neighbours as `targets`, one row per `slice`."""
        adjacency_lists = self.teams.select(
            col("members").alias("targets"), inline(arrays_zip("members", "volumes"))
        ).withColumnRenamed("members", "source")
        pairs = explode_adjacency_lists(
            adjacency_lists, 2 * self.pair_count, col("volumes")
        )
        return pairs.groupBy("source", "slice").agg(
            collect_set("target").alias("targets")
        )

    def seated(self, node_attributes: DataFrame) -> DataFrame:
        """Return each team's `weight` and its `members` as attribute structs, one per `node`."""
        return _join_team_members(
            self.teams, node_attributes.withColumn("id", col("node"))
        )


def build_team_cliques(teams: DataFrame) -> Cliques:
    """Build cliques by indexing the `members` of materialized teams. `weight` defaults to 1."""
    if "weight" not in teams.columns:
        teams = teams.withColumn("weight", lit(1))
    size = F.size("members").cast("bigint")
    memberships = explode_members(
        teams.withColumn("volume", col("weight") * (size - 1)), "volume"
    )
    nodes = rank_nodes(
        memberships.groupBy("id").agg(F.sum("volume").alias("volume")), "id"
    )
    indexed_teams = _join_team_members(
        teams, nodes.select("id", "node", "volume")
    ).select(
        col("members.node").alias("members"),
        col("members.volume").alias("volumes"),
        "weight",
    )
    return Cliques(
        nodes, materialize(indexed_teams), sum_of(teams, size * (size - 1)) // 2
    )


def build_link_cliques(links: DataFrame) -> Cliques:
    """Convert links with a `weight` column to two-member cliques."""
    pairs = links.select(array("source", "target").alias("members"), "weight")
    return build_team_cliques(materialize(pairs))


def _join_team_members(teams: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join attributes to members. `teams` must be materialized to keep team ids stable on retry."""
    teams_with_id = teams.withColumn("team", monotonically_increasing_id())
    memberships = explode_members(teams_with_id, "team", "weight")
    members = to_records(*node_attributes.drop("id").columns).alias("members")
    return (
        left_or_inner_lookup_join(memberships, node_attributes, "id")
        .groupBy("team", "weight")
        .agg(members)
        .drop("team")
    )
