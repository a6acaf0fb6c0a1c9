"""Estimate each node's two-hop neighbourhood size with HyperLogLog sketches.

A node's reach is estimated from the union of its own neighbour sketch and those of its neighbours.
Sketches are large and compress poorly, so nearby nodes are numbered into the same block. Each team
or sketch is then shuffled once per block that needs it, rather than once per node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from citeloom.algorithms.steps import rank_nodes
from citeloom.functions.records import to_records
from citeloom.operators.graph import symmetrize_links
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.rows import repartition_by_row_count, sum_of
from citeloom.operators.teams import explode_members, explode_pairs
from citeloom.scratch import materialize, release

_BLOCK_BITS = 9
# A node with more link endpoints than this is a hub. It gets its own block, salted into slices.
_ENDS_PER_SLICE = 100_000
# A row with a sketch uses about as much task memory as this many plain rows.
_ROWS_PER_SKETCH = 3


def two_hop_reach(teams: DataFrame, lg_config_k: int) -> DataFrame:
    """Return the exact `degree` and estimated `reach` of each `id`. Reach includes the node itself.

    `teams` must be materialized. Sketches have 2**lg_config_k registers, and the estimates do not
    depend on partitioning.
    """
    nodes = _number_by_locality(teams)
    hubs = broadcast(materialize(_build_hub_sketches(teams, nodes, lg_config_k)))
    n_endpoints = sum_of(nodes, "volume")
    sketches = _build_neighbor_sketches(
        _number_team_members(teams, nodes), hubs, n_endpoints, lg_config_k
    )
    return nodes.join(
        _merge_neighbor_sketches(sketches, hubs, n_endpoints), "node"
    ).select("id", "degree", "reach")


def _number_by_locality(teams: DataFrame) -> DataFrame:
    """Assign each `id` its link endpoint count (`volume`) and a locality-preserving `node` number.

    Nodes are ordered by two MinHash buckets: `home` is the minimum member hash across a node's
    teams, and `region` is the `home` of the member with that hash.
    """
    min_hash = array_min(transform("members", lambda member: F.hash(member)))
    hashed_teams = teams.withColumns({"home": min_hash, "volume": size("members") - 1})
    buckets = materialize(
        explode_members(hashed_teams, "home", "volume")
        .groupBy("id")
        .agg(F.min("home").alias("home"), F.sum("volume").alias("volume"))
    )
    regions = buckets.groupBy(F.hash("id")).agg(F.min("home")).toDF("home", "region")
    with_regions = left_or_inner_lookup_join(buckets, regions, "home").withColumn(
        "is_plain", ~_is_hub()
    )
    ranked = rank_nodes(with_regions, "is_plain", "region", "home", "id")
    release(buckets)
    node = when(_is_hub(), shiftleft(-col("node"), _BLOCK_BITS)).otherwise(col("node"))
    return ranked.select("id", "volume", node.alias("node"))


def _build_hub_sketches(
    teams: DataFrame, nodes: DataFrame, lg_config_k: int
) -> DataFrame:
    """Return each hub's `block`, number of `slices` and full neighbour sketch (`whole_sketch`)."""
    n_slices = ceil(col("volume") / _ENDS_PER_SLICE).alias("slices")
    hubs = nodes.filter(_is_hub()).select(
        "id", _block_id(col("node")).alias("block"), n_slices
    )
    return (
        explode_members(teams, "members")
        .join(broadcast(hubs), "id")
        .select("block", "slices", explode("members").alias("id"))
        .groupBy("block", "slices")
        .agg(hll_sketch_agg(xxhash64("id"), lg_config_k).alias("whole_sketch"))
    )


def _number_team_members(teams: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each team's sorted `nodes` and the matching id `hashes` used as sketch input."""
    memberships = explode_members(
        teams.withColumn("team", monotonically_increasing_id()), "team"
    )
    return (
        left_or_inner_lookup_join(memberships, nodes.select("id", "node"), "id")
        .select("team", "node", xxhash64("id").alias("hash"))
        .repartition("team")
        .groupBy("team")
        .agg(to_records("node", "hash").alias("members"))
        .select(col("members.node").alias("nodes"), col("members.hash").alias("hashes"))
    )


def _build_neighbor_sketches(
    teams: DataFrame, hubs: DataFrame, n_endpoints: int, lg_config_k: int
) -> DataFrame:
    """Return each `source` with its neighbour `sketch` and the sorted nodes needing it (`readers`).

    A hub has one row per slice, each with a subset of its readers and a partial `degree`.
    """

    def slice_id(node: Column) -> Column:
        return pmod(_block_id(node), coalesce("slices", lit(1)))

    replicated = (
        teams.withColumn(
            "block", explode(array_distinct(transform("nodes", _block_id)))
        )
        .join(hubs.drop("whole_sketch"), "block", "left")
        .withColumn("slice", explode(array_distinct(transform("nodes", slice_id))))
    )
    partitioned = repartition_by_row_count(
        replicated, n_endpoints, "block", "slice"
    ).withColumns(
        {"members": arrays_zip("nodes", "hashes"), "mates": size("nodes") - 1}
    )
    source = col("source.nodes")
    target = col("target.nodes")
    passthrough_columns = "block", "slice", "slices", "mates"
    sketches = (
        symmetrize_links(
            explode_pairs(partitioned, *passthrough_columns), *passthrough_columns
        )
        .filter(
            (_block_id(source) == col("block")) & (slice_id(target) == col("slice"))
        )
        .groupBy(source.alias("source"), "block", "slice")
        .agg(
            collect_set(target).alias("targets"),
            hll_sketch_agg("target.hashes", lg_config_k).alias("sketch"),
            F.max("mates").alias("mates"),
        )
    )
    # Neighbours that all belong to one team are already adjacent, so they do not need the sketch.
    needs_propagation = col("slices").isNotNull() | (size("targets") > col("mates"))
    recipients = when(needs_propagation, col("targets")).otherwise(array())
    return sketches.join(hubs, "block", "left").select(
        "source",
        size("targets").alias("degree"),
        sort_array(array_append(recipients, col("source"))).alias("readers"),
        coalesce("whole_sketch", "sketch").alias("sketch"),
    )


def _merge_neighbor_sketches(
    sketches: DataFrame, hubs: DataFrame, n_endpoints: int
) -> DataFrame:
    """Union the sketches each `node` receives, and return its `degree` and estimated `reach`."""
    is_source_block = _block_id(col("source")) == col("block")
    replicated = (
        _split_by_block(sketches, "readers")
        .join(hubs, "block", "left")
        .select(
            "block",
            pmod("source", "slices").alias("slice"),
            *(
                when(is_source_block, col(name)).alias(name)
                for name in ("source", "degree")
            ),
            "readers",
            "sketch",
        )
    )
    merged = (
        repartition_by_row_count(
            replicated, n_endpoints * _ROWS_PER_SKETCH, "block", "slice"
        )
        .withColumn("node", explode("readers"))
        .groupBy("node", "block", "slice")
        .agg(
            F.sum(when(col("source") == col("node"), col("degree"))).alias("degree"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # Only hub slices still need merging, so no other sketch is shuffled again.
    is_complete = isnull("slice")
    partials = merged.select(
        "node",
        "degree",
        when(is_complete, _estimate_cardinality(col("sketch"))).alias("reach"),
        when(~is_complete, col("sketch")).alias("sketch"),
    )
    reach = coalesce(F.max("reach"), _estimate_cardinality(hll_union_agg("sketch")))
    return partials.groupBy("node").agg(
        F.sum("degree").alias("degree"), reach.alias("reach")
    )


def _split_by_block(df: DataFrame, column: str) -> DataFrame:
    """Split sorted node arrays into one row per `block`, in time linear in the array length."""

    def is_block_end(pos: Column) -> Column:
        return ~_block_id(get(column, pos - 1)).eqNullSafe(_block_id(get(column, pos)))

    def extract_block(stop: Column, index: Column) -> Column:
        start = coalesce(get("stops", index - 1), lit(0))
        return F.slice(column, start + 1, stop - start)

    return (
        df.withColumn("stops", F.filter(sequence(lit(1), size(column)), is_block_end))
        .withColumn(column, explode_outer(transform("stops", extract_block)))
        .select(*df.columns, _block_id(get(column, 0)).alias("block"))
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate from the registers alone; the self-union removes dependence on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _block_id(node: Column) -> Column:
    return shiftright(node, _BLOCK_BITS)


def _is_hub() -> Column:
    return col("volume") > _ENDS_PER_SLICE
