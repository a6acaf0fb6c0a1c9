"""Exact set similarity joins that find papers with overlapping citers or references.

Both use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under any global ordering, two sets
that share n elements share one that is not among the last n - 1 of either. The most expensive
elements are ordered last, so they generate no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from citeloom.operators.graph import shared_members
from citeloom.operators.joins import (
    join_link_endpoints,
    left_or_inner_lookup_join,
    tiled_self_join,
)
from citeloom.operators.ranking import top_per_group
from citeloom.operators.rows import union_all
from citeloom.operators.teams import compute_pair_weights, materialize_teams
from citeloom.scratch import materialize

# Tolerance so that floating-point rounding does not exclude values exactly on an integer bound.
_EPSILON = 1e-6


def co_cited_pairs(
    citations: DataFrame, min_shared: int, long_list_threshold: int = 500
) -> DataFrame:
    """Find pairs of papers co-cited by at least `min_shared` papers. `citations` must be distinct.

    `weight` is the co-citation count and `strength` the cosine similarity. Reference lists of up to
    `long_list_threshold` entries are exploded in place; longer ones are counted without exploding.
    """
    citation_counts = citations.groupBy(col("target").alias("id")).agg(
        count("*").alias("citers")
    )
    citation_counts = materialize(citation_counts.filter(col("citers") >= min_shared))
    eligible = citations.join(
        citation_counts.select(col("id").alias("target")), "target", "left_semi"
    )
    lengths = eligible.groupBy("source").agg(count("*").alias("length"))
    long_lists = materialize(lengths.filter(col("length") > long_list_threshold))

    short_lists = eligible.join(long_lists, "source", "left_anti").groupBy("source")
    members = sort_array(collect_list("target")).alias("members")
    pairs = compute_pair_weights(materialize_teams(short_lists.agg(members)))
    if long_lists.count():
        entries = materialize(eligible.join(long_lists, "source"))
        pairs = _add_long_list_weights(pairs, entries, min_shared, long_list_threshold)

    norm = sqrt(col("source_citers").cast("double") * col("target_citers"))
    return join_link_endpoints(
        pairs.filter(col("weight") >= min_shared), citation_counts
    ).select("source", "target", "weight", (col("weight") / norm).alias("strength"))


def similar_reference_lists(
    citations: DataFrame,
    min_references: int,
    min_similarity: float,
    long_list_threshold: int = 2000,
) -> DataFrame:
    """Find pairs of papers whose references have a Jaccard similarity of at least `min_similarity`.

    Papers are matched on their rarest references only, so very common ones generate no candidates.
    Lists longer than `long_list_threshold` are not ranked, and are matched on all their references.
    """
    lengths = citations.groupBy("source").agg(count("*").alias("length"))
    citation_counts = citations.groupBy("target").agg(count("*").alias("citers"))
    entries = left_or_inner_lookup_join(
        citations, lengths.filter(col("length") >= min_references), "source"
    )
    entries = left_or_inner_lookup_join(entries, citation_counts, "target")

    # `reach` is the maximum overlap of two lists if this is their rarest shared reference.
    length = col("length")
    max_overlap = col("reach") + _EPSILON
    list_window = Window.partitionBy(
        "source", when(length > long_list_threshold, col("target"))
    )
    rank = row_number().over(list_window.orderBy("citers", "target"))
    can_match = (max_overlap >= min_similarity * length) & (col("citers") > 1)
    prefixes = materialize(
        entries.withColumn("reach", length - rank + 1).filter(can_match)
    )

    # The overlap must be at least this fraction of the combined length. The left list is the shorter.
    min_overlap_ratio = min_similarity / (1 + min_similarity)
    combined_length = col("left.length") + col("right.length")
    candidates = (
        tiled_self_join(prefixes.drop("citers"), "target", long_list_threshold)
        .filter(
            col("left.reach") + _EPSILON >= 2 * min_overlap_ratio * col("left.length")
        )
        .filter(
            struct("left.length", "left.source")
            < struct("right.length", "right.source")
        )
        .filter(
            least("left.reach", "right.reach") + _EPSILON
            >= min_overlap_ratio * combined_length
        )
        .select(
            least("left.source", "right.source").alias("source"),
            greatest("left.source", "right.source").alias("target"),
            combined_length.alias("both_lengths"),
        )
        .distinct()
    )
    references = citations.select(
        col("source").alias("id"), col("target").alias("cited")
    )
    shared_count = col("shared_references")
    return (
        shared_members(candidates, references, "cited")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_references"))
        .withColumn("similarity", shared_count / (col("both_lengths") - shared_count))
        .filter(col("similarity") >= min_similarity)
        .drop("both_lengths")
    )


def _add_long_list_weights(
    pairs: DataFrame, entries: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Add co-citations from long reference lists to the pair weights computed from short lists.

    A pair in no short list must appear in `min_shared` long lists, so it is still a candidate after
    each paper is removed from the `min_shared - 1` longest lists that cite it.
    """
    longest_list_entries = top_per_group(
        entries, ["target"], [desc("length"), "source"], min_shared - 1
    )
    prefixes = materialize(
        entries.join(longest_list_entries, ["source", "target"], "left_anti").drop(
            "length"
        )
    )
    long_list_candidates = (
        tiled_self_join(prefixes, "source", tile_size)
        .filter(col("left.target") < col("right.target"))
        .select(
            col("left.target").alias("source"), "right.target", lit(0).alias("weight")
        )
    )
    candidates = materialize(_sum_weights(pairs, long_list_candidates))
    citers = entries.select(col("target").alias("id"), col("source").alias("citer"))
    matches = shared_members(candidates.drop("weight"), citers, "citer")
    return _sum_weights(candidates, matches.withColumn("weight", lit(1)))


def _sum_weights(*pair_dfs: DataFrame) -> DataFrame:
    return (
        union_all(pair_dfs)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
