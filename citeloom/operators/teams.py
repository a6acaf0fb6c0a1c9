"""Build teams (the distinct authors or institutions of a paper) and their member pairs.

By definition, networks exclude papers whose team size exceeds a cap. The cap also bounds the
array size and the pair count per paper: 60 members produce 1,770 pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from citeloom.functions.numbers import pair_count, zero_if_null
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.ranking import top_per_group
from citeloom.operators.rows import (
    distinct_non_null,
    drop_null_rows,
    sum_of,
    explode_adjacency_lists,
)
from citeloom.scratch import materialize
from citeloom.session import tune_shuffle_partitions, is_shuffle_tuning_enabled

# Estimated in-memory size of a row with two member ids and a paper id.
_BYTES_PER_PAIR = 96
_LARGE_PAIR_COUNT = 100_000


def distinct_authorships(authorships: DataFrame) -> DataFrame:
    """Return distinct non-null `(paperid, authorid)` pairs, ignoring rows with a null name."""
    return distinct_non_null(
        drop_null_rows(authorships, "display_name"), "paperid", "authorid"
    )


def collect_members(
    memberships: DataFrame, member_col: str, max_size: int
) -> DataFrame:
    """Collect already deduplicated memberships into a sorted `members` array per paper.

    Teams within the cap are complete. Larger teams are truncated to `max_size + 1` members, which
    is enough to detect them without collecting a huge array in one task.
    """
    truncated = top_per_group(memberships, ["paperid"], [member_col], max_size + 1)
    return truncated.groupBy("paperid").agg(
        sort_array(collect_list(member_col)).alias("members")
    )


def collect_authors(authorships: DataFrame, max_authors: int) -> DataFrame:
    """Apply `collect_members` to authorships, including papers that exceed the cap."""
    return collect_members(distinct_authorships(authorships), "authorid", max_authors)


def filter_team_size(teams: DataFrame, max_size: int) -> DataFrame:
    """Keep teams with 2 to `max_size` members."""
    return teams.filter(F.size("members").between(2, max_size))


def build_author_teams(authorships: DataFrame, max_authors: int) -> DataFrame:
    """Return `paperid` and sorted `members` for papers with 2 to `max_authors` distinct authors."""
    return filter_team_size(collect_authors(authorships, max_authors), max_authors)


def build_teams_for_papers(
    authorships: DataFrame, papers: DataFrame, max_authors: int
) -> DataFrame:
    """Build capped author teams for `papers`, keeping its columns. Paper ids must be unique."""
    matched_authorships = left_or_inner_lookup_join(
        authorships, papers.select("paperid"), "paperid", "left_semi"
    )
    return build_author_teams(matched_authorships, max_authors).join(papers, "paperid")


def materialize_teams(teams: DataFrame) -> DataFrame:
    """Materialize teams and, if tuning is enabled, size later shuffles by their pair count.

    Exploded pairs can be dozens of times larger than the input, and adaptive execution can
    coalesce the partitions of an aggregation but not split them.
    """
    materialized = materialize(teams)
    if is_shuffle_tuning_enabled(materialized.sparkSession):
        total_pairs = sum_of(materialized, pair_count(F.size("members").cast("bigint")))
        tune_shuffle_partitions(
            materialized.sparkSession, total_pairs * _BYTES_PER_PAIR
        )
    return materialized


def explode_members(teams: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode teams to one row per member, with the member as `id`."""
    return teams.select(explode("members").alias("id"), *keep_cols)


def explode_pairs(teams: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode capped teams to member pairs without a shuffle. The smaller id is `source`."""
    adjacency_lists = _build_adjacency_lists(teams, *keep_cols)
    return adjacency_lists.select(
        "source", explode("targets").alias("target"), *keep_cols
    )


def explode_salted_pairs(teams: DataFrame, *keep_cols: str) -> DataFrame:
    """Like `explode_pairs`, but partition by `source` and a salt (`slice`) to bound task size.

    Expects materialized teams. Pairs are shuffled as one adjacency list per paper and member, and
    grouping them needs no further shuffle.
    """
    adjacency_lists = _build_adjacency_lists(teams, *keep_cols).filter(
        F.size("targets") > 0
    )
    source_counts = adjacency_lists.groupBy("source").agg(
        F.sum(F.size("targets")).alias("load")
    )
    skewed_sources = materialize(source_counts.filter(col("load") > _LARGE_PAIR_COUNT))
    total_pairs = sum_of(teams, pair_count(F.size("members")))
    lists_with_counts = adjacency_lists.join(
        broadcast(skewed_sources), "source", "left"
    )
    return explode_adjacency_lists(lists_with_counts, total_pairs, col("load")).drop(
        "load"
    )


def _build_adjacency_lists(teams: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = teams.select(
        *keep_cols, "members", posexplode("members").alias("seat", "source")
    )
    following_members = F.slice("members", col("seat") + 2, F.size("members"))
    return exploded.select("source", following_members.alias("targets"), *keep_cols)


def compute_pair_weights(teams: DataFrame) -> DataFrame:
    """Return one link per member pair, with the number of shared papers as `weight`."""
    return (
        explode_pairs(teams).groupBy("source", "target").agg(count("*").alias("weight"))
    )


def count_papers_per_member(teams: DataFrame) -> DataFrame:
    """Return each member's `paper_count` across the given teams."""
    return explode_members(teams).groupBy("id").agg(count("*").alias("paper_count"))


def count_authors_per_paper(authorships: DataFrame) -> DataFrame:
    """Return each paper's exact, uncapped `team_size`."""
    return (
        distinct_authorships(authorships)
        .groupBy("paperid")
        .agg(count("*").alias("team_size"))
    )


def audit_team_size_caps(team_sizes: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Count kept and excluded papers and pairs in a single pass, returning one row per cap.

    Single-author papers count as kept, although they add nothing to a network.
    """
    size = col("team_size")
    cap_stats = (
        struct(
            lit(cap).alias("max_authors"),
            count("*").alias("total_papers"),
            count_if(size > cap).alias("excluded_papers"),
            count_if(size <= cap).alias("kept_papers"),
            count_if(size == 1).alias("solo_papers"),
            zero_if_null(F.sum(when(size <= cap, pair_count(size)))).alias(
                "kept_pairs"
            ),
            zero_if_null(F.sum(when(size > cap, pair_count(size)))).alias(
                "excluded_pairs"
            ),
        )
        for cap in caps
    )
    return team_sizes.agg(array(*cap_stats).alias("audits")).select(inline("audits"))
