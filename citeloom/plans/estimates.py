"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly.

A HyperLogLog sketch with 2**bits registers has a relative error of about 1.04 / sqrt(2**bits), is
nearly exact at low cardinality, and has a fixed size regardless of key skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    xxhash64,
)

from citeloom import defaults
from citeloom.algorithms.reach import two_hop_reach
from citeloom.functions.numbers import zero_if_null
from citeloom.operators import teams
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.papers import exclude_retracted, max_per_paper, paper_years
from citeloom.operators.rows import distinct_non_null, drop_null_rows, union_all
from citeloom.plans.coauthor_networks import read_teams
from citeloom.sources.corpus import Corpus

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_institution_author_counts(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 12
) -> DataFrame:
    """Estimate distinct authors per institution and year. A null year marks the all-years total."""
    corpus = Corpus(spark, data_dir)
    author_affiliations = corpus.read(
        "paper_author_affiliation", "paperid", "institutionid", "authorid"
    )
    years = paper_years(corpus.read("papers", "paperid", "year"))
    yearly_sketches = (
        left_or_inner_lookup_join(drop_null_rows(author_affiliations), years, "paperid")
        .groupBy("institutionid", "year")
        .agg(_hll_sketch(sketch_bits, "authorid"))
    )
    return (
        yearly_sketches.withColumn("year", explode(array("year", lit(None))))
        .groupBy("institutionid", "year")
        .agg(_hll_union_estimate(col("sketch")).alias("author_estimate"))
    )


def approx_network_size_by_cap(
    spark: SparkSession,
    data_dir: str,
    *,
    caps: tuple[int, ...] = defaults.SUGGESTED_TEAM_CAPS,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate the co-authorship network's node and link counts for each team size cap.

    Authors and pairs are aggregated into sketches for the smallest cap their team fits within, so
    only the sketches are shuffled. Each cap's estimate merges its sketches with those of all
    smaller caps.
    """
    smallest_cap = coalesce(
        *(when(size("members") <= cap, cap) for cap in sorted(caps))
    )
    paper_teams = read_teams(Corpus(spark, data_dir), max(caps)).withColumn(
        "cap", smallest_cap
    )
    members = teams.explode_members(paper_teams, "cap")
    pairs = teams.explode_pairs(paper_teams, "cap")
    node_sketches = members.groupBy("cap").agg(_hll_sketch(sketch_bits, "id"))
    link_sketches = pairs.groupBy("cap").agg(
        _hll_sketch(sketch_bits, "source", "target")
    )
    sketches = union_all(
        [node_sketches.toDF("cap", "nodes"), link_sketches.toDF("cap", "links")]
    )
    size_estimates = (
        struct(
            lit(cap).alias("max_authors"),
            _hll_union_estimate(when(col("cap") <= cap, col("nodes"))).alias(
                "node_estimate"
            ),
            _hll_union_estimate(when(col("cap") <= cap, col("links"))).alias(
                "link_estimate"
            ),
        )
        for cap in caps
    )
    return sketches.agg(array(*size_estimates).alias("sizes")).select(inline("sizes"))


def approx_two_hop_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    sketch_bits: int = 11,
) -> DataFrame:
    """Estimate the size of each author's two-hop neighborhood.

    The distinct links are built once and provide both each author's degree and a sketch of their
    collaborators. Each author's sketch is then merged with those of their collaborators.
    """
    paper_teams = read_teams(Corpus(spark, data_dir), max_authors)
    return two_hop_reach(paper_teams, sketch_bits).select(
        "id",
        col("degree").alias("collaborator_count"),
        greatest("reach", col("degree") + 1).alias("reach_estimate"),
    )


def approx_citation_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile citation counts for each field.

    Each estimate is an observed value in the field, with a rank error of at most
    `paper_count / accuracy`.
    """
    corpus = Corpus(spark, data_dir)
    valid_rows = drop_null_rows(
        exclude_retracted(corpus.flagged_papers("citation_count"))
    )
    papers = max_per_paper(valid_rows, "citation_count")
    quantiles = percentile_approx("citation_count", list(_QUANTILES.values()), accuracy)
    return (
        left_or_inner_lookup_join(
            distinct_non_null(corpus.read("paperfields")), papers, "paperid"
        )
        .groupBy("fieldid")
        .agg(
            count("*").alias("paper_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _hll_sketch(sketch_bits: int, *columns: str) -> Column:
    """Aggregate the given columns into a HyperLogLog sketch.

    Values are hashed first because `hll_sketch_agg` takes a single column and skips empty strings.
    """
    return hll_sketch_agg(xxhash64(*columns), sketch_bits).alias("sketch")


def _hll_union_estimate(sketch: Column) -> Column:
    return zero_if_null(hll_sketch_estimate(hll_union_agg(sketch)))
