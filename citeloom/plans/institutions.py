"""Institution- and country-level reports across all institutions.

A paper is counted once for each institution listed in its authors' affiliations.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    log1p,
    shiftright,
    when,
)

from citeloom import defaults
from citeloom.functions.numbers import pair_count, zero_if_null
from citeloom.operators import teams
from citeloom.operators.citations import references_to_links
from citeloom.operators.graph import link_ends, shared_members
from citeloom.operators.impact import with_h_support
from citeloom.operators.joins import (
    join_link_endpoints,
    filter_by_ids,
    left_or_inner_lookup_join,
)
from citeloom.operators.papers import dashboard_papers, paper_years
from citeloom.operators.ranking import top_per_group
from citeloom.operators.rows import (
    distinct_non_null,
    drop_null_rows,
    filter_years,
    repartition_by_row_count,
    sum_of,
    union_all,
)
from citeloom.scratch import materialize
from citeloom.sources.corpus import Corpus

# c10 is the number of citations a paper receives within ten years of publication.
_C10_YEARS = 10


def institution_citation_networks(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
) -> DataFrame:
    """Count papers, links and isolated papers in each institution's internal citation network."""
    corpus = Corpus(spark, data_dir)
    papers_in_range = filter_years(
        corpus.read("papers", "paperid", "year"), start_year, end_year
    )
    affiliations = filter_by_ids(
        corpus.paper_institutions(), papers_in_range
    ).withColumnRenamed("paperid", "id")
    paper_institutions = materialize(distinct_non_null(affiliations))
    references = references_to_links(
        filter_years(corpus.read("paperrefs"), start_year, end_year)
    )
    links = references.groupBy("source", "target").agg(count("*").alias("copies"))
    endpoints = link_ends(
        shared_members(links, paper_institutions, "institutionid"),
        "institutionid",
        "copies",
    )
    nodes = (
        union_all([paper_institutions, endpoints])
        .groupBy("institutionid", "id")
        .agg(zero_if_null(F.sum("copies")).alias("degree"))
    )
    return nodes.groupBy("institutionid").agg(
        count("*").alias("node_count"),
        shiftright(F.sum("degree"), 1).alias("link_count"),
        count_if(col("degree") == 0).alias("isolated_count"),
    )


def institution_coauthor_networks(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Compute each institution's co-authorship network size, including external co-authors.

    Most author pairs share a single paper and contribute one link to each of its institutions.
    Only pairs with multiple papers are joined to institutions, to subtract their duplicate links.
    """
    corpus = Corpus(spark, data_dir)
    author_teams = teams.materialize_teams(
        teams.collect_authors(corpus.authorships(), max_authors)
    )
    paper_institutions = materialize(distinct_non_null(corpus.paper_institutions()))
    papers = paper_institutions.join(author_teams, "paperid")
    team_size = F.size("members")
    institution_totals = materialize(
        papers.groupBy("institutionid").agg(
            count("*").alias("total_papers"),
            count_if(team_size > max_authors).alias("excluded_papers"),
            F.sum(when(team_size <= max_authors, pair_count(team_size))).alias("pairs"),
            F.sum(when(team_size <= max_authors, team_size)).alias("members"),
        )
    )
    members = teams.explode_members(
        teams.filter_team_size(papers, max_authors), "institutionid"
    )
    node_counts = (
        repartition_by_row_count(
            members, sum_of(institution_totals, "members"), "institutionid", "id"
        )
        .groupBy("institutionid")
        .agg(count_distinct("id").alias("total_nodes"))
    )

    weight = count("*").over(Window.partitionBy("source", "slice", "target"))
    recurring_pairs = (
        teams.explode_salted_pairs(
            teams.filter_team_size(author_teams, max_authors), "paperid"
        )
        .withColumn("weight", weight)
        .filter(col("weight") > 1)
        .join(paper_institutions, "paperid")
    )
    duplicate_counts = (
        repartition_by_row_count(
            recurring_pairs,
            sum_of(institution_totals, "pairs"),
            "institutionid",
            "source",
            "target",
        )
        .groupBy("institutionid")
        .agg((count("*") - count_distinct("source", "target")).alias("repeats"))
    )
    return (
        institution_totals.join(node_counts, "institutionid", "left")
        .join(duplicate_counts, "institutionid", "left")
        .fillna(0)
        .withColumn("total_links", col("pairs") - col("repeats"))
        .drop("pairs", "members", "repeats")
    )


def institution_top_patent_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    since_year: int = defaults.LONG_EXTRACT_SINCE,
) -> DataFrame:
    """Return each institution's top unretracted papers by patent citation count."""
    corpus = Corpus(spark, data_dir)
    papers = dashboard_papers(corpus.flagged_papers("year", "patent_count"), since_year)
    patent_cited = papers.filter(col("patent_count") >= 1)
    papers = left_or_inner_lookup_join(
        drop_null_rows(corpus.paper_institutions()), patent_cited, "paperid"
    ).distinct()
    top_papers = top_per_group(
        papers, ["institutionid"], [desc("patent_count"), "paperid"], size
    )
    return top_papers.select(
        "institutionid", "sort_position", "paperid", "year", "patent_count"
    )


def institution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each institution's productivity, h-index and ten-year citation averages."""
    corpus = Corpus(spark, data_dir)
    citations = (
        references_to_links(
            corpus.read("paperrefs", "citing_paperid", "cited_paperid", "year_diff")
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(bool_or(col("year_diff").between(0, _C10_YEARS)).alias("is_early"))
    )
    citation_counts = citations.groupBy(col("target").alias("paperid")).agg(
        count("*").alias("citation_count"), count_if("is_early").alias("c10")
    )
    c10 = zero_if_null("c10")
    citation_histogram = (
        left_or_inner_lookup_join(
            distinct_non_null(corpus.paper_institutions()),
            citation_counts,
            "paperid",
            "left",
        )
        .groupBy(
            "institutionid", zero_if_null("citation_count").alias("citation_count")
        )
        .agg(
            count("*").alias("papers"),
            F.sum(c10).alias("c10"),
            F.sum(log1p(c10)).alias("logc10"),
        )
    )
    return (
        with_h_support(citation_histogram, "institutionid")
        .groupBy("institutionid")
        .agg(
            F.sum("papers").alias("productivity"),
            F.max("h_support").alias("h_index"),
            (F.sum("c10") / F.sum("papers")).alias("avg_c10"),
            (F.sum("logc10") / F.sum("papers")).alias("avg_logc10"),
        )
    )


def institution_collaboration_links(
    spark: SparkSession,
    data_dir: str,
    *,
    max_institutions: int = defaults.MAX_INSTITUTIONS,
) -> DataFrame:
    """Build the institution collaboration network, excluding papers above `max_institutions`.

    `overlap` is the Jaccard similarity: shared papers divided by papers with either institution.
    """
    paper_institutions = distinct_non_null(Corpus(spark, data_dir).paper_institutions())
    institution_teams = teams.collect_members(
        paper_institutions, "institutionid", max_institutions
    )
    eligible_teams = teams.materialize_teams(
        teams.filter_team_size(institution_teams, max_institutions)
    )
    union_size = col("source_paper_count") + col("target_paper_count") - col("weight")
    return join_link_endpoints(
        teams.compute_pair_weights(eligible_teams),
        teams.count_papers_per_member(eligible_teams),
    ).select(
        "source", "target", "weight", (col("weight") / union_size).alias("overlap")
    )


def country_collaboration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paper count and international co-authorship share per country and year."""
    corpus = Corpus(spark, data_dir)
    institution_countries = (
        drop_null_rows(corpus.read("affiliations", "institution_id", "country_code"))
        .groupBy(col("institution_id").alias("institutionid"))
        .agg(F.min("country_code").alias("country_code"))
    )
    with_country = left_or_inner_lookup_join(
        corpus.paper_institutions(), institution_countries, "institutionid"
    )
    # Deduplication leaves one row per paper and country, which bounds the window partition size.
    paper_countries = distinct_non_null(
        with_country, "paperid", "country_code"
    ).withColumn("is_international", count("*").over(Window.partitionBy("paperid")) > 1)
    return (
        paper_countries.join(
            paper_years(corpus.read("papers", "paperid", "year")), "paperid"
        )
        .groupBy("country_code", "year")
        .agg(
            count("*").alias("paper_count"),
            count_if("is_international").alias("international_count"),
        )
        .withColumn(
            "international_share", col("international_count") / col("paper_count")
        )
    )
