"""Reports across all research fields. A paper is counted once in each of its fields."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    size,
    try_divide,
)

from citeloom import defaults
from citeloom.operators.citations import distinct_citations
from citeloom.operators.histograms import count_papers
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.operators.papers import dashboard_papers, exclude_retracted, max_per_paper
from citeloom.operators.rows import distinct_non_null, drop_null_rows
from citeloom.scratch import materialize
from citeloom.sources.corpus import Corpus


def field_growth_and_patent_reach(
    spark: SparkSession, data_dir: str, *, since_year: int = defaults.LONG_EXTRACT_SINCE
) -> DataFrame:
    """Compute paper counts, year-over-year growth and patent-cited share by field and year."""
    corpus = Corpus(spark, data_dir)
    papers = dashboard_papers(corpus.flagged_papers("year", "patent_count"), since_year)
    is_patent_cited = col("patent_count") >= 1
    yearly_counts = (
        left_or_inner_lookup_join(
            distinct_non_null(corpus.read("paperfields")), papers, "paperid"
        )
        .groupBy("fieldid", "year")
        .agg(count("*").alias("paper_count"), count_if(is_patent_cited).alias("cited"))
    )
    field_window = Window.partitionBy("fieldid").orderBy("year")
    previous_year_count = F.sum("paper_count").over(field_window.rangeBetween(-1, -1))
    return yearly_counts.select(
        "fieldid",
        "year",
        "paper_count",
        F.sum("paper_count").over(field_window).alias("cumulative_count"),
        (col("paper_count") / previous_year_count).alias("growth_ratio"),
        (col("cited") / col("paper_count")).alias("patent_cited_share"),
    )


def field_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full citation graph into flows between fields.

    Each citation adds 1 to `link_count` for every (source field, target field) pair and is split
    evenly across those pairs in `fractional_weight`. The size of each paper's field array is
    bounded by the field taxonomy.
    """
    corpus = Corpus(spark, data_dir)
    fields_by_paper = (
        drop_null_rows(corpus.read("paperfields"))
        .groupBy(col("paperid").alias("id"))
        .agg(collect_set("fieldid").alias("fields"))
    )
    citations = join_link_endpoints(
        distinct_citations(corpus.citation_ends()), materialize(fields_by_paper)
    )
    return (
        citations.withColumn(
            "share", 1.0 / size("source_fields") / size("target_fields")
        )
        .withColumn("source_field", explode("source_fields"))
        .withColumn("target_field", explode("target_fields"))
        .groupBy("source_field", "target_field")
        .agg(count("*").alias("link_count"), F.sum("share").alias("fractional_weight"))
    )


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each unretracted paper's citation count by field and year.

    Ranks are computed from each peer group's histogram to avoid sorting its papers in one task.
    """
    corpus = Corpus(spark, data_dir)
    metric_columns = "year", "citation_count"
    valid_rows = drop_null_rows(
        exclude_retracted(corpus.flagged_papers(*metric_columns)), *metric_columns
    )
    papers = max_per_paper(valid_rows, "year", "citation_count")
    field_papers = materialize(
        left_or_inner_lookup_join(
            distinct_non_null(corpus.read("paperfields")), papers, "paperid"
        )
    )
    bin_keys = ["fieldid", "year", "citation_count"]
    citation_count = col("citation_count").cast("double")
    papers_in_bin = col("paper_count")
    peer_window = Window.partitionBy("fieldid", "year")
    peer_count = F.sum(papers_in_bin).over(peer_window)
    peer_mean = F.sum(citation_count * papers_in_bin).over(peer_window) / peer_count
    lower_ranked_count = (
        F.sum(papers_in_bin).over(peer_window.orderBy("citation_count")) - papers_in_bin
    )
    bin_stats = count_papers(field_papers, *bin_keys).select(
        *bin_keys,
        try_divide(citation_count, peer_mean).alias("relative_citations"),
        (lower_ranked_count / peer_count).alias("share_below"),
    )
    return field_papers.join(bin_stats, bin_keys).select("paperid", *bin_stats.columns)
