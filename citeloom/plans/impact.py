"""Citation impact reports: author metrics, self-citations and citation age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from citeloom.functions.numbers import zero_if_null
from citeloom.operators.citations import distinct_citations
from citeloom.operators.graph import shared_members
from citeloom.operators.impact import with_h_support
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.papers import exclude_retracted, max_per_paper
from citeloom.operators.rows import distinct_non_null, drop_null_rows
from citeloom.scratch import materialize_all
from citeloom.sources.corpus import Corpus


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unretracted papers per author: years, citations, patent-cited count and h-index."""
    corpus = Corpus(spark, data_dir)
    unretracted = exclude_retracted(
        corpus.flagged_papers("year", "citation_count", "patent_count")
    )
    papers = max_per_paper(unretracted, "year", "citation_count", "patent_count")
    authorships = distinct_non_null(corpus.read("author_papers", "authorid", "paperid"))
    citation_histogram = (
        left_or_inner_lookup_join(authorships, papers, "paperid")
        .groupBy("authorid", zero_if_null("citation_count").alias("citation_count"))
        .agg(
            count("*").alias("papers"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count_if(col("patent_count") >= 1).alias("patent_cited_papers"),
        )
    )
    return (
        with_h_support(citation_histogram, "authorid")
        .groupBy("authorid")
        .agg(
            F.sum("papers").alias("paper_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum(col("papers") * col("citation_count")).alias("total_citations"),
            F.sum("patent_cited_papers").alias("patent_cited_papers"),
            F.max("h_support").alias("h_index"),
        )
    )


def paper_self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each paper's self-citations (those sharing an author) and independent citations."""
    corpus = Corpus(spark, data_dir)
    citations, authorships = materialize_all(
        distinct_citations(corpus.citation_ends()),
        distinct_non_null(corpus.read("author_papers", "paperid", "authorid")),
    )
    cited_paper_id = col("target").alias("paperid")
    citation_counts = citations.groupBy(cited_paper_id).agg(
        count("*").alias("citation_count")
    )
    self_citation_counts = (
        shared_members(citations, authorships.toDF("id", "authorid"), "authorid")
        .groupBy(cited_paper_id)
        .agg(count_distinct("source").alias("self_citation_count"))
    )
    return (
        citation_counts.join(self_citation_counts, "paperid", "left")
        .withColumn("self_citation_count", zero_if_null("self_citation_count"))
        .withColumn(
            "independent_count", col("citation_count") - col("self_citation_count")
        )
    )


def citation_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citation age distribution per citing year from the stored `year_diff`."""
    ages = drop_null_rows(
        Corpus(spark, data_dir).read("paperrefs", "year", "year_diff")
    )
    bins = ages.groupBy("year", "year_diff").agg(count("*").alias("link_count"))
    year_window = Window.partitionBy("year")
    link_sum = F.sum("link_count")
    cumulative_links = link_sum.over(year_window.orderBy("year_diff"))
    return bins.withColumn(
        "cumulative_share", cumulative_links / link_sum.over(year_window)
    )
