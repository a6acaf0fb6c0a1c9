"""ML jobs: patent citation prediction, collaborator recommendation, label inference and clustering.

Jobs that use a holdout set for evaluation select it by the last character of the paper ID.
Held-out labels are never used for prediction. Pass `held_out_endings=""` to train on all papers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, right, when

from citeloom import defaults
from citeloom.algorithms.cliques import build_team_cliques
from citeloom.models import labels, patents, peer_groups
from citeloom.models.recommendations import recommend_links
from citeloom.operators import teams
from citeloom.operators.citations import distinct_citations
from citeloom.operators.joins import filter_by_ids, salted_join
from citeloom.operators.papers import exclude_retracted, max_per_paper, paper_years
from citeloom.operators.rows import distinct_non_null, drop_null_rows, filter_years
from citeloom.scratch import frees_scratch, materialize, materialize_all
from citeloom.sources.corpus import Corpus


def patent_citation_model(
    spark: SparkSession, data_dir: str, *, held_out_endings: str = "012"
) -> DataFrame:
    """Train a patent citation classifier and score all unretracted papers."""
    columns = *patents.FEATURE_COLUMNS, "patent_count"
    unretracted = exclude_retracted(Corpus(spark, data_dir).flagged_papers(*columns))
    papers = materialize(max_per_paper(unretracted, *columns))
    labelled = papers.withColumns(
        {
            "is_held_out": _is_held_out(held_out_endings),
            "patent_cited": col("patent_count") >= 1,
        }
    )
    training_label = when(~col("is_held_out"), col("patent_cited"))
    scored = patents.predict_probability(labelled, training_label)
    return scored.select("paperid", "is_held_out", "patent_cited", "probability")


@frees_scratch
def collaborator_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    until_year: int = 2022,
    max_authors: int = defaults.MAX_AUTHORS,
) -> DataFrame:
    """Recommend collaborators for each author based on co-authorship up to `until_year`."""
    corpus = Corpus(spark, data_dir)
    training_papers = filter_years(
        paper_years(corpus.read("papers", "paperid", "year")), end=until_year
    )
    author_teams = teams.build_author_teams(
        filter_by_ids(corpus.authorships(), training_papers), max_authors
    )
    return recommend_links(
        build_team_cliques(teams.materialize_teams(author_teams)), size
    ).select(
        col("source").alias("authorid"),
        "sort_position",
        col("target").alias("candidate_id"),
        "score",
    )


def missing_field_inference(
    spark: SparkSession, data_dir: str, *, held_out_endings: str = "0"
) -> DataFrame:
    """Predict a research field for unlabelled and held-out papers."""
    corpus = Corpus(spark, data_dir)
    is_held_out = _is_held_out(held_out_endings)
    fields = drop_null_rows(corpus.read("paperfields"))
    labelled_ids = fields.select("paperid").distinct().withColumn("is_test", lit(True))
    papers = distinct_non_null(corpus.read("papers", "paperid")).join(
        labelled_ids, "paperid", "left"
    )
    papers_to_predict, training_labels, authorships = materialize_all(
        papers.fillna({"is_test": False}).filter(is_held_out | ~col("is_test")),
        fields.filter(~is_held_out).distinct(),
        distinct_non_null(corpus.read("author_papers", "paperid", "authorid")),
    )
    return labels.predict_fields(
        papers_to_predict,
        training_labels,
        distinct_citations(corpus.citation_ends()),
        authorships,
    )


def missing_institution_inference(
    spark: SparkSession, data_dir: str, *, held_out_endings: str = "0"
) -> DataFrame:
    """Predict the institution for unlabelled and held-out affiliation strings."""
    mention_keys = ("paperid", "raw_affiliation")
    is_held_out = _is_held_out(held_out_endings)
    affiliations = Corpus(spark, data_dir).read(
        "paper_author_affiliation", *mention_keys, "institutionid"
    )
    affiliations = materialize(drop_null_rows(affiliations, *mention_keys).distinct())
    mentions = affiliations.groupBy(*mention_keys).agg(
        (count("institutionid") > 0).alias("is_test")
    )
    return labels.predict_institutions(
        materialize(mentions.filter(is_held_out | ~col("is_test"))),
        drop_null_rows(affiliations.filter(~is_held_out)),
    )


@frees_scratch
def institution_peer_groups(
    spark: SparkSession, data_dir: str, *, groups: int = 8, restarts: int = 4
) -> DataFrame:
    """Cluster institutions by research field profile to find peers for dashboard comparison."""
    corpus = Corpus(spark, data_dir)
    paper_institutions, fields = materialize_all(
        distinct_non_null(corpus.paper_institutions()),
        distinct_non_null(corpus.read("paperfields")),
    )
    field_counts = (
        salted_join(paper_institutions, fields, "paperid")
        .groupBy("institutionid", "fieldid")
        .count()
    )
    return (
        filter_by_ids(paper_institutions, fields)
        .groupBy("institutionid")
        .agg(count("*").alias("paper_count"))
        .join(
            peer_groups.cluster_by_field_profile(field_counts, groups, restarts),
            "institutionid",
        )
    )


def _is_held_out(endings: str) -> Column:
    return right("paperid", lit(1)).isin(*endings) if endings else lit(False)
