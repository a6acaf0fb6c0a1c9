"""Impute missing fields and institutions from label frequencies in the labelled papers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
)

from citeloom.operators.graph import symmetrize_links
from citeloom.operators.joins import left_or_inner_lookup_join, salted_join
from citeloom.operators.rows import union_all

# An author's field profile is about as informative as this many cited or citing papers.
_AUTHOR_VOTE_WEIGHT = 3


def predict_fields(
    papers: DataFrame,
    known_fields: DataFrame,
    citations: DataFrame,
    authorships: DataFrame,
) -> DataFrame:
    """Add `predicted_fieldid` to distinct papers by a weighted vote of neighbours and authors.

    A cited or citing paper votes for each of its known fields. An author's vote for a field is
    weighted by the fraction of their labelled papers in that field. Papers with no votes fall back
    to the most frequent field.
    """
    paper_ids = papers.select("paperid")
    neighbors = (
        symmetrize_links(citations)
        .toDF("paperid", "neighbor")
        .join(paper_ids, "paperid")
    )
    by_citation = neighbors.join(
        known_fields.withColumnRenamed("paperid", "neighbor"), "neighbor"
    )

    author_fields = authorships.join(known_fields, "paperid")
    field_counts = author_fields.groupBy("authorid", "fieldid").agg(
        count("*").alias("in_field")
    )
    paper_counts = (
        authorships.join(known_fields, "paperid", "left_semi")
        .groupBy("authorid")
        .count()
    )
    profiles = field_counts.join(paper_counts, "authorid")
    by_author = salted_join(
        authorships.join(paper_ids, "paperid"), profiles, "authorid"
    )

    # Use fixed-point votes (thousandths) so that sums do not depend on row order.
    author_votes = F.round(
        1000 * _AUTHOR_VOTE_WEIGHT * col("in_field") / (col("count") + 1)
    )
    vote_dfs = [
        by_citation.select("paperid", "fieldid", lit(1000).alias("votes")),
        by_author.select(
            "paperid", "fieldid", author_votes.cast("bigint").alias("votes")
        ),
    ]
    top_fields = (
        union_all(vote_dfs)
        .groupBy("paperid", "fieldid")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("paperid")
        .agg(_argmax_label("fieldid", col("votes")))
    )
    prediction = coalesce("fieldid", _most_frequent_label(known_fields, "fieldid"))
    return papers.join(top_fields, "paperid", "left").select(
        *papers.columns, prediction.alias("predicted_fieldid")
    )


def predict_institutions(mentions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `predicted_institutionid` to mentions based on their `raw_affiliation` text.

    An affiliation found in `labelled` gets its most frequent label. Otherwise, it is split on
    commas and semicolons, and the highest-confidence part determines the label. If no part
    matches, it falls back to the most frequent institution.
    """
    label_counts = labelled.groupBy("raw_affiliation", "institutionid").agg(
        count("*").alias("uses")
    )
    exact_lookup = label_counts.groupBy("raw_affiliation").agg(
        _argmax_label("institutionid", col("uses"))
    )
    part_lookup = (
        label_counts.select(_address_parts(), "institutionid", "uses")
        .groupBy("part", "institutionid")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("part")
        .agg(
            _argmax_label("institutionid", col("uses")),
            (F.max("uses") / (F.sum("uses") + 0.5)).alias("certainty"),
        )
    )
    fallbacks = (
        mentions.select("raw_affiliation")
        .distinct()
        .join(exact_lookup, "raw_affiliation", "left_anti")
        .select("raw_affiliation", _address_parts())
    )
    fallbacks = (
        left_or_inner_lookup_join(fallbacks, part_lookup, "part")
        .groupBy("raw_affiliation")
        .agg(_argmax_label("institutionid", col("certainty")))
    )
    prediction = coalesce(
        "institutionid", _most_frequent_label(labelled, "institutionid")
    )
    return left_or_inner_lookup_join(
        mentions, exact_lookup.union(fallbacks), "raw_affiliation", "left"
    ).select(*mentions.columns, prediction.alias("predicted_institutionid"))


def _address_parts() -> Column:
    """Explode an address on commas and semicolons into distinct lowercase alphanumeric parts."""
    normalized = regexp_replace(lower("raw_affiliation"), r"[^\p{L}\p{N},;]+", "")
    return explode(array_except(split(normalized, "[,;]"), array(lit("")))).alias(
        "part"
    )


def _argmax_label(label_col: str, score: Column) -> Column:
    """Aggregate to the highest-scoring label, breaking ties by the smallest label."""
    return F.min(struct(-score, label_col))[label_col].alias(label_col)


def _most_frequent_label(labelled: DataFrame, label_col: str) -> Column:
    return (
        labelled.groupBy(label_col)
        .count()
        .agg(_argmax_label(label_col, col("count")))
        .scalar()
    )
