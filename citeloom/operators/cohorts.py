"""Cohort selection: the papers of an institution in a research field."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citeloom.operators.joins import filter_by_ids
from citeloom.operators.papers import exclude_retracted
from citeloom.operators.rows import (
    distinct_non_null,
    drop_null_rows,
    filter_by_regex,
    filter_years,
)
from citeloom.schemas import EXTRACT_COLUMNS

EXTRACT_INPUT_COLUMNS = (*EXTRACT_COLUMNS, "is_retracted")


def matching_institutions(affiliations: DataFrame, ror_pattern: str) -> DataFrame:
    """Return registry rows whose ROR contains the pattern, so bare ids and URLs both match."""
    return filter_by_regex(affiliations, "ror", ror_pattern)


def papers_of_institution(
    paper_affiliations: DataFrame, institution_id: str
) -> DataFrame:
    """Return the distinct ids of papers with an author at the institution."""
    matched = paper_affiliations.filter(col("institutionid") == institution_id)
    return matched.select("paperid").distinct()


def papers_of_institutions(
    paper_affiliations: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Return the distinct non-null ids of papers with an author at any of the institutions."""
    ids = institutions.select(col("institution_id").alias("institutionid"))
    return distinct_non_null(
        filter_by_ids(paper_affiliations, ids, "institutionid"), "paperid"
    )


def papers_in_field(
    paper_fields: DataFrame, paper_ids: DataFrame, field_id: str
) -> DataFrame:
    """Return the distinct ids in `paper_ids` that belong to the research field."""
    field_paper_ids = paper_fields.filter(col("fieldid") == field_id).select("paperid")
    return filter_by_ids(field_paper_ids, paper_ids).distinct()


def cohort_papers(
    papers: DataFrame, paper_ids: DataFrame, since_year: int
) -> DataFrame:
    """Extract a cohort's unretracted paper rows from `since_year` onward, keeping duplicates."""
    filtered = filter_years(exclude_retracted(papers), since_year)
    return filter_by_ids(filtered.select(*EXTRACT_COLUMNS), paper_ids)


def authorships_of_papers(author_papers: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Return the papers' distinct authorship rows without nulls, including external co-authors."""
    return filter_by_ids(drop_null_rows(author_papers), paper_ids).distinct()
