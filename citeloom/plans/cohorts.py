"""Jobs that resolve an institution's ROR id, build paper cohorts and extract their rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_set, lit, sort_array

from citeloom import defaults
from citeloom.operators import cohorts
from citeloom.operators.joins import filter_by_ids
from citeloom.operators.papers import max_per_paper
from citeloom.operators.rows import (
    compact_partitions,
    drop_null_rows,
    filter_years,
    repartition_by_row_count,
    union_all,
)
from citeloom.scratch import materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.readers import ID_LIST_NULL
from citeloom.sources.writers import sink_csv

# Maps each array column of a paper's detail record to its source table and column.
_DETAIL_LISTS = {
    "author_ids": ("author_papers", "authorid"),
    "institution_ids": ("paper_author_affiliation", "institutionid"),
    "field_ids": ("paperfields", "fieldid"),
}


def resolve_institution(
    spark: SparkSession,
    data_dir: str,
    *,
    ror_pattern: str = defaults.ROR_PATTERN,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the institutions whose ROR id matches a case-insensitive regular expression.

    Writes them to `institutions.csv`.
    """
    affiliations = Corpus(spark, data_dir).read("affiliations")
    matched = cohorts.matching_institutions(affiliations, ror_pattern)
    sink_csv(
        matched,
        f"{resolve_output_folder(spark, output_dir, 'institutions')}/institutions.csv",
    )
    return matched


def institution_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    institution_id: str = defaults.INSTITUTION_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the distinct ids of papers with an author at the given institution.

    Writes the ids to `institution_papers.csv`. Null ids are deduplicated to one row, which is
    written as `\\N` to distinguish it from an empty string.
    """
    ids = materialize(_read_institution_papers(Corpus(spark, data_dir), institution_id))
    _save_institution_list(ids, resolve_output_folder(spark, output_dir, "institution"))
    return ids


def field_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    field_id: str = defaults.FIELD_ID,
    ids_path: str | None = None,
    institution_id: str = defaults.INSTITUTION_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter an institution's saved paper ids to one research field.

    Reads the ids from `ids_path`. If it is omitted, the ids for `institution_id` are computed and
    saved first. Writes the result to `cohort.csv`.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "cohort")
    paper_fields = corpus.read("paperfields")
    if ids_path is None:
        ids_path = _save_institution_list(
            _read_institution_papers(corpus, institution_id), folder
        )
    ids = corpus.cohort_ids(ids_path)
    cohort = materialize(cohorts.papers_in_field(paper_fields, ids, field_id))
    sink_csv(cohort, f"{folder}/cohort.csv")
    return cohort


def cohort_paper_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    since_years: tuple[int, ...] = (
        defaults.LONG_EXTRACT_SINCE,
        defaults.SHORT_EXTRACT_SINCE,
    ),
    ids_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract a cohort's unretracted paper rows for each start year in `since_years`.

    Writes `papers_since_<year>.csv` for each. The paper table is scanned once, using the earliest
    start year.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "extracts")
    papers = corpus.read("papers", *cohorts.EXTRACT_INPUT_COLUMNS)
    ids = corpus.cohort_ids(ids_path)
    base_extract = materialize(
        compact_partitions(cohorts.cohort_papers(papers, ids, min(since_years)))
    )
    extracts = {year: filter_years(base_extract, year) for year in since_years}
    write_tasks = (
        partial(sink_csv, df, f"{folder}/papers_since_{year}.csv")
        for year, df in extracts.items()
    )
    run_in_parallel(spark, *write_tasks)
    return union_all(
        df.select(lit(year).alias("since_year"), "*") for year, df in extracts.items()
    )


def cohort_authorships(
    spark: SparkSession,
    data_dir: str,
    *,
    ids_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the distinct authorship rows for a cohort's papers, dropping rows with nulls.

    Writes them to `authorships.csv`, which can be used to build a co-authorship network.
    """
    corpus = Corpus(spark, data_dir)
    author_papers = corpus.read("author_papers")
    ids = corpus.cohort_ids(ids_path)
    authorships = materialize(cohorts.authorships_of_papers(author_papers, ids))
    sink_csv(
        authorships,
        f"{resolve_output_folder(spark, output_dir, 'authorships')}/authorships.csv",
    )
    return authorships


def paper_detail_records(
    spark: SparkSession, data_dir: str, *, ids_path: str | None = None
) -> DataFrame:
    """Build each cohort paper's detail record: its metrics, authors, institutions and fields.

    The three arrays are aggregated in one shuffle. Entries are deduplicated first, so task memory
    per paper is bounded by the size of its output record. Both steps scale their partition count
    with the number of entries.
    """
    corpus = Corpus(spark, data_dir)
    metric_columns = ("year", "citation_count", "patent_count")
    cohort_rows = filter_by_ids(
        corpus.read("papers", "paperid", *metric_columns), corpus.cohort_ids(ids_path)
    )
    papers = materialize(max_per_paper(cohort_rows, *metric_columns))
    entries = union_all(
        drop_null_rows(corpus.read(table, "paperid", column)).withColumnRenamed(
            column, name
        )
        for name, (table, column) in _DETAIL_LISTS.items()
    )
    entry_count = entries.count()
    distinct_entries = repartition_by_row_count(
        entries, entry_count, *entries.columns
    ).distinct()
    id_arrays = (
        repartition_by_row_count(distinct_entries, entry_count, "paperid")
        .join(papers.select("paperid"), "paperid")
        .groupBy("paperid")
        .agg(*(sort_array(collect_set(name)).alias(name) for name in _DETAIL_LISTS))
    )
    records = papers.join(id_arrays, "paperid", "left")
    return records.withColumns(
        {name: coalesce(name, array()) for name in _DETAIL_LISTS}
    )


def _read_institution_papers(corpus: Corpus, institution_id: str) -> DataFrame:
    return cohorts.papers_of_institution(corpus.paper_institutions(), institution_id)


def _save_institution_list(ids: DataFrame, folder: str) -> str:
    path = f"{folder}/institution_papers.csv"
    sink_csv(ids, path, ID_LIST_NULL)
    return path
