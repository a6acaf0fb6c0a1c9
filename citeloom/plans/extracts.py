"""Jobs that process a paper extract: a loosely typed export that may contain duplicate papers.

Each job reads the file at `extract_path` (CSV, JSON, JSON Lines or Parquet, inferred from the file
extension), defaulting to the `paper_extract` table.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc

from citeloom import defaults
from citeloom.operators import papers
from citeloom.operators.histograms import count_by_year, count_papers, paper_total
from citeloom.operators.ranking import with_sort_position
from citeloom.operators.rows import filter_years
from citeloom.schemas import EXTRACT_COLUMNS, require_columns
from citeloom.scratch import resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources import documents
from citeloom.sources.corpus import Corpus
from citeloom.sources.readers import has_explicit_row_order, load_ordered_table
from citeloom.sources.writers import sink_csv, sink_document

log = logging.getLogger(__name__)


def unique_papers_by_patents(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge an extract's duplicates into one row per paper, ranked by patent citations.

    Writes `unique_papers.csv`. Reading its part files in filename order preserves the ranking.
    """
    extract = papers.parse_extract(Corpus(spark, data_dir).extract(extract_path))
    unique_papers = papers.merge_duplicates(extract).select(*EXTRACT_COLUMNS)
    ranked = with_sort_position(unique_papers, [desc("patent_count"), "paperid"])
    folder = resolve_output_folder(spark, output_dir, "unique_papers")
    sink_csv(
        ranked.orderBy("sort_position").drop("sort_position"),
        f"{folder}/unique_papers.csv",
    )
    return ranked


def patent_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    title: str = defaults.DISTRIBUTION_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Count unique papers by patent count, using the maximum across each paper's duplicate rows.

    Writes `patent_distribution.json`.
    """
    extract = Corpus(spark, data_dir).extract(extract_path, ("paperid", "patent_count"))
    unique_papers = papers.merge_duplicates(papers.parse_patent_count(extract))
    bins = documents.materialize_cells(count_papers(unique_papers, "patent_count"))
    documents.write_distribution(
        bins, resolve_output_folder(spark, output_dir, "distribution"), title
    )
    return bins.withColumn("total_unique_papers", paper_total())


def paper_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count papers by year, deduplicating by keeping each paper's first row.

    A paper whose first row has no year is not counted. Writes `timeline.json`.
    """
    extract = Corpus(spark, data_dir).extract(extract_path, ("paperid", "year"))
    unique_papers = papers.dedup_keep_first(papers.parse_year(extract), "paperid")
    timeline = documents.materialize_cells(count_by_year(unique_papers))
    documents.write_timeline(
        timeline, resolve_output_folder(spark, output_dir, "timeline")
    )
    return timeline


def recent_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    years: int = defaults.RECENT_YEARS,
    extract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter an extract to its most recent years, keeping all columns and duplicate rows.

    Writes `recent_papers.csv`, sorted by year and id, and `recent_papers_report.json` with the year
    range and the row counts before and after filtering.
    """
    if extract_path:
        raw_extract = load_ordered_table(spark, extract_path, EXTRACT_COLUMNS)
        require_columns(raw_extract, ("paperid", "year"), extract_path)
    else:
        raw_extract = Corpus(spark, data_dir).extract()
    extract = papers.parse_year(raw_extract)
    folder = resolve_output_folder(spark, output_dir, "recent_papers")
    rows_before, end_year = extract.agg(count("*"), F.max("year")).first()
    start_year = None if end_year is None else end_year - years + 1
    recent_rows = (
        extract.limit(0) if end_year is None else filter_years(extract, start_year)
    )

    sorted_rows = recent_rows.orderBy("year", asc_nulls_last("paperid"), "row_order")
    if not has_explicit_row_order(raw_extract):
        recent_rows = recent_rows.drop("row_order")
        sorted_rows = sorted_rows.drop("row_order")
    write_task = partial(sink_csv, sorted_rows, f"{folder}/recent_papers.csv")
    rows_after, _ = run_in_parallel(spark, recent_rows.count, write_task)
    report = {
        "start_year": start_year,
        "end_year": end_year,
        "rows_before": rows_before,
        "rows_after": rows_after,
    }
    log.info("Recent papers: %s", report)
    sink_document(spark, report, f"{folder}/recent_papers_report.json")
    return recent_rows
