"""Dashboard jobs: paper timelines and patent histograms that can be filtered by year."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when

from citeloom import defaults, storage
from citeloom.operators import histograms, stored_aggregates
from citeloom.operators.joins import left_or_inner_lookup_join, salted_join
from citeloom.operators.papers import (
    dashboard_papers,
    first_dated_rows,
    merge_duplicates,
    parse_extract,
)
from citeloom.operators.rows import distinct_non_null, filter_years
from citeloom.scratch import materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources import documents
from citeloom.sources.corpus import Corpus
from citeloom.sources.writers import (
    collect_as_document,
    sink_csv,
    sink_document,
    sink_jsonl,
)

log = logging.getLogger(__name__)

_CHART_COLUMNS = ("paperid", "year", "patent_count")


def dashboard_from_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
    title: str = defaults.DASHBOARD_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Turn a dirty paper table into `dashboard.json`, and return its histogram cells.

    The table needs `year` and `patent_count`, in any case and padding. If it has `paperid`, each
    paper counts once, by its first row with a year. The year bounds apply after that.
    """
    cells = _build_extract_histogram(
        Corpus(spark, data_dir), extract_path, start_year, end_year
    )
    folder = resolve_output_folder(spark, output_dir, "dashboard")
    dashboard = documents.write_dashboard(cells, folder, title)
    log.info("Available years: %s", documents.available_years(dashboard))
    return cells.withColumn("year_paper_count", histograms.paper_total("year"))


def dashboard_with_stored_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    start_year: int | None = defaults.PUBLISHED_START,
    end_year: int | None = defaults.PUBLISHED_END,
    timeline_path: str | None = None,
    distribution_path: str | None = None,
    title: str = defaults.DASHBOARD_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a `dashboard.json` that embeds a stored timeline and a stored global histogram.

    The stored documents are the files named, or else the first filled pair in `stored_aggregates`.
    They are embedded whole and ignore the year bounds. Returns the entries of all three sections.
    """
    corpus = Corpus(spark, data_dir)
    cells, aggregate = run_in_parallel(
        spark,
        partial(_build_extract_histogram, corpus, extract_path, start_year, end_year),
        partial(_load_first_aggregate, corpus, timeline_path, distribution_path),
    )
    json_row = aggregate.select("timeline_json", "distribution_json").first()
    embedded_documents = {
        key: json.loads(json_text)
        for key, json_text in zip(("timeline", "globalPatentHistogram"), json_row)
        if json_text is not None
    }
    folder = resolve_output_folder(spark, output_dir, "dashboard")
    documents.write_dashboard(cells, folder, title, **embedded_documents)

    yearly_entries = cells.select(
        lit("by_year").alias("section"),
        row_number().over(Window.orderBy("year", "patent_count")).alias("entry_no"),
        "*",
    )
    is_timeline = col("section") == "timeline"
    stored_entries = stored_aggregates.explode_sections(aggregate).select(
        when(is_timeline, "timeline").otherwise("global").alias("section"),
        "entry_no",
        when(is_timeline, col("bin_value").try_cast("int")).alias("year"),
        when(~is_timeline, col("bin_value")).alias("patent_count"),
        "paper_count",
    )
    return yearly_entries.unionByName(stored_entries)


def dashboard_from_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline_path: str | None = None,
    distribution_path: str | None = None,
    title: str = defaults.DASHBOARD_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each stored timeline with its patent distribution into one dashboard document.

    Reads the two given files, defaulting to every row of `stored_aggregates`. Writes one document
    per line to `dashboards.jsonl` and the ids of invalid rows to `unusable_aggregates.csv`. If both
    files are given and valid, also writes `dashboard.json`. Returns the entries of the valid rows.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "dashboards")
    parsed = materialize(
        _load_parsed_aggregates(corpus, timeline_path, distribution_path)
        .withColumn("timeline", stored_aggregates.sort_by_year(col("timeline")))
        .drop("timeline_json", "distribution_json")
    )
    valid_aggregates = parsed.filter("is_usable")
    metadata = struct(
        "aggregate_id",
        lit(title).alias("title"),
        lit("Papers per year, and all papers by patent citations.").alias(
            "description"
        ),
        lit("The histogram covers all years, whichever is selected.").alias(
            "interaction_note"
        ),
        "total_unique_papers",
    )
    dashboards = valid_aggregates.select(
        metadata.alias("metadata"),
        "timeline",
        col("histogram").alias("defaultPatentHistogram"),
    )
    invalid_ids = parsed.filter(~col("is_usable")).select("aggregate_id")
    run_in_parallel(
        spark,
        partial(sink_jsonl, dashboards, f"{folder}/dashboards.jsonl"),
        partial(sink_csv, invalid_ids, f"{folder}/unusable_aggregates.csv"),
    )
    if timeline_path and distribution_path and not valid_aggregates.isEmpty():
        sink_document(
            spark, collect_as_document(dashboards), f"{folder}/dashboard.json"
        )
    entries = stored_aggregates.explode_sections(
        valid_aggregates, "aggregate_id", "total_unique_papers"
    )
    return entries.select(
        "aggregate_id",
        "section",
        "entry_no",
        "bin_value",
        "paper_count",
        "total_unique_papers",
    )


def yearly_histogram_document(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    title: str = defaults.YEARLY_HISTOGRAMS_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build per-year patent histograms of deduplicated papers, with the total and year range.

    Writes `patent_histogram_by_year.json`.
    """
    corpus = Corpus(spark, data_dir)
    unique_papers = merge_duplicates(
        parse_extract(corpus.extract(extract_path, _CHART_COLUMNS))
    )
    cells = documents.materialize_cells(histograms.histogram_cells(unique_papers))
    folder = resolve_output_folder(spark, output_dir, "histograms")
    source_file = extract_path or corpus.path("paper_extract")
    documents.write_yearly_histograms(cells, folder, title, source_file)
    return cells.withColumns(
        {
            "total_unique_papers": histograms.paper_total(),
            "start_year": F.min("year").over(Window.partitionBy()),
            "end_year": F.max("year").over(Window.partitionBy()),
        }
    )


def all_cohort_timelines(
    spark: SparkSession, data_dir: str, *, since_year: int = defaults.LONG_EXTRACT_SINCE
) -> DataFrame:
    """Count unretracted papers by institution, field and year."""
    corpus = Corpus(spark, data_dir)
    papers = dashboard_papers(corpus.flagged_papers("year", "patent_count"), since_year)
    institution_papers = left_or_inner_lookup_join(
        distinct_non_null(corpus.paper_institutions()), papers, "paperid"
    )
    paper_fields = distinct_non_null(corpus.read("paperfields"))
    cohort_papers = salted_join(
        materialize(institution_papers), paper_fields, "paperid"
    )
    return histograms.count_papers(cohort_papers, "institutionid", "fieldid", "year")


def all_institution_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    since_year: int = defaults.LONG_EXTRACT_SINCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a dashboard for every institution in one run and return all histogram cells.

    Writes `institution_dashboards.jsonl`, with one line per institution.
    """
    corpus = Corpus(spark, data_dir)
    papers = dashboard_papers(corpus.flagged_papers("year", "patent_count"), since_year)
    institution_papers = left_or_inner_lookup_join(
        distinct_non_null(corpus.paper_institutions()), papers, "paperid"
    )
    cells = materialize(histograms.histogram_cells(institution_papers, "institutionid"))
    path = f"{resolve_output_folder(spark, output_dir, 'dashboards')}/institution_dashboards.jsonl"
    sink_jsonl(histograms.nest_dashboard(cells, "institutionid"), path)
    return histograms.with_totals(cells, "institutionid")


def _build_extract_histogram(
    corpus: Corpus, path: str | None, start: int | None, end: int | None
) -> DataFrame:
    papers = first_dated_rows(
        corpus.extract(path, _CHART_COLUMNS, optional=["paperid"])
    )
    return documents.materialize_cells(
        histograms.histogram_cells(filter_years(papers, start, end))
    )


def _load_parsed_aggregates(
    corpus: Corpus, timeline: str | None, distribution: str | None
) -> DataFrame:
    if not (timeline or distribution):
        raw_aggregates = corpus.read("stored_aggregates").hint(
            "rebalance", "aggregate_id"
        )
        return stored_aggregates.parse_aggregates(raw_aggregates)
    paths = {"timeline_json": timeline, "distribution_json": distribution}
    json_columns = {
        name: lit(path and storage.read_text(corpus.spark, path)).cast("string")
        for name, path in paths.items()
    }
    single_row_df = (
        corpus.spark.range(1, 2, numPartitions=1)
        .toDF("aggregate_id")
        .withColumns(json_columns)
    )
    return stored_aggregates.parse_aggregates(single_row_df)


def _load_first_aggregate(
    corpus: Corpus, timeline: str | None, distribution: str | None
) -> DataFrame:
    parsed = _load_parsed_aggregates(corpus, timeline, distribution)
    if timeline or distribution:
        return parsed
    return materialize(stored_aggregates.first_non_empty_aggregate(parsed))
