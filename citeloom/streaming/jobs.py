"""Streaming job entry points.

Each job ingests the Parquet files added to `<feed_dir>/<table>` since its last run, updates its
tables in `output_dir`, and returns the current result. Rerun it with the same directories to
resume, including after a crash. Without `feed_dir`, the corpus tables are replayed. An output
directory initialized with different arguments or sources is rejected. An empty feed yields no rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    unix_seconds,
    xxhash64,
)

from citeloom import defaults, storage
from citeloom.functions.numbers import coerce_number
from citeloom.operators import citations, papers
from citeloom.operators.rows import drop_null_rows, union_all
from citeloom.schemas import EXTRACT_COLUMNS
from citeloom.scratch import materialize, resolve_output_folder, release
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.stages import pin_settings
from citeloom.sources.writers import sink_parquet
from citeloom.streaming.feeds import process_available_batches, open_feed, upsert_stream
from citeloom.streaming.incremental import (
    IncrementalCoauthorLinks,
    IncrementalDashboard,
    IncrementalDegrees,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def stream_unique_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming extract rows and upsert the merged papers into `unique_papers`."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_papers")
    pin_settings(spark, folder, job="live_papers")
    extract_df = open_feed(
        corpus, feed_dir, folder, "paper_extract", "row_order", *EXTRACT_COLUMNS
    )
    merged_df = papers.merge_duplicates(papers.parse_extract(extract_df))
    return upsert_stream(merged_df, folder, "unique_papers", "paperid")


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep `dashboard.json` and its histogram cells current as extract rows arrive."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_dashboard")
    pin_settings(spark, folder, job="live_dashboard")
    columns = ("row_order", "paperid", "year", "patent_count")
    dashboard = IncrementalDashboard(spark, folder)
    process_available_batches(
        open_feed(corpus, feed_dir, folder, "paper_extract", *columns),
        folder,
        dashboard.add,
    )
    return dashboard.cells.read()


def stream_cohort_members(
    spark: SparkSession,
    data_dir: str,
    *,
    institution_id: str = defaults.INSTITUTION_ID,
    field_id: str = defaults.FIELD_ID,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a paper to `cohort.parquet` once matching affiliation and field rows have arrived."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_cohort")
    pin_settings(
        spark,
        folder,
        job="live_cohort",
        institution_id=institution_id,
        field_id=field_id,
    )
    cohort_path = f"{folder}/cohort.parquet"

    def open_filtered_feed(table: str, column: str, value: str) -> DataFrame:
        df = open_feed(corpus, feed_dir, folder, table, "paperid", column)
        return df.filter(col(column) == value).select(
            "paperid", lit(column).alias("kind")
        )

    feeds = run_in_parallel(
        spark,
        partial(
            open_filtered_feed,
            "paper_author_affiliation",
            "institutionid",
            institution_id,
        ),
        partial(open_filtered_feed, "paperfields", "fieldid", field_id),
    )
    # Each (paperid, kind) pair is emitted once, so a paper's count reaches 2 in exactly one batch.
    match_counts_df = (
        drop_null_rows(union_all(feeds)).dropDuplicates().groupBy("paperid").count()
    )
    members_df = match_counts_df.filter(col("count") == 2).select("paperid")
    process_available_batches(
        members_df,
        folder,
        lambda df, batch_id: sink_parquet(df, f"{cohort_path}/batch={batch_id}"),
    )
    existing_paths = [cohort_path] if storage.exists(spark, cohort_path) else []
    return (
        spark.read.schema(members_df.schema).parquet(*existing_paths).select("paperid")
    )


def stream_citation_degrees(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the `degrees` table of a cohort's citation network as references arrive."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_degrees")
    papers_df = corpus.read("papers", "paperid", "year")
    ids_df = corpus.cohort_ids(ids_path)
    columns = ("citing_paperid", "cited_paperid", "year")
    nodes_df, references_df = run_in_parallel(
        spark,
        partial(
            materialize, citations.cohort_nodes(papers_df, ids_df, start_year, end_year)
        ),
        partial(open_feed, corpus, feed_dir, folder, "paperrefs", *columns),
    )
    cohort_hash = nodes_df.select(bit_xor(xxhash64("id"))).first()[0]
    pin_settings(
        spark,
        folder,
        job="live_degrees",
        years=[start_year, end_year],
        cohort=cohort_hash,
    )
    network = IncrementalDegrees(nodes_df, start_year, end_year, folder)
    process_available_batches(references_df, folder, network.add)
    release(nodes_df)
    return network.degrees.read()


def stream_coauthor_links(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the `links` table of weighted coauthor pairs as authorship rows arrive."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_coauthors")
    pin_settings(spark, folder, job="live_coauthors", max_authors=max_authors)
    network = IncrementalCoauthorLinks(spark, folder, max_authors)
    process_available_batches(
        open_feed(corpus, feed_dir, folder, "author_papers"), folder, network.add
    )
    return network.links.read()


def stream_extract_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the `daily_quality` table with counts of invalid extract rows per UTC export date."""
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live_quality")
    pin_settings(spark, folder, job="live_quality")
    columns = ("exported_at", "paperid", "year", "patent_count")
    extract_df = open_feed(corpus, feed_dir, folder, "paper_extract", *columns)
    days_since_epoch = floor(unix_seconds("exported_at") / _SECONDS_PER_DAY).cast("int")
    metrics_df = extract_df.groupBy(
        date_from_unix_date(days_since_epoch).alias("export_day")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("paperid")).alias("missing_id_count"),
        count_if(coerce_number(col("year")).isNull()).alias("bad_year_count"),
        count_if(coerce_number(col("patent_count")).isNull()).alias("bad_patent_count"),
    )
    return upsert_stream(metrics_df, folder, "daily_quality", "export_day")
