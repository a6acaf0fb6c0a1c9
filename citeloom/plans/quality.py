"""Data quality reports for the source tables."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from citeloom.functions.records import to_json_with_nulls
from citeloom.operators import papers, quality
from citeloom.operators.rows import (
    distinct_non_null,
    drop_null_rows,
    repeat_rows,
    union_all,
)
from citeloom.scratch import materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.writers import sink_document, sink_parquet

# Export metadata columns, ignored when detecting duplicate rows.
_EXPORT_MARKS = ("row_order", "exported_at")

# Maps each parent (table, column) to the foreign keys that reference it.
_FOREIGN_KEYS = {
    ("papers", "paperid"): [
        ("paperrefs", "citing_paperid"),
        ("paperrefs", "cited_paperid"),
        ("paperfields", "paperid"),
        ("author_papers", "paperid"),
        ("paper_author_affiliation", "paperid"),
        ("selected_papers", "paperid"),
    ],
    ("affiliations", "institution_id"): [("paper_author_affiliation", "institutionid")],
}


def source_table_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile the tables with a year column: row counts, duplicates, missing years and year range.

    Writes each table's column names and five sample rows to `previews.json`.
    """
    corpus = Corpus(spark, data_dir)
    tables = {
        name: corpus.read(name) for name in ("papers", "paperrefs", "paper_extract")
    }
    previews = run_in_parallel(
        spark, *(partial(_preview_table, table) for table in tables.values())
    )
    folder = resolve_output_folder(spark, output_dir, "summary")
    sink_document(spark, dict(zip(tables, previews)), f"{folder}/previews.json")
    summaries = {
        name: quality.table_summary(tables[name].drop(*_EXPORT_MARKS))
        for name in tables
    }
    return union_all(
        summary.select(lit(name).alias("table_name"), "*")
        for name, summary in summaries.items()
    )


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys that cohort and network joins would silently drop."""
    corpus = Corpus(spark, data_dir)
    return union_all(
        quality.audit_foreign_keys(
            {child: corpus.read(*child) for child in children}, corpus.read(*parent)
        )
        for parent, children in _FOREIGN_KEYS.items()
    )


def validate_references(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate references against the papers table and return row counts by status.

    Writes valid rows to `references.parquet` and all other rows, with their status, to
    `quarantine.parquet`.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "references")
    references = corpus.read("paperrefs")
    paper_years = corpus.read("papers", "paperid", "year")
    classified = materialize(quality.classify_references(references, paper_years))
    is_valid = col("status") == "ok"
    valid_references = classified.filter(is_valid).select(*references.columns)
    quarantine = repeat_rows(classified.filter(~is_valid), "copies")
    run_in_parallel(
        spark,
        partial(sink_parquet, valid_references, f"{folder}/references.parquet"),
        partial(sink_parquet, quarantine, f"{folder}/quarantine.parquet"),
    )
    return classified.groupBy("status").agg(F.sum("copies").alias("row_count"))


def duplicate_paper_conflicts(
    spark: SparkSession, data_dir: str, *, extract_path: str | None = None
) -> DataFrame:
    """Find papers for which the three deduplication rules give conflicting results.

    The timeline uses a paper's first row, the dashboard its first row with a non-null year, and the
    patent ranking its maximum count. These papers explain why the three charts' totals differ.
    """
    extract = Corpus(spark, data_dir).extract(
        extract_path, ("paperid", "year", "patent_count")
    )
    dated_row_order = when(isnotnull("year"), col("row_order"))
    dedup_results = (
        drop_null_rows(papers.parse_extract(extract), "paperid")
        .groupBy("paperid")
        .agg(
            count("*").alias("row_count"),
            min_by("year", "row_order").alias("first_row_year"),
            min_by("year", dated_row_order).alias("merged_year"),
            min_by("patent_count", dated_row_order).alias("dashboard_patent_count"),
            F.max("patent_count").alias("merged_patent_count"),
        )
    )
    counts_differ = col("dashboard_patent_count") != col("merged_patent_count")
    return dedup_results.filter(
        isnotnull("merged_year") & (isnull("first_row_year") | counts_differ)
    )


def author_name_variants(
    spark: SparkSession, data_dir: str, *, authorships_path: str | None = None
) -> DataFrame:
    """Find authors with multiple display names and select the name used on the most papers."""
    authorships = distinct_non_null(
        Corpus(spark, data_dir).authorships(authorships_path)
    )
    variant_counts = authorships.groupBy("authorid", "display_name").agg(
        count("*").alias("papers")
    )
    name_stats = variant_counts.groupBy("authorid").agg(
        count("*").alias("name_count"),
        F.min(struct(-col("papers"), "display_name")).display_name.alias(
            "preferred_name"
        ),
        F.max("papers").alias("preferred_paper_count"),
    )
    paper_counts = authorships.groupBy("authorid").agg(
        count_distinct("paperid").alias("paper_count")
    )
    return (
        name_stats.filter(col("name_count") > 1)
        .join(paper_counts, "authorid")
        .select(
            "authorid",
            "name_count",
            "paper_count",
            "preferred_name",
            "preferred_paper_count",
        )
    )


def _preview_table(table: DataFrame) -> dict[str, list]:
    records = (
        quality.preview_rows(table).select(to_json_with_nulls(struct("*"))).collect()
    )
    return {
        "columns": table.columns,
        "rows": [json.loads(record) for (record,) in records],
    }
