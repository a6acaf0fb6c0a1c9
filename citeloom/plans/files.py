"""Jobs for table format conversion, partitioning, and ingestion of user-supplied files."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from citeloom.operators import paper_files
from citeloom.scratch import materialize, resolve_output_folder
from citeloom.sources.corpus import Corpus, infer_source_format
from citeloom.sources.readers import load_table, load_table_with_schema
from citeloom.sources.writers import sink_parquet, sink_partitioned, sink_table


def convert_table_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    source_path: str | None = None,
    target_path: str | None = None,
    target_format: str | None = None,
    formats: tuple[str, ...] = ("csv", "jsonl"),
    output_dir: str | None = None,
) -> DataFrame:
    """Convert a source table through one or more formats and read back the final output.

    Reads all columns from `source_path` if given, otherwise the corpus `table` (default
    `author_papers`). If `target_path` is set, converts once to `target_format`, which defaults to
    the format inferred from the file extension. Otherwise converts through `formats` in order:
    each step reads the previous output and writes `<table>.<format>`, named after the source.
    Supported formats are `csv`, `json` (arrays of records), `jsonl` and `parquet`. CSV converts
    empty strings to null.
    """
    table = table or PurePosixPath(source_path or "author_papers").stem
    if source_path:
        df = load_table(
            spark, source_path, file_format=infer_source_format(source_path)
        )
    else:
        df = Corpus(spark, data_dir).read(table)
    if target_path:
        steps = [(target_path, target_format)]
    else:
        folder = resolve_output_folder(spark, output_dir, "converted")
        steps = [
            (f"{folder}/{table}.{file_format}", file_format) for file_format in formats
        ]
    if source_path and source_path.rstrip("/") in (
        path.rstrip("/") for path, _ in steps
    ):
        raise ValueError(f"The conversion would replace its source {source_path}")
    for path, file_format in steps:
        sink_table(df, path, file_format)
        df = load_table_with_schema(spark, path, df.schema, file_format)
    return df


def partition_papers_by_year(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated paper rows partitioned by year and read them back.

    Writes `papers_by_year.parquet/year=<year>`, enabling partition pruning on year filters.
    """
    papers = Corpus(spark, data_dir).read("papers").distinct()
    path = f"{resolve_output_folder(spark, output_dir, 'papers_by_year')}/papers_by_year.parquet"
    sink_partitioned(papers, path, "year")
    return load_table_with_schema(spark, path, papers.schema)


def validate_paper_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each paper file's type and columns.

    Writes rejected files, with their contents and rejection reason, to `quarantine.parquet`.
    """
    inspected = paper_files.inspect_files(Corpus(spark, data_dir).read("paper_files"))
    is_rejected = col("status") != "ok"
    report_columns = ("file_id", "status", "record_count", "has_paperid")
    rejected_text = when(is_rejected, col("file_text")).alias("file_text")
    validated = materialize(
        inspected.select(*report_columns, "file_name", rejected_text)
    )
    quarantine = validated.filter(is_rejected).select(
        "file_id", "file_name", "file_text", "status"
    )
    sink_parquet(
        quarantine,
        f"{resolve_output_folder(spark, output_dir, 'file_check')}/quarantine.parquet",
    )
    return validated.select(*report_columns)


def load_paper_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load paper files of mixed formats and header styles into one typed table.

    Skips invalid files and writes the result to `paper_records.parquet`.
    """
    inspected = paper_files.inspect_files(Corpus(spark, data_dir).read("paper_files"))
    records = paper_files.clean_records(
        materialize(inspected.drop("file_name", "file_text"))
    )
    path = f"{resolve_output_folder(spark, output_dir, 'paper_records')}/paper_records.parquet"
    sink_parquet(records, path)
    return load_table_with_schema(spark, path, records.schema)
