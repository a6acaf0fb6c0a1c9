"""Writers for tables, graphs and documents. All writers overwrite previous output.

Tables are directories written by the executors. A document is a single file built from an
aggregate. To prevent data loss, table writers reject paths that contain non-table files.
"""

import json
import re
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length, struct

from citeloom import storage
from citeloom.functions.records import EXPLICIT_NULLS, to_json_with_nulls
from citeloom.operators.graph import Graph
from citeloom.operators.packing import RENDERED_JSON_COLUMN, pack_records
from citeloom.operators.rows import sum_of, union_all
from citeloom.session import run_in_parallel, is_adaptive, job_settings
from citeloom.sources.readers import resolve_format

_MAX_JSON_ARRAY_BYTES = 16 * 2**20
_MAX_GRAPH_DOCUMENT_BYTES = 100 * 2**20
# Expected entries in a table directory: part files, numbered documents and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d+-.+|[a-z]+_\d+\.json|\w+=.*")


def sink_csv(frame: DataFrame, path: str, lone_null: str = "") -> None:
    """Write UTF-8 CSV with a header, escaping quotes by doubling them.

    Nulls are written as empty fields and empty strings as quoted empty fields. Single-column
    tables write nulls as `lone_null`, because readers would skip a blank line.
    """
    if len(frame.columns) == 1:
        value = coalesce(frame[0].cast("string"), lit(lone_null))
        frame = frame.select(value).toDF(*frame.columns)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _save(frame, path, "csv", header=True, escape='"', **whitespace_options)


def sink_jsonl(frame: DataFrame, path: str) -> None:
    """Write one JSON record per line, with explicit nulls for missing values."""
    if RENDERED_JSON_COLUMN in frame.columns:
        _save(frame.select(RENDERED_JSON_COLUMN), path, "text")
    else:
        _save(frame, path, "json", **EXPLICIT_NULLS)


def sink_json(frame: DataFrame, path: str) -> None:
    """Write size-limited files that each contain a JSON array of records."""
    sink_numbered_files(pack_records(frame, _MAX_JSON_ARRAY_BYTES), path, "records")


def sink_parquet(frame: DataFrame, path: str) -> None:
    """Write a Parquet table."""
    _save(frame, path, "parquet")


def sink_table(frame: DataFrame, path: str, file_format: str | None = None) -> None:
    """Write a table in `file_format`, or in the format inferred from the file extension."""
    sinks = {
        "csv": sink_csv,
        "json": sink_json,
        "jsonl": sink_jsonl,
        "parquet": sink_parquet,
    }
    sinks[resolve_format(path, file_format)](frame, path)


def sink_partitioned(frame: DataFrame, path: str, column: str) -> None:
    """Write Parquet partitioned by `column`, including a partition for nulls.

    Rebalancing limits the file count while still splitting skewed partitions across tasks.
    Without adaptive query execution, Spark ignores the hint and every task would write a file to
    every partition, so fall back to repartitioning, which sends each value to a single task.
    """
    aqe_enabled = is_adaptive(frame.sparkSession)
    balanced_df = (
        frame.hint("rebalance", column) if aqe_enabled else frame.repartition(column)
    )
    _save(
        balanced_df,
        path,
        "parquet",
        partitionBy=column,
        partitionOverwriteMode="static",
    )


def sink_numbered_files(documents: DataFrame, folder: str, stem: str) -> list[str]:
    """Write each row's text to `<stem>_<n>.json`, numbered from 1, and return the file names."""
    spark = documents.sparkSession
    _save(documents, folder, "text", maxRecordsPerFile=1)
    part_files = storage.list_names(spark, folder)
    # Only the first task writes a file when its partition is empty.
    if part_files and not storage.summary(spark, f"{folder}/{part_files[0]}").size:
        del part_files[0]
    new_names = {
        name: f"{stem}_{number}.json" for number, name in enumerate(part_files, start=1)
    }
    storage.rename_files(spark, folder, new_names)
    return list(new_names.values())


def sink_graph(
    graph: Graph, folder: str, formats: tuple[str, ...] = ("jsonl",)
) -> None:
    """Write a graph as `nodes.<format>` and `links.<format>` tables in each given format."""
    writes = (
        partial(sink_table, df, f"{folder}/{name}.{file_format}")
        for name, df in (("nodes", graph.nodes), ("links", graph.links))
        for file_format in formats
    )
    run_in_parallel(graph.nodes.sparkSession, *writes)


def sink_graph_document(
    graph: Graph, path: str, max_bytes: int = _MAX_GRAPH_DOCUMENT_BYTES, **fields: Any
) -> None:
    """Write a small graph as one node-link JSON document, preserving row order.

    Any extra `fields` precede the nodes and links. The size is checked against `max_bytes` before
    collecting, to reject graphs too large for a browser to load.
    """
    json_dfs = {
        name: df.select(to_json_with_nulls(struct("*")).alias("text"))
        for name, df in (("nodes", graph.nodes), ("links", graph.links))
    }
    size = sum_of(union_all(json_dfs.values()), octet_length("text"))
    if size > max_bytes:
        raise ValueError(
            f"{size} bytes are too many for one document; publish the graph in parts"
        )
    for name, df in json_dfs.items():
        fields[name] = [json.loads(row.text) for row in df.collect()]
    storage.write_text(
        graph.nodes.sparkSession, path, json.dumps(fields, ensure_ascii=False)
    )


def collect_as_document(aggregate_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row aggregate as a JSON-compatible dict, preserving field and key order."""
    (row,) = aggregate_df.select(to_json_with_nulls(struct("*"))).collect()
    return json.loads(row[0])


def sink_document(spark: SparkSession, document: dict | list, path: str) -> None:
    """Write a JSON document to a single file."""
    storage.write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )


def _save(frame: DataFrame, path: str, file_format: str, **options: Any) -> None:
    for name in storage.list_names(frame.sparkSession, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise ValueError(
                f"Writing to {path} would replace {name}, which is no earlier output"
            )
    with job_settings(frame.sparkSession):
        frame.write.save(path, file_format, "overwrite", **options)
