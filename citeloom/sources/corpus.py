"""Access to the source tables of a corpus."""

import json
from collections.abc import Collection
from functools import lru_cache
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom import storage
from citeloom.schemas import (
    EXTRACT_COLUMNS,
    TABLES,
    conform_to_schema,
    normalize_headers,
    get_schema,
)
from citeloom.session import tune_shuffle_partitions, reset_shuffle_partitions
from citeloom.sources.readers import (
    ID_LIST_NULL,
    UNUSED_NULL_SENTINEL,
    resolve_format,
    load_ordered_table,
    load_table,
    scan_csv,
    scan_parquet,
)


class Corpus:
    """Typed access to the source tables for a single job.

    `location` is either a folder of `<table>.parquet` datasets or a `.json` manifest mapping table
    names to paths in any supported format. Paths without a suffix are read as Parquet.

    A missing table raises `FileNotFoundError` and a missing column raises `MissingColumnsError`
    when the table is opened, before any rows are read. Extra columns are allowed.

    `new_job` resets shuffle partition tuning. Pass `False` for a step within a job to keep the
    current partition count.
    """

    def __init__(self, spark: SparkSession, location: str, *, new_job: bool = True):
        if new_job:
            reset_shuffle_partitions(spark)
        self.spark = spark
        self.location = location.rstrip("/")
        is_manifest = self.location.endswith(".json")
        self._paths = (
            json.loads(storage.read_text(spark, location)) if is_manifest else None
        )
        self._scans: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        if self._paths is None:
            return f"{self.location}/{table}.parquet"
        if table not in self._paths:
            raise FileNotFoundError(f"{self.location} names no path for {table}")
        return self._paths[table]

    def scan(self, table: str, path: str | None = None) -> DataFrame:
        """Read all columns with their stored types, from `path` if given or from the corpus."""
        path = path or self.path(table)
        if path not in self._scans:
            summary = storage.summary(self.spark, path)
            file_format = infer_source_format(path)
            tune_shuffle_partitions(self.spark, summary.size)
            if file_format == "parquet":
                stored_schema = _read_cached_schema(self.spark, path, summary)
                df = self.spark.read.schema(stored_schema).parquet(path)
            elif file_format == "csv":
                # Empty names and IDs are valid values and must not become null between jobs.
                null_mark = (
                    ID_LIST_NULL if table == "selected_papers" else UNUSED_NULL_SENTINEL
                )
                df = scan_csv(self.spark, path, null_mark=null_mark)
            else:
                df = load_table(self.spark, path)
            self._scans[path] = normalize_headers(df, TABLES.get(table, ()))
        return self._scans[path]

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (default: all declared columns), cast to their declared types."""
        return conform_to_schema(
            self.scan(table), get_schema(table, *columns), self.path(table)
        )

    def flagged_papers(self, *columns: str) -> DataFrame:
        """Read `paperid`, `is_retracted` and the given columns from `papers`."""
        return self.read("papers", "paperid", "is_retracted", *columns)

    def paper_institutions(self) -> DataFrame:
        """Read `paperid` and `institutionid` from `paper_author_affiliation`."""
        return self.read("paper_author_affiliation", "paperid", "institutionid")

    def citation_ends(self) -> DataFrame:
        """Read `citing_paperid` and `cited_paperid` from `paperrefs`."""
        return self.read("paperrefs", "citing_paperid", "cited_paperid")

    def cohort_ids(self, path: str | None = None) -> DataFrame:
        """Read paper IDs from `path`, defaulting to the `selected_papers` table."""
        return self._saved_or_source("selected_papers", path)

    def authorships(self, path: str | None = None) -> DataFrame:
        """Read authorships with display names from `path`, defaulting to `author_papers`."""
        return self._saved_or_source("author_papers", path)

    def extract(
        self,
        path: str | None = None,
        columns: Collection[str] = EXTRACT_COLUMNS,
        optional: Collection[str] = (),
    ) -> DataFrame:
        """Read a paper extract with its `row_order` from `path`, defaulting to `paper_extract`."""
        if path is None:
            return self.read("paper_extract", "row_order", *columns)
        df = load_ordered_table(self.spark, path, columns)
        tune_shuffle_partitions(self.spark, storage.summary(self.spark, path).size)
        selected_columns = (
            name for name in columns if name in df.columns or name not in optional
        )
        order_schema = {"row_order": dict(df.dtypes)["row_order"]}
        return conform_to_schema(
            df, {**order_schema, **get_schema("paper_extract", *selected_columns)}, path
        )

    def _saved_or_source(self, table: str, path: str | None) -> DataFrame:
        return conform_to_schema(
            self.scan(table, path), get_schema(table), path or self.path(table)
        )


def infer_source_format(path: str) -> str:
    """Infer the file format from the path suffix, defaulting to Parquet if there is none."""
    return resolve_format(path) if PurePosixPath(path).suffix else "parquet"


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, path: str, _version: storage.PathSummary
) -> StructType:
    """Read a Parquet schema, cached per table version because inference triggers a Spark job."""
    return scan_parquet(spark, path).schema
