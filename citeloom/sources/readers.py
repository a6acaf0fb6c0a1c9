"""Readers for Parquet, CSV, JSON arrays and JSON Lines. Paths may be files or directories."""

from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from citeloom.schemas import (
    SUFFIX_FORMATS,
    Schema,
    conform_to_schema,
    normalize_headers,
)

# Spark data source and options per format. CSV has a header and escapes quotes by doubling them.
_READERS = {
    "csv": ("csv", {"header": True, "escape": '"'}),
    "json": ("json", {"mode": "FAILFAST", "multiLine": True}),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "parquet": ("parquet", {}),
}

# Set to false if no CSV value contains a newline, so Spark can split large files across tasks.
CSV_MULTILINE_KEY = "spark.citeloom.csv.lineBreaksInValues"

# Spark reads fields equal to `nullValue` as null. This noncharacter never matches real text.
UNUSED_NULL_SENTINEL = "\uffff"
# Null marker for ID lists, where an empty field would be a blank line that readers skip.
ID_LIST_NULL = r"\N"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table. The path does not need a file extension."""
    return _load(_create_reader(spark, "parquet"), path)


def scan_csv(
    spark: SparkSession, path: str, *, infer_types: bool = False, null_mark: str = ""
) -> DataFrame:
    """Read a CSV table, preserving whitespace and newlines in values.

    Columns are strings unless `infer_types` is set, so IDs keep their leading zeros. By default,
    only empty fields are null, not tokens like `NA`. With a custom `null_mark`, a quoted empty
    field is read as an empty string.
    """
    return _load(
        _create_reader(spark, "csv").options(
            inferSchema=infer_types, nullValue=null_mark
        ),
        path,
    )


def scan_documents(
    spark: SparkSession, paths: str | list[str], schema: str
) -> DataFrame:
    """Read nested JSON documents with the given schema, one document and row per file."""
    return _load(_create_reader(spark, "json").schema(schema), paths)


def resolve_format(path: str, file_format: str | None = None) -> str:
    """Return `file_format` if given, or infer it from the file extension (case-insensitive)."""
    resolved_format = file_format or SUFFIX_FORMATS.get(
        PurePosixPath(path).suffix.lower()
    )
    if resolved_format not in _READERS:
        raise ValueError(
            f"Unsupported file type for {path}; use one of {', '.join(_READERS)}"
        )
    return resolved_format


def load_table(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Load a table in any supported format and conform it to `schema`, if given.

    Column names are matched ignoring case and surrounding whitespace.
    """
    df = _load(_create_reader(spark, resolve_format(path, file_format)), path)
    return (
        conform_to_schema(normalize_headers(df, schema), schema, path) if schema else df
    )


def load_table_with_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str | None = None
) -> DataFrame:
    """Load a table known to have been written with `schema`, skipping schema inference."""
    file_format = resolve_format(path, file_format)
    reader = _create_reader(spark, file_format).option(
        "multiLine", file_format != "jsonl"
    )
    return _load(reader.schema(schema), path).select(*schema.names)


def load_ordered_table(
    spark: SparkSession, path: str, known_columns: Iterable[str]
) -> DataFrame:
    """Load a table with `known_columns` headers normalized and a `row_order` for keep-first rules.

    Use the existing `row_order` column if present. Otherwise derive it from the file name and
    position in the file, independent of how Spark splits the input.
    """
    df = normalize_headers(load_table(spark, path), [*known_columns, "row_order"])
    if "row_order" in df.columns:
        return df.withColumn("row_order", col("row_order").cast("bigint"))
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn("row_order", position)


def has_explicit_row_order(df: DataFrame) -> bool:
    """Return whether `row_order` came from the source data rather than `load_ordered_table`."""
    return not isinstance(df.schema["row_order"].dataType, StructType)


def _create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    source, options = _READERS[file_format]
    if file_format == "csv":
        options = options | {"multiLine": spark.conf.get(CSV_MULTILINE_KEY, "true")}
    return spark.read.format(source).options(**options)


def _load(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            missing_path = error.getMessageParameters()["path"]
            raise FileNotFoundError(f"Input does not exist: {missing_path}") from None
        raise
