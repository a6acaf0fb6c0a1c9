"""Validate and load small paper files whose full text is stored in a column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    create_map,
    flatten,
    forall,
    get,
    isnotnull,
    lit,
    lower,
    map_keys,
    map_values,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from citeloom.functions import text
from citeloom.functions.records import parse_json
from citeloom.operators.papers import dedup_keep_first, parse_extract
from citeloom.operators.rows import drop_null_rows
from citeloom.schemas import SUFFIX_FORMATS

_RECORD_SCHEMA = "map<string, string>"
_TEXT_FORMATS = {
    suffix: fmt for suffix, fmt in SUFFIX_FORMATS.items() if fmt != "parquet"
}


def inspect_files(files: DataFrame) -> DataFrame:
    """Split each file into records and add its `status`, `record_count` and `has_paperid`.

    The status is the first match among `unsupported_type`, `unreadable`, `missing_columns` and
    `ok`. Malformed content never raises an error. Records are stored in `csv_rows` or `json_rows`.
    """
    content = text.strip_byte_order_mark(col("file_text"))
    suffix = lower(regexp_extract("file_name", r"\.[^.]*\z", 0))
    format_map = create_map(
        *(lit(part) for entry in _TEXT_FORMATS.items() for part in entry)
    )
    is_csv = col("format") == "csv"
    json_rows = when(
        col("format") == "json", parse_json(content, f"array<{_RECORD_SCHEMA}>")
    ).when(
        col("format") == "jsonl",
        transform(text.lines(content), lambda line: parse_json(line, _RECORD_SCHEMA)),
    )
    # Rebalance first: input splits are few and uneven, and parsing costs far more than the shuffle.
    rebalanced = files.hint("rebalance", "file_id")
    parsed = rebalanced.withColumn(
        "format", try_element_at(format_map, suffix)
    ).withColumns(
        {
            "csv_rows": when(is_csv, text.split_csv_records(content)),
            "json_rows": json_rows,
        }
    )

    json_keys = array_distinct(flatten(transform("json_rows", map_keys)))
    column_names = when(is_csv, text.csv_cells(get("csv_rows", 0))).otherwise(json_keys)
    normalized = parsed.withColumn(
        "columns", transform(column_names, text.normalize_name)
    )

    is_valid_json = coalesce(forall("json_rows", isnotnull), lit(False))
    has_required_cols = array_contains("columns", "year") & array_contains(
        "columns", "patent_count"
    )
    status = (
        when(col("format").isNull(), "unsupported_type")
        .when(~text.has_content(content) | ~(is_csv | is_valid_json), "unreadable")
        .when(~has_required_cols, "missing_columns")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    record_count = when(is_csv, size("csv_rows") - 1).otherwise(size("json_rows"))
    return normalized.withColumn("status", status).withColumns(
        {
            "record_count": when(is_ok, record_count.cast("bigint")),
            "has_paperid": when(is_ok, array_contains("columns", "paperid")),
        }
    )


def clean_records(inspected_files: DataFrame) -> DataFrame:
    """Return typed records with a non-null year from valid files, each with its `record_no`.

    Files with a paperid column are deduplicated to the first record per paper, treating null and
    empty ids as one paper. Files without that column are not deduplicated.
    """
    records = drop_null_rows(
        parse_extract(_raw_records(inspected_files)), "year"
    ).withColumns(
        {
            "paperid": nullif("paperid", lit("")),
            "stand_in_id": when(~col("has_paperid"), col("record_no")),
        }
    )
    deduped = dedup_keep_first(
        records, "file_id", "paperid", "stand_in_id", order="record_no"
    )
    return deduped.select("file_id", "record_no", "paperid", "year", "patent_count")


def _raw_records(inspected_files: DataFrame) -> DataFrame:
    data_rows = F.slice("csv_rows", 2, size("csv_rows"))
    csv_records = transform(
        data_rows, lambda row: _record_struct(col("columns"), text.csv_cells(row))
    )
    json_records = transform(
        "json_rows",
        lambda row: _record_struct(
            transform(map_keys(row), text.normalize_name), map_values(row)
        ),
    )
    records = inspected_files.filter(col("status") == "ok").select(
        "file_id",
        "has_paperid",
        posexplode(coalesce(csv_records, json_records)).alias("place", "record"),
    )
    value_cols = (
        get(
            "record.cells", (array_position("record.names", name) - 1).cast("int")
        ).alias(name)
        for name in ("paperid", "year", "patent_count")
    )
    return records.select(
        "file_id", "has_paperid", (col("place") + 1).alias("record_no"), *value_cols
    )


def _record_struct(names: Column, values: Column) -> Column:
    return struct(names.alias("names"), values.alias("cells"))
