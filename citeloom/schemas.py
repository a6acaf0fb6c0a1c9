"""Input table schemas, schema validation and supported file formats."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from citeloom.functions.numbers import truncate_int

Schema = Mapping[str, str]

TABLES: Mapping[str, Schema] = {
    "affiliations": {
        "institution_id": "string",
        "display_name": "string",
        "ror": "string",
        "homepage_url": "string",
        "country_code": "string",
        "type": "string",
        "h_index": "double",
        "productivity": "double",
        "avg_c10": "double",
        "avg_logc10": "double",
    },
    "papers": {
        "paperid": "string",
        "year": "int",
        "date": "date",
        "cited_by_count": "bigint",
        "reference_count": "bigint",
        "citation_count": "bigint",
        "patent_count": "bigint",
        "doctype": "string",
        "is_retracted": "boolean",
        "team_size": "bigint",
        "institution_count": "bigint",
    },
    "paper_author_affiliation": {
        "paperid": "string",
        "institutionid": "string",
        "authorid": "string",
        "raw_affiliation": "string",
    },
    "paperfields": {"paperid": "string", "fieldid": "string"},
    "paperrefs": {
        "citing_paperid": "string",
        "cited_paperid": "string",
        "year": "int",
        "ref_year": "int",
        "year_diff": "int",
    },
    "author_papers": {
        "authorid": "string",
        "display_name": "string",
        "paperid": "string",
    },
    "selected_papers": {"paperid": "string"},
    "paper_extract": {
        "row_order": "bigint",
        "paperid": "string",
        "year": "string",
        "date": "date",
        "cited_by_count": "bigint",
        "reference_count": "bigint",
        "citation_count": "bigint",
        "patent_count": "string",
        "exported_at": "timestamp",
    },
    "paper_files": {"file_id": "bigint", "file_name": "string", "file_text": "string"},
    "stored_aggregates": {
        "aggregate_id": "bigint",
        "timeline_json": "string",
        "distribution_json": "string",
    },
    "graph_requests": {
        "request_id": "bigint",
        "kind": "string",
        "node_id": "string",
        "start_year": "int",
        "end_year": "int",
    },
}

COUNT_COLUMNS = ("cited_by_count", "reference_count", "citation_count", "patent_count")
EXTRACT_COLUMNS = ("paperid", "year", "date", *COUNT_COLUMNS)

# Supported file suffixes and their formats.
SUFFIX_FORMATS = {
    ".csv": "csv",
    ".json": "json",
    ".js": "json",
    ".jsonl": "jsonl",
    ".parquet": "parquet",
    ".pq": "parquet",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def get_schema(table: str, *columns: str) -> Schema:
    """Return the declared types of the given columns, or of all columns if none are given."""
    schema = TABLES[table]
    return {name: schema[name] for name in columns or schema}


def normalize_headers(df: DataFrame, known_columns: Iterable[str]) -> DataFrame:
    """Trim all column names and normalize known columns to their declared case."""
    canonical_names = {name.lower(): name for name in known_columns}
    trimmed_names = (name.strip() for name in df.columns)
    normalized_names = [
        canonical_names.get(name.lower(), name) for name in trimmed_names
    ]
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `MissingColumnsError` if any columns are missing, naming them and the source."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types, dropping other columns.

    IDs are cast to strings regardless of their stored type. Values that cannot be cast become null.
    """
    require_columns(df, schema, source_name)
    source_types = dict(df.dtypes)
    return df.select(
        *(_cast_column(name, source_types[name], schema[name]) for name in schema)
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column | str:
    if source_type == target_type:
        return name
    if source_type == "string" and target_type in ("int", "bigint"):
        return truncate_int(col(name), target_type).alias(name)
    return col(name).try_cast(target_type).alias(name)
