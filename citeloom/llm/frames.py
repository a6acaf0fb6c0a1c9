"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from citeloom.scratch import materialize
from citeloom.session import SQL_DEFAULTS, temporary_defaults

TEXT_DEFAULTS = SQL_DEFAULTS | {
    # Each row is a whole document, so a row limit alone does not bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Once a step is materialized, its shuffle files are no longer needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, using settings tuned for long texts."""
    with temporary_defaults(df.sparkSession, TEXT_DEFAULTS):
        return materialize(df)


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


ROW_KEY_SCHEMA = "key struct<doc_id: bigint, version: int>"


def row_key(*extra_columns: str) -> Column:
    """Build a join `key` that identifies a document even if its id is null or not unique."""
    return struct(doc_id(), F.hash("text", *extra_columns).alias("version")).alias(
        "key"
    )


def keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a `key` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(*extra_columns), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]
