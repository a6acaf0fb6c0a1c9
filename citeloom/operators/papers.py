"""Clean and deduplicate paper records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from citeloom.functions.numbers import truncate_int, zero_if_null
from citeloom.operators.rows import drop_null_rows, filter_years
from citeloom.schemas import COUNT_COLUMNS

FIRST_VALUE_COLUMNS = ("year", "date")


def exclude_retracted(papers: DataFrame) -> DataFrame:
    """Keep rows where `is_retracted` is false. Rows with a null flag are dropped."""
    return papers.filter(col("is_retracted") == lit(False))


def max_per_paper(papers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null paperid with the maximum non-null value of each column."""
    papers_with_id = drop_null_rows(papers, "paperid")
    if not columns:
        return papers_with_id.select("paperid").distinct()
    return papers_with_id.groupBy("paperid").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def paper_years(papers: DataFrame) -> DataFrame:
    """Return each paper's latest year, excluding papers without a year."""
    return max_per_paper(drop_null_rows(papers, "year"), "year")


def dashboard_papers(papers: DataFrame, since_year: int) -> DataFrame:
    """Return year and patent count (0 if null) per unretracted paper from `since_year` onward."""
    filtered = filter_years(exclude_retracted(papers), since_year)
    return unique_papers(filtered.select("paperid", "year", "patent_count"))


def unique_papers(extract: DataFrame) -> DataFrame:
    """Deduplicate a typed extract to each paper's maximum values. Null patent counts become 0."""
    deduped = max_per_paper(
        extract, *(name for name in extract.columns if name != "paperid")
    )
    return deduped.withColumn("patent_count", zero_if_null("patent_count"))


def parse_year(extract: DataFrame) -> DataFrame:
    """Parse `year` as an integer. Invalid values become null."""
    return extract.withColumn("year", truncate_int(col("year"), "int"))


def parse_patent_count(extract: DataFrame) -> DataFrame:
    """Parse `patent_count` as an integer. Null and invalid values become 0."""
    return extract.withColumn(
        "patent_count", zero_if_null(truncate_int(col("patent_count")))
    )


def parse_extract(extract: DataFrame) -> DataFrame:
    """Parse an extract's loosely typed `year` and `patent_count` columns."""
    return parse_patent_count(parse_year(extract))


def first_value(column: str, order: str = "row_order") -> Column:
    """Aggregate to the first non-null value by an order column."""
    return min_by(column, when(col(column).isNotNull(), col(order)))


def dedup_keep_first(df: DataFrame, *keys: str, order: str = "row_order") -> DataFrame:
    """Keep the first row per key, by a unique order column. Null keys form one group.

    This uses an aggregate instead of a window, so duplicates are combined before the shuffle and it
    also works on streaming DataFrames.
    """
    value_cols = (name for name in df.columns if name not in keys)
    deduped = df.groupBy(*keys).agg(
        *(min_by(name, order).alias(name) for name in value_cols)
    )
    return deduped.select(*df.columns)


def merge_duplicates(extract: DataFrame) -> DataFrame:
    """Merge a parsed batch or streaming extract into one row per non-null paperid.

    Year and date take the first non-null value and counts take the maximum, so a merged row can mix
    several input rows. `row_count` is the number of rows merged. Missing columns are skipped.
    """
    columns = extract.columns
    first_values = (
        first_value(name).alias(name) for name in FIRST_VALUE_COLUMNS if name in columns
    )
    max_counts = (F.max(name).alias(name) for name in COUNT_COLUMNS if name in columns)
    grouped = drop_null_rows(extract, "paperid").groupBy("paperid")
    return grouped.agg(*first_values, *max_counts, count("*").alias("row_count"))


def first_dated_rows(extract: DataFrame) -> DataFrame:
    """Parse a raw extract for the dashboard, keeping each paper's first row with a non-null year.

    Rows with a null id count as one paper. Deduplication is skipped if there is no paperid column.
    """
    dated = drop_null_rows(parse_extract(extract), "year")
    return dedup_keep_first(dated, "paperid") if "paperid" in extract.columns else dated


def compute_paper_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the inserts and updates to apply to an existing paper table from a merged extract.

    Counts never decrease and a non-null year or date is never overwritten, so the upsert is
    idempotent: applying the same extract again yields no changes.
    """
    new = incoming.alias("new")
    old = existing.alias("old")
    values = {
        name: coalesce(f"old.{name}", f"new.{name}") for name in FIRST_VALUE_COLUMNS
    }
    values |= {name: greatest(f"old.{name}", f"new.{name}") for name in COUNT_COLUMNS}
    before = struct(*(col(f"old.{name}") for name in values))
    after = struct(*(value.alias(name) for name, value in values.items()))
    change_type = when(col("old.paperid").isNull(), "inserted").when(
        before != after, "updated"
    )
    return (
        new.join(old, col("new.paperid") == col("old.paperid"), "left")
        .select("new.paperid", after.alias("after"), change_type.alias("change_type"))
        .filter(col("change_type").isNotNull())
        .select("paperid", "after.*", "change_type")
    )
