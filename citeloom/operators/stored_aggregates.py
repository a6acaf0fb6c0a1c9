"""Parse timelines and patent distributions stored as JSON, and reshape them for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from citeloom.functions.numbers import truncate_int
from citeloom.functions.records import parse_json

# Numbers may be stored as integers, floats or strings, so all are parsed as strings first.
_TIMELINE = "array<struct<year: string, paper_count: string>>"
_DISTRIBUTION = (
    "struct<histogram: array<struct<patent_count: string, paper_count: string>>>"
)


def parse_aggregates(raw_aggregates: DataFrame) -> DataFrame:
    """Add `timeline` and `histogram` in stored order, plus `total_unique_papers` and `is_usable`.

    A row is usable if both JSON documents are valid and both fields of every entry are numeric.
    The total is the stored integer or null; it is never recomputed.
    """
    timeline = parse_json(col("timeline_json"), _TIMELINE)
    histogram = parse_json(col("distribution_json"), _DISTRIBUTION).histogram
    total = from_json(
        "distribution_json", "total_unique_papers bigint"
    ).total_unique_papers
    parsed = raw_aggregates.withColumns(
        {
            "timeline": _cast_entries_to_int(timeline, "year"),
            "histogram": _cast_entries_to_int(histogram, "patent_count"),
            "total_unique_papers": total,
        }
    )
    is_usable = _all_entries_non_null("timeline", "year") & _all_entries_non_null(
        "histogram", "patent_count"
    )
    return parsed.withColumn("is_usable", coalesce(is_usable, lit(False)))


def first_non_empty_aggregate(aggregates: DataFrame) -> DataFrame:
    """Return the lowest-id usable aggregate that has a non-empty timeline and histogram.

    The result always has one row, which is all nulls if no aggregate qualifies.
    """
    is_eligible = col("is_usable") & (size("timeline") > 0) & (size("histogram") > 0)
    first_row = min_by(
        struct(*aggregates.columns), when(is_eligible, col("aggregate_id"))
    )
    return aggregates.agg(first_row.alias("first")).select("first.*")


def sort_by_year(timeline: Column) -> Column:
    """Sort a timeline by ascending year, preserving the stored order of ties."""
    keyed_entries = transform(
        timeline, lambda entry, index: struct(entry.year, index, entry.alias("entry"))
    )
    return sort_array(keyed_entries).entry


def explode_sections(aggregates: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `timeline` and `histogram` to one row per entry, numbered from 1 in each section."""
    entries = concat(
        _index_entries("timeline", "year"), _index_entries("histogram", "patent_count")
    )
    return aggregates.select(*keep_cols, inline(entries))


def _cast_entries_to_int(entries: Column, bin_field: str) -> Column:
    return transform(
        entries,
        lambda entry: struct(
            truncate_int(entry[bin_field]).alias(bin_field),
            truncate_int(entry.paper_count).alias("paper_count"),
        ),
    )


def _all_entries_non_null(section: str, bin_field: str) -> Column:
    return forall(
        section,
        lambda entry: entry[bin_field].isNotNull() & entry.paper_count.isNotNull(),
    )


def _index_entries(section: str, bin_field: str) -> Column:
    entries = transform(
        section,
        lambda entry, index: struct(
            lit(section).alias("section"),
            (index + 1).alias("entry_no"),
            entry[bin_field].alias("bin_value"),
            entry.paper_count.alias("paper_count"),
        ),
    )
    return coalesce(entries, array())
