"""Timelines and patent histograms, flat and nested.

Most start from *cells*: paper counts pre-aggregated by year and patent count. The number of cells
depends on distinct values, not on papers, so totals and documents are cheap to derive from them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, map_from_entries, struct, transform

from citeloom.functions.numbers import zero_if_null
from citeloom.functions.records import to_records
from citeloom.operators.rows import drop_null_rows


def count_papers(papers: DataFrame, *keys: str) -> DataFrame:
    """Compute `paper_count` grouped by `keys`. Empty bins are omitted."""
    return papers.groupBy(*keys).agg(count("*").alias("paper_count"))


def count_by_year(papers: DataFrame) -> DataFrame:
    """Count papers per year, excluding papers with a null year."""
    return count_papers(drop_null_rows(papers, "year"), "year")


def histogram_cells(papers: DataFrame, *group_cols: str) -> DataFrame:
    """Count papers by year, patent count and any `group_cols`, excluding null years."""
    return count_papers(
        drop_null_rows(papers, "year"), *group_cols, "year", "patent_count"
    )


def roll_up(cells: DataFrame, *keys: str) -> DataFrame:
    """Roll cells up to a coarser grain by summing `paper_count` per key."""
    return cells.groupBy(*keys).agg(F.sum("paper_count").alias("paper_count"))


def paper_total(*keys: str) -> Column:
    """Return the sum of `paper_count` over a window partitioned by `keys`."""
    return F.sum("paper_count").over(Window.partitionBy(*keys))


def with_totals(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Add each cell's `year_paper_count` and `total_unique_papers`."""
    return (
        cells.withColumn("total_unique_papers", paper_total(*group_cols))
        .withColumn("year_paper_count", paper_total(*group_cols, "year"))
        .select(*cells.columns, "year_paper_count", "total_unique_papers")
    )


def nest_distribution(bins: DataFrame) -> DataFrame:
    """Return one row with `total_unique_papers` and the `histogram`, ascending by patent count."""
    return bins.agg(
        zero_if_null(F.sum("paper_count")).alias("total_unique_papers"),
        to_records("patent_count", "paper_count").alias("histogram"),
    )


def nest_dashboard(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Nest cells into `timeline` and `patentHistogramByYear`, both sorted ascending.

    Return one row per group, or a single row if no `group_cols` are given.
    """
    yearly = cells.groupBy(*group_cols, "year").agg(
        F.sum("paper_count").alias("paper_count"),
        to_records("patent_count", "paper_count").alias("bins"),
    )
    map_entries = transform(
        to_records("year", "bins"),
        lambda entry: struct(entry.year.cast("string"), entry.bins),
    )
    return yearly.groupBy(*group_cols).agg(
        to_records("year", "paper_count").alias("timeline"),
        map_from_entries(map_entries).alias("patentHistogramByYear"),
    )
