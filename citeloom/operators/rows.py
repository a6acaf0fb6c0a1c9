"""Generic row filters and DataFrame transformations."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from citeloom.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TASK = 1_000_000
_ROWS_PER_SALT_BUCKET = 100_000
_MAX_PARTITIONS = 100_000


def filter_by_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where the column contains a case-insensitive match for the regex."""
    return df.filter(col(column).rlike(f"(?iu){pattern}"))


def filter_years(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Keep rows in the inclusive year range. Null years are dropped if either bound is set."""
    if start is not None:
        df = df.filter(col("year") >= start)
    if end is not None:
        df = df.filter(col("year") <= end)
    return df


def filter_recent_years(df: DataFrame, num_years: int) -> DataFrame:
    """Keep rows from the last `num_years` calendar years, ending at the latest year in the data."""
    max_year = df.select(F.max("year").cast("bigint")).scalar()
    return df.filter(col("year") > max_year - num_years)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default).

    Unlike `dropna`, this uses a predicate that Spark can push down to a Parquet scan.
    """
    return df.filter(
        reduce(and_, (col(name).isNotNull() for name in columns or df.columns))
    )


def distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), drop rows with nulls, and deduplicate."""
    return drop_null_rows(df.select(*columns or df.columns)).distinct()


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective scan to avoid writing one small file per split."""
    return df.hint("rebalance")


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key, with enough partitions for `row_count` rows (current or once expanded).

    Adaptive execution sizes partitions by compressed bytes, a poor estimate of task memory usage.
    Aggregations and windows whose keys include `keys` need no further shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(max(parallelism, row_count // _ROWS_PER_TASK + 1), _MAX_PARTITIONS), *keys
    )


def explode_adjacency_lists(
    adjacency_lists: DataFrame, row_count: int, source_rows: Column
) -> DataFrame:
    """Repartition short `targets` arrays by `source`, then explode to one row per `target`.

    `source_rows` estimates how many of the `row_count` output rows belong to each source. Skewed
    sources are salted by target hash, so all rows of a pair share the same salt (`slice`) and no
    `(source, slice)` group is large.
    """
    num_buckets = ceil(source_rows / _ROWS_PER_SALT_BUCKET)

    def compute_salt(target: Column) -> Column:
        return pmod(xxhash64(target), num_buckets)

    salts = when(num_buckets > 1, array_distinct(transform("targets", compute_salt)))
    bucket_targets = when(
        num_buckets > 1, F.filter("targets", lambda x: compute_salt(x) == col("slice"))
    )
    salted = adjacency_lists.withColumn(
        "slice", explode(salts.otherwise(array(lit(0))))
    )
    salted = salted.withColumn("targets", bucket_targets.otherwise(col("targets")))
    repartitioned = repartition_by_row_count(salted, row_count, "source", "slice")
    return repartitioned.withColumn("target", explode("targets")).drop("targets")


def sum_of(df: DataFrame, column: Column | str) -> float:
    """Return the sum of a column over all rows, or 0 if there are no non-null values."""
    return df.select(F.sum(column)).first()[0] or 0


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Counts are split into chunks and repartitioned first, so a large count does not skew one task.
    """
    remaining_counts = sequence(col(count_col), lit(1), lit(-_COPIES_PER_CHUNK))
    chunks = df.filter(col(count_col) > 0).withColumn(
        count_col, explode(remaining_counts)
    )
    copy_indices = sequence(lit(1), least(col(count_col), lit(_COPIES_PER_CHUNK)))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns
    )
    return repartitioned.withColumn(count_col, explode(copy_indices)).drop(count_col)
