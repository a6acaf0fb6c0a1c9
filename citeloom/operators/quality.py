"""Data quality checks on source tables: duplicates, nulls, referential integrity and consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from citeloom.functions.numbers import truncate_int, zero_if_null
from citeloom.operators.citations import references_to_links, paper_nodes
from citeloom.operators.joins import join_link_endpoints
from citeloom.operators.rows import union_all


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row with total, distinct and missing-year row counts, and the min and max year."""
    year = col("year")
    if dict(df.dtypes)["year"] == "string":
        year = truncate_int(year, "int")
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return distinct_rows.select(year.alias("year"), "copies").agg(
        zero_if_null(F.sum("copies")).alias("row_count"),
        count("*").alias("distinct_row_count"),
        zero_if_null(F.sum(when(isnull("year"), col("copies")))).alias(
            "missing_year_count"
        ),
        F.min("year").alias("first_year"),
        F.max("year").alias("latest_year"),
    )


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview: the first rows sorted by all columns, nulls last."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows)


def audit_foreign_keys(
    foreign_keys: Mapping[tuple[str, str], DataFrame], parent_ids: DataFrame
) -> DataFrame:
    """For each `(table, column)`, count the rows whose id is null or missing from the parent.

    Each DataFrame must have one column. Ids are pre-aggregated, and all checks share a single join.
    """
    # A zero-count placeholder row keeps empty tables in the report.
    placeholder = parent_ids.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    tagged_dfs = (
        union_all([ids.toDF("id").withColumn("rows", lit(1)), placeholder]).withColumns(
            {"table_name": lit(table), "column_name": lit(column)}
        )
        for (table, column), ids in foreign_keys.items()
    )
    group_cols = ("table_name", "column_name")
    id_counts = (
        union_all(tagged_dfs)
        .groupBy(*group_cols, "id")
        .agg(F.sum("rows").alias("rows"))
    )
    known_ids = parent_ids.toDF("id").distinct().withColumn("is_known", lit(True))
    is_orphan = isnotnull("id") & isnull("is_known")
    return (
        id_counts.join(known_ids, "id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            zero_if_null(F.sum(when(isnull("id"), col("rows")))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, col("rows")))).alias("unknown_rows"),
            count_if(is_orphan).alias("unknown_ids"),
        )
    )


def classify_references(references: DataFrame, papers: DataFrame) -> DataFrame:
    """Assign a `status` to each distinct reference row and count the `copies` with that status.

    Among identical valid rows, one is `ok` and the rest are `duplicate`.
    """
    distinct_rows = references.groupBy(*references.columns).agg(
        count("*").alias("copies")
    )
    known_papers = paper_nodes(papers, ["year"]).withColumn("known", lit(True))
    year, ref_year = col("year"), col("ref_year")
    status = (
        when(isnull("source") | isnull("target"), "missing_id")
        .when(isnull("source_known") | isnull("target_known"), "unknown_paper")
        .when(col("source") == col("target"), "self_citation")
        .when(year.isNull() | ref_year.isNull() | isnull("year_diff"), "missing_year")
        .when(col("year_diff") != year.cast("bigint") - ref_year, "wrong_difference")
        .when(
            (year != col("source_year")) | (ref_year != col("target_year")),
            "year_mismatch",
        )
        .otherwise("ok")
    )
    classified = join_link_endpoints(
        references_to_links(distinct_rows), known_papers, "left"
    ).withColumn("status", status)
    duplicate_count = when(col("status") == "ok", col("copies") - 1).otherwise(0)
    status_counts = stack(
        lit(2),
        "status",
        col("copies") - duplicate_count,
        lit("duplicate"),
        duplicate_count,
    )
    return (
        classified.withColumnsRenamed(
            {"source": "citing_paperid", "target": "cited_paperid"}
        )
        .select(*references.columns, status_counts.alias("status", "copies"))
        .filter(col("copies") > 0)
    )
