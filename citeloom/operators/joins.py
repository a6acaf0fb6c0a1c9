"""Joins that handle data skew in the join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from citeloom.scratch import materialize
from citeloom.session import get_shuffle_partitions


def left_or_inner_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup if it is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle. A lookup just aggregated
    by the join key would reuse its partitioning and disable that optimization, so its key is
    wrapped in a no-op expression to force a shuffle.
    """
    is_string = dict(lookup.dtypes)[key] == "string"
    derived_key = concat(key, lit("")) if is_string else col(key).bitwiseXOR(0)
    return df.join(lookup.withColumn(key, derived_key), key, how)


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str = "paperid") -> DataFrame:
    """Keep rows whose key is in `ids`. Duplicate ids do not multiply rows; nulls never match."""
    return left_or_inner_lookup_join(
        df, ids.select(key).distinct(), key, "left_semi"
    ).select(*df.columns)


def join_link_endpoints(
    links: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join links to both endpoint nodes, adding `source_<name>` and `target_<name>` columns."""
    for endpoint in ("source", "target"):
        renamed_cols = [
            endpoint if name == "id" else f"{endpoint}_{name}" for name in nodes.columns
        ]
        links = left_or_inner_lookup_join(
            links, nodes.toDF(*renamed_cols), endpoint, how
        )
    return links


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = 500
) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    Each key's `left` rows are hashed into buckets of about `rows_per_salt`, and its `right` rows
    are replicated to every bucket. AQE would not do this, because it detects skew by input size.
    """
    salt_counts = left.groupBy(key).agg(ceil(count("*") / rows_per_salt).alias("salts"))
    salt_counts, num_salts = materialize(
        salt_counts.filter(col("salts") > 1)
    ), coalesce("salts", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(salt_counts, key, "left").select(
            *df.columns, salt.alias("salt")
        )
        return salted.repartition(
            get_shuffle_partitions(left.sparkSession), key, "salt"
        )

    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), num_salts))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [key, "salt"]).drop("salt")


def tiled_self_join(df: DataFrame, key: str, tile_size: int) -> DataFrame:
    """Self-join on `key`, returning each pair of rows as the structs `left` and `right`.

    For a key with more than `tile_size` rows, the cross product is split into square tiles that are
    joined in separate tasks. AQE would not do this, because it detects skew by input size.
    """
    tile_counts = df.groupBy(key).agg(ceil(count("*") / tile_size).alias("tiles"))
    with_tile_counts = left_or_inner_lookup_join(
        df, tile_counts.filter(col("tiles") > 1), key, "left"
    )
    tiles_per_axis = coalesce("tiles", lit(1))

    def partition_by_tile(
        side: str, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return with_tile_counts.select(
            key,
            struct(*df.columns).alias(side),
            pmod(xxhash64(*df.columns), tiles_per_axis).alias(hash_axis),
            explode(sequence(lit(0), tiles_per_axis - 1)).alias(replication_axis),
        ).repartition(get_shuffle_partitions(df.sparkSession), key, "row", "column")

    left = partition_by_tile("left", "row", "column")
    right = partition_by_tile("right", "column", "row")
    return left.join(right, [key, "row", "column"]).select("left", "right")
