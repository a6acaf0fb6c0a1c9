"""Ranking and top-k operators that avoid sorting a whole table or group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from citeloom.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low bits.
_ROW_BITS = 33


def with_sort_position(frame: DataFrame, order: Order) -> DataFrame:
    """Add `sort_position`, a consecutive 1-based row number under a total order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute offsets. The numbered rows are materialized first
    because range bounds are sampled and could differ if the sort were recomputed.
    """
    sorted_df = frame.orderBy(*order).withColumn("_row", monotonically_increasing_id())
    numbered = materialize(sorted_df)
    partition_id = shiftright("_row", _ROW_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    offsets_col = from_json(lit(json.dumps(offsets)), "array<bigint>")
    position = offsets_col[partition_id] + col("_row").bitwiseAND(2**_ROW_BITS - 1) + 1
    return numbered.select(*frame.columns, position.alias("sort_position"))


def top_rows(frame: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows under a total order, with their `sort_position`."""
    top_k = frame.orderBy(*order).limit(k)
    return top_k.withColumn("sort_position", row_number().over(Window.orderBy(*order)))


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows per group, with their `sort_position`.

    For `k` up to 1,000, Spark also applies the limit on the map side, so each task shuffles at most
    `k` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("sort_position", position).filter(col("sort_position") <= k)
