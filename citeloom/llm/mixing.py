"""Mixing sources to target weights by weighted fair queueing, with built-in functions only."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.llm.frames import WORD_PATTERN, keyed_rows, row_key, save, sanitize_text
from citeloom.operators.ranking import with_sort_position
from citeloom.scratch import release
from citeloom.session import get_shuffle_partitions

# Adds a `weight` to a table that has one row for each `source`.
Weights = Callable[[DataFrame], DataFrame]


class Mix(NamedTuple):
    """The result of `mix_sources`.

    `schedule` has a row for each time that a document is taken: its `key`, `doc_id`, `source`,
    `epoch`, `size`, `finish_time`, and as `position` the size of all that comes before it.
    `documents` has a row for each input row: `doc_id`, `source`, `size`, its source's
    `source_size`, `weight` and `target`, and how much of it is `taken`, repeats counted.
    """

    schedule: DataFrame
    documents: DataFrame


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weigh the sources by name."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Deal out weights in turn to the sources, sorted by code point with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_sort_position(sources, [asc_nulls_last("source")])
        turn = (col("sort_position") - 1) % len(pattern)
        return ranked.withColumn("weight", lit(list(pattern))[turn]).drop(
            "sort_position"
        )

    return weigh


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Schedule documents (`doc_id`, `text`, `source`) so that each source gets its share.

    Sizes are words, unless `size` says otherwise. The sources share `budget_ratio` times the total
    size by weight. No target exceeds `max_epochs` times its source; the excess is shared again.

    Each source queues its documents in a new shuffled order for each epoch. A document's virtual
    finish time is the size queued up to its end, divided by the source's target. All queues are
    merged by that time and cut at the budget, so every prefix of the schedule is mixed as well.
    Documents are taken whole, and the one at the cut if at least half of it fits. The order
    depends only on the seed and the rows.

    A null source is a source, and a null text has size 0. Documents of size 0 and sources without
    a positive weight are never taken. Every row counts, also if it repeats or has no id. Texts of
    any length are measured whole, and equal finish times go by id. Other columns are ignored, and
    an empty table gives no rows.
    """
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)) if size is None else size
    # Inside a struct, a null source joins like any other value.
    rows = save(
        docs.select(
            monotonically_increasing_id().alias("row"),
            row_key("source"),
            struct(col("source").cast("string").alias("source")).alias("queue"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
        )
    )
    sizes = save(rows.groupBy("queue").agg(F.sum("size").alias("source_size")))
    weighed = weights(sizes.select("*", "queue.source"))
    sources, budget = _allocate_budget(weighed, budget_ratio, max_epochs)

    queued = (
        rows.filter(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("place", xxhash64(lit(seed), "epoch", "key") / 2.0**64 + 0.5)
        .withColumn("place", col("epoch") + col("place"))
    )
    timed = save(
        _with_cumulative_size(queued, "place", ["queue"])
        .join(sources.filter(col("target") > 0), "queue")
        .withColumn("finish_time", (col("before") + col("size")) / col("target"))
        .select("row", "key", "source", "epoch", "size", "finish_time")
    )
    merged = _with_cumulative_size(timed, "finish_time", []).withColumnRenamed(
        "before", "position"
    )
    schedule = save(merged.filter(col("position") + col("size") / 2 <= budget))
    release(timed)

    taken = schedule.groupBy("row").agg(F.sum("size").alias("taken"))
    documents = (
        rows.join(taken, "row", "left").fillna(0, ["taken"]).join(sources, "queue")
    )
    shared = "key.doc_id", "source", "size"
    return Mix(
        schedule.select("key", *shared, "epoch", "finish_time", "position"),
        documents.select(*shared, "source_size", "weight", "target", "taken"),
    )


def mixed_documents(
    docs: DataFrame, mix: Mix, position_column: str | None = None
) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, with the position if it is named.

    Of rows that are equal in id, text and source, any one stands for the others.
    """
    rows = keyed_rows(docs, "source").dropDuplicates(["key"]).join(mix.schedule, "key")
    row = col("row")
    row = row.withField(position_column, col("position")) if position_column else row
    return rows.select(row.alias("row")).select("row.*")


def _allocate_budget(
    sources: DataFrame, budget_ratio: float, epochs: int
) -> tuple[DataFrame, float]:
    """Raise the amount for each unit of weight until no further source reaches its cap."""
    if epochs < 1 or budget_ratio < 0:
        raise ValueError(
            "A mix needs at least one epoch, and a budget that is not negative"
        )
    weight = greatest(col("weight"), lit(0.0))
    cap = epochs * col("source_size")
    level, n_full = 0.0, None
    while True:
        full = (weight > 0) & (cap <= level * weight)
        total, held, open_weight, count = sources.agg(
            zeroifnull(F.sum("source_size")),
            zeroifnull(F.sum(when(full, cap))),
            F.sum(when(~full, weight)),
            count_if(full),
        ).first()
        if count == n_full or not open_weight:
            budget = budget_ratio * total if open_weight else held
            return sources.withColumn("target", least(cap, level * weight)), budget
        level = max(level, (budget_ratio * total - held) / open_weight)
        n_full = count


def _with_cumulative_size(rows: DataFrame, clock: str, within: list[str]) -> DataFrame:
    """Add `before`: the size of all earlier rows of a group, by a clock that runs evenly.

    This is a range sort whose bounds are known, so that it needs no sample and a rerun cannot cut
    differently. Each range is sorted and summed in its own task. Only the ranges' totals meet, so
    a group that holds a third of all rows is spread like any other.
    """
    # The logarithm keeps the ranges few where the clock runs on far beyond the budget.
    ranges_per_unit = 4 * get_shuffle_partitions(rows.sparkSession)
    ranged = rows.withColumn("range", floor(log1p(clock) * ranges_per_unit))
    keys = [*within, "range"]

    def earlier(partition: list[str], *order: str) -> Column:
        frame = Window.partitionBy(*partition).orderBy(*order)
        return F.sum("size").over(
            frame.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    totals = ranged.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = totals.select(*keys, earlier(within, "range").alias("offset"))
    before = col("offset") + earlier(keys, clock, "key", "epoch", "row")
    return ranged.join(offsets, keys).select(*rows.columns, before.alias("before"))
