"""Spark session configuration and parallel execution of independent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parquet decompresses to several times its file size, so scale broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "3",
    # Many stages fan out (teams into pairs), so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Most aggregations group by ID and would overflow the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let identical stages reuse one generated class across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Streaming queries keep per-paper state. Use RocksDB on a cluster so it need not fit in memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_TUNED_PARTITIONS_KEY = "spark.citeloom.fittedShufflePartitions"
_MIN_CLUSTER_PARTITIONS = 200
_MAX_PARTITIONS = 100_000
_BYTES_PER_PARTITION = 128 * 2**20

_lock = threading.Lock()
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()


def build_session(
    app_name: str = "citeloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit supplies it."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the project's default SQL settings and enable shuffle partition tuning.

    Explicit settings are preserved. Unless this is called on a session, jobs make no lasting
    changes to its configuration.
    """
    for key, value in _get_default_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        _set_partitions(spark, 0)


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the project's default settings while a step is computed and written."""
    return temporary_defaults(spark, _get_default_settings(spark))


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset SQL settings until the last thread using them exits the context."""
    with _lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(keys)
        for key in keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(keys)
            for key in keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def is_shuffle_tuning_enabled(spark: SparkSession) -> bool:
    """Return whether jobs may tune the shuffle partition count."""
    tuned_partitions = spark.conf.get(_TUNED_PARTITIONS_KEY, None)
    return tuned_partitions is not None and tuned_partitions == spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    )


def reset_shuffle_partitions(spark: SparkSession) -> None:
    """Reset the shuffle partition count to its minimum for a new job, if tuning is enabled."""
    with _lock:
        if is_shuffle_tuning_enabled(spark):
            _set_partitions(spark, 0)


def tune_shuffle_partitions(spark: SparkSession, shuffle_bytes: int) -> None:
    """Increase the shuffle partition count to fit `shuffle_bytes` for the rest of the job."""
    with _lock:
        target_partitions = shuffle_bytes // _BYTES_PER_PARTITION
        if target_partitions > get_shuffle_partitions(
            spark
        ) and is_shuffle_tuning_enabled(spark):
            _set_partitions(spark, target_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of partitions for a shuffle."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def is_adaptive(spark: SparkSession) -> bool:
    """Return whether adaptive query execution is on. It is always off in stateful micro-batches."""
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy while an action waits on straggler tasks. If an action fails, its
    exception is raised after the others finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    settings = dict(SQL_DEFAULTS)
    if not is_local(spark):
        settings |= CLUSTER_DEFAULTS
    if spark.sparkContext.uiWebUrl is None:
        # Avoid rendering a verbose query plan for every stage when the Spark UI is disabled.
        settings["spark.sql.ui.explainMode"] = "simple"
    return settings


def _set_partitions(spark: SparkSession, target_partitions: int) -> None:
    cores = spark.sparkContext.defaultParallelism
    min_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    for key in (_TUNED_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY):
        spark.conf.set(
            key, min(max(min_partitions, target_partitions), _MAX_PARTITIONS)
        )
