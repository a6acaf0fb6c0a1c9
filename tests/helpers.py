"""Test helpers for comparing results, reading output without Spark and inspecting execution."""

import csv
import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from contextlib import contextmanager, suppress
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from citeloom.jobs import JOBS
from citeloom.plans.shared_sql import COAUTHORS
from citeloom.schemas import TABLES


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from literal rows. Unlike `createDataFrame`, starts no Python workers."""
    columns = [field.split()[0] for field in schema.split(",")]
    payload = json.dumps([dict(zip(columns, row)) for row in data])
    records = from_json(lit(payload), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def to_multiset(values: Iterable) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return f"{value * (1 + 1e-9):.6e}" if isinstance(value, float) else value

    return Counter(map(normalize, values))


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of rows, optionally selecting only the given columns."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB statement over a corpus."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(statement)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its companion `_sql` module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), job_name.upper(), None)


def coauthor_weights(data_dir: str) -> dict[tuple[str, str], int]:
    """Return the weight of each co-authorship edge."""
    edges = sql(data_dir, f"WITH {COAUTHORS} FROM links").fetchall()
    return {(source, target): weight for source, target, weight in edges}


def neighbor_sets(edges: Iterable[tuple]) -> dict[str, set[str]]:
    """Build each node's adjacency set from undirected edges."""
    neighbors = defaultdict(set)
    for source, target, *_ in edges:
        neighbors[source].add(target)
        neighbors[target].add(source)
    return dict(neighbors)


def read_json(path: Path):
    """Read a single JSON document."""
    return json.loads(path.read_bytes())


def read_jsonl(folder: Path) -> list[dict]:
    """Read records from a directory of JSON Lines part files, in filename order."""
    files = sorted(folder.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_csv(folder: Path) -> list[dict]:
    """Read records from a directory of CSV part files, in filename order."""
    records = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_jobs(spark: SparkSession, action: Callable[[], Any]) -> tuple[Any, int]:
    """Run an action and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Return a query's rows and shuffle bytes written, with automatic broadcast joins disabled."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(d.getPath()) for d in disk_manager.localDirs()]
    done = threading.Event()
    sizes: dict[Path, int] = {}

    def record_file_sizes():
        for file in (
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    def poll_file_sizes():
        while not done.wait(0.2):
            record_file_sizes()

    record_file_sizes()
    existing_files = set(sizes)
    poller = threading.Thread(target=poll_file_sizes)
    poller.start()
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result = build_df().collect()
    finally:
        done.set()
        poller.join()
    record_file_sizes()
    return result, sum(
        size for file, size in sizes.items() if file not in existing_files
    )


@contextmanager
def losing_shuffle_files(spark: SparkSession):
    """Simulate shuffle file loss by unregistering all map outputs every 250 ms for up to 15 s."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    done = threading.Event()

    def unregister_map_outputs():
        for _ in range(60):
            if not done.wait(0.25):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    fault_injector = threading.Thread(target=unregister_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        done.set()
        fault_injector.join()
