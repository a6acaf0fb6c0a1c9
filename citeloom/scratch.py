"""Materialization and cleanup of intermediate tables in shared cluster storage.

Results that are reused or that feed the next iteration are written as Parquet under
`spark.checkpoint.dir`. This protects them from executor loss, truncates their lineage, and gives
Spark size statistics for choosing between broadcast and shuffle joins. Tables not deleted by
`release` or a `scratch_scope` are removed when the application exits.
"""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import WRAPPER_ASSIGNMENTS, partial, wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from citeloom import storage
from citeloom.session import run_in_parallel, is_local, job_settings

log = logging.getLogger(__name__)

# Logical plan leaf nodes that produce rows without reading from storage.
_IN_MEMORY_PLAN_NODES = ("LocalRelation", "OneRowRelation", "Range")

_lock = threading.RLock()
_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[set[DataFrame]] = ContextVar(
    "scratch tables of the innermost scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeloom-"))
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if set, or a unique path for the job under the shared folder."""
    folder = (
        output_dir
        or f"{get_shared_folder(spark)}/citeloom-output/{job}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", job, folder)
    return folder.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The result is valid until released."""
    spark = frame.sparkSession
    path = f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"
    # Disable dictionary encoding: ID columns overflow it, and it masks the data size of skewed keys.
    with job_settings(spark):
        frame.write.option("parquet.enable.dictionary", False).parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _table_paths[table] = path
    _current_scope.get(set()).add(table)
    return table


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            file_system, hadoop_path = storage.resolve_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the tables materialized within the block on exit.

    Yields a function that retains the tables a DataFrame depends on and returns that DataFrame.
    """
    parent_tables = _current_scope.get(set())
    scope_tables = set()

    def retain(frame: DataFrame) -> DataFrame:
        dependencies = (
            {frame}
            if frame in scope_tables
            else _find_referenced_tables(frame, scope_tables.copy())
        )
        scope_tables.difference_update(dependencies)
        parent_tables.update(dependencies)
        return frame

    token = _current_scope.set(scope_tables)
    try:
        yield retain
    finally:
        _current_scope.reset(token)
        release(*scope_tables)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to release scratch tables its result does not read, or all on failure."""

    @wraps(job, (*WRAPPER_ASSIGNMENTS, "__kwdefaults__"))
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as retain:
            return retain(job(*args, **kwargs))

    return wrapper


def _find_referenced_tables(frame: DataFrame, tables: set[DataFrame]) -> set[DataFrame]:
    """Return the tables read by a DataFrame or its subqueries, or all if any source is unknown."""
    as_java = frame.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    plan = frame._jdf.queryExecution().analyzed()
    root_names = set()
    for query in (plan, *as_java(plan.subqueriesAll()).toArray()):
        for leaf in as_java(query.collectLeaves()).toArray():
            node_type = leaf.nodeName()
            if node_type == "LogicalRelation":
                node_type = leaf.relation().getClass().getSimpleName()
            if node_type == "HadoopFsRelation":
                root_paths = as_java(leaf.relation().location().rootPaths()).toArray()
                root_names.update(root.getName() for root in root_paths)
            elif node_type not in _IN_MEMORY_PLAN_NODES:
                return tables
    return {
        table
        for table in tables
        if _table_paths.get(table, "").rpartition("/")[2] in root_names
    }


def _get_scratch_root(spark: SparkSession) -> str:
    with _lock:
        if spark.sparkContext not in _scratch_roots:
            root = f"{get_shared_folder(spark)}/citeloom-scratch-{uuid.uuid4().hex}"
            file_system, hadoop_path = storage.resolve_path(spark, root)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _scratch_roots[spark.sparkContext] = root
        return _scratch_roots[spark.sparkContext]
