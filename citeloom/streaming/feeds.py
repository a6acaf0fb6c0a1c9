"""Parquet file streams for source tables, and helpers to process the available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom import storage
from citeloom.schemas import conform_to_schema, normalize_headers, get_schema
from citeloom.session import tune_shuffle_partitions, job_settings
from citeloom.sources.corpus import Corpus, infer_source_format
from citeloom.sources.keyed_table import KeyedTable
from citeloom.sources.readers import scan_parquet
from citeloom.sources.stages import StageRunner, StaleStateError, pin_settings

_REPLAY_BATCHES = 3
_MAX_FILES_PER_BATCH = 1000


def open_feed(
    corpus: Corpus, feed_dir: str | None, folder: str, table: str, *columns: str
) -> DataFrame:
    """Open a stream over the files arriving in `<feed_dir>/<table>`, using the table's schema.

    Without `feed_dir`, replay the corpus table in a few micro-batches, as in a backfill. A Parquet
    directory is read in place, and later runs ingest newly added files. Any other table is split
    into files under `folder` once. Resuming from a different source, or from one whose files have
    changed, raises `StaleStateError`.
    """
    spark = corpus.spark
    target_schema = get_schema(table, *columns)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in target_schema.items()
    )
    path = f"{feed_dir.rstrip('/')}/{table}" if feed_dir else corpus.path(table)
    if feed_dir:
        pin_settings(spark, folder, table, feed=path)
        storage.ensure_subfolder(spark, feed_dir, table)
        return _read_stream(spark, path, schema, _MAX_FILES_PER_BATCH)

    if (
        infer_source_format(path) == "parquet"
        and storage.summary(spark, path).is_folder
    ):
        pin_settings(spark, folder, table, source=path)
        _require_unchanged_files(spark, path, f"{folder}/replay/{table}")
        schema = scan_parquet(spark, path).schema
    else:
        df = corpus.read(table, *columns)
        replay_path = f"{folder}/replay/{table}"
        pin_settings(
            spark, folder, table, source=path, files=storage.fingerprint(spark, path)
        )
        StageRunner(spark, f"{folder}/replay", {}).run(
            table, lambda: _split_into_files(df, replay_path)
        )
        path = replay_path
    summary = storage.summary(spark, path)
    tune_shuffle_partitions(spark, summary.size)
    files_per_batch = min(
        _MAX_FILES_PER_BATCH, max(1, summary.file_count // _REPLAY_BATCHES)
    )
    stream = _read_stream(spark, path, schema, files_per_batch)
    return conform_to_schema(
        normalize_headers(stream, target_schema), target_schema, path
    )


def process_available_batches(
    stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `on_batch` with each micro-batch's updated rows until all available data is processed.

    The checkpoint is stored in `<folder>/progress`. After a restart, an unfinished batch is
    replayed with the same ID and rows, so `on_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    with job_settings(stream.sparkSession):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(stream: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Upsert a streaming aggregate's available batches into a keyed table and return its rows."""
    table = KeyedTable(stream.sparkSession, f"{folder}/{name}", [key], stream.schema)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, batch_df):
            # The batch is already committed, but it must still run to advance the state store.
            batch_df.write.mode("overwrite").format("noop").save()

    process_available_batches(stream, folder, upsert)
    return table.read()


def _read_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files: int
) -> DataFrame:
    return spark.readStream.load(path, "parquet", schema, maxFilesPerTrigger=max_files)


def _require_unchanged_files(
    spark: SparkSession, source_path: str, manifest_path: str
) -> None:
    """Record new source files in a manifest, failing if a recorded file was modified or removed."""
    files_df = storage.list_files(spark, source_path)
    if storage.exists(spark, manifest_path):
        manifest_df = spark.read.schema(files_df.schema).parquet(manifest_path)
        if changed := manifest_df.subtract(files_df).first():
            raise StaleStateError(
                f"{changed.path} has changed since it was read; use a new folder"
            )
        files_df = files_df.subtract(manifest_df)
    files_df.hint("rebalance").write.mode("append").parquet(manifest_path)


def _split_into_files(df: DataFrame, path: str) -> None:
    rows_per_file = math.ceil(df.count() / _REPLAY_BATCHES)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="overwrite")
