"""Stage checkpoints and settings validation, so interrupted jobs can resume safely."""

import json
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citeloom import storage
from citeloom.sources.writers import sink_parquet

log = logging.getLogger(__name__)


class StaleStateError(ValueError):
    """Raised when persisted state was built from different arguments or inputs than this run's."""


def pin_settings(
    spark: SparkSession, folder: str, name: str = "settings", **settings: Any
) -> None:
    """Persist the settings for a state directory, raising `StaleStateError` if they changed."""
    path = f"{folder}/_{name}.json"
    current_json = json.dumps(settings, sort_keys=True)
    saved_json = storage.read_text(spark, path) if storage.exists(spark, path) else ""
    if not saved_json:
        storage.write_text(spark, path, current_json)
    elif saved_json != current_json:
        raise StaleStateError(
            f"{folder} was made with {saved_json}, not {current_json}; use a new folder"
        )


class StageRunner:
    """Runs build stages, skipping those already completed with the same settings.

    A stage is complete when its marker, written after all its output, matches the build's
    settings. Partially written stages and stages built with different settings are rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, Any]):
        self.spark = spark
        self.folder = folder
        self.tables: dict[str, DataFrame] = {}
        self._signature = json.dumps(settings, sort_keys=True)

    def run(self, name: str, action: Callable[[], Any]) -> None:
        """Run a stage that writes its own output, unless it is already complete."""
        marker_path = f"{self.folder}/_finished/{name}.json"
        if storage.exists(self.spark, marker_path):
            if storage.read_text(self.spark, marker_path) == self._signature:
                log.info("Stage %s is already finished", name)
                return
            storage.write_text(self.spark, marker_path, "")
        log.info("Running stage %s", name)
        action()
        storage.write_text(self.spark, marker_path, self._signature)

    def path(self, name: str) -> str:
        """Return the output path of a stage's table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Return a stage's persisted table, computing `rows` only if the stage is incomplete."""
        self.run(name, lambda: sink_parquet(rows, self.path(name)))
        self.tables[name] = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return self.tables[name]
