"""A bucketed Parquet table whose upsert and delete cost scales with the affected data."""

import json
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from citeloom import storage
from citeloom.operators.ranking import top_per_group
from citeloom.session import get_shuffle_partitions
from citeloom.sources.writers import sink_partitioned

_COMMIT_MARKER = "_COMMITTED"
_MAX_BUCKETS = 4096
# Up to this size, changed keys can be broadcast to avoid shuffling the unchanged rows.
_SMALL_CHANGESET_ROWS = 100_000


class KeyedTable:
    """A versioned, merge-on-read table with one row per key, bucketed by key hash.

    Each version stores only the changed rows, as a delta layer in the affected buckets. Once a
    bucket has `max_changes` deltas on top of its base layer, the next commit compacts it to keep
    reads fast. A version becomes visible when its commit marker, a manifest of every bucket's
    layers, is written, so a crash at any point leaves either the old or the new version readable.

    `buckets` sets the initial bucket count and defaults to the number of shuffle partitions. When
    buckets exceed `bucket_bytes`, the next commit at least doubles the count, up to 4,096 buckets.
    Until that limit, the cost of a key lookup does not grow with the table.

    If `schema` is given, a table with no committed version reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        *,
        max_changes: int = 8,
        buckets: int | None = None,
        bucket_bytes: int = 256 * 2**20,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.max_changes = max_changes
        self.bucket_bytes = bucket_bytes
        self._schema = schema
        self._buckets = buckets

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        manifest = self._mark()
        return manifest and manifest["version"]

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest.

        If `keys`, a materialized DataFrame with the key columns, is given, scan only the buckets
        for those keys and return only the matching rows.
        """
        manifest = self._mark(version)
        if manifest is None:
            if self._schema is None:
                raise FileNotFoundError(f"No committed version in {self.folder}")
            return self.spark.read.schema(self._schema).parquet()
        buckets = range(len(manifest["layers"]))
        if keys is not None and len(buckets) > 1:
            buckets = keys.select(collect_set(self._bucket(manifest))).first()[0]
        base_df, delta_df = self._scan(manifest, buckets)
        layers_df = base_df.union(delta_df) if delta_df else base_df
        if keys is not None:
            layers_df = self._by_key(layers_df, keys, "left_semi")
        if delta_df is None:
            snapshot_df = self._merge(layers_df, None)
        elif keys is None and delta_df.count() <= _SMALL_CHANGESET_ROWS:
            snapshot_df = self._merge(base_df, delta_df)
        else:
            snapshot_df = self._latest(layers_df)
        return snapshot_df.drop("_version", "_deleted")

    def commit(
        self, version: int, df: DataFrame, delete_if: Column | None = None
    ) -> bool:
        """Upsert rows, at most one per key, and delete those that match `delete_if`.

        Version numbers must increase. Already committed versions are skipped, so retries are
        idempotent. Return whether the version was written.
        """
        manifest = self._mark()
        if manifest and version <= manifest["version"]:
            return False
        num_buckets = self._buckets or min(
            get_shuffle_partitions(self.spark), _MAX_BUCKETS
        )
        manifest = manifest or {
            "schema": df.schema.jsonValue(),
            "layers": [[] for _ in range(num_buckets)],
        }
        is_deleted = lit(False) if delete_if is None else delete_if
        output_df = df.withColumns(
            {"_version": lit(version).cast("bigint"), "_deleted": is_deleted}
        )
        layers = manifest["layers"]
        bucket = self._bucket(manifest)
        num_added = self._missing_buckets(manifest)
        if to_compact := [
            i
            for i, versions in enumerate(layers)
            if num_added or len(versions) > self.max_changes
        ]:
            base_df, delta_df = self._scan(manifest, to_compact)
            incoming_df = output_df.filter(bucket.isin(to_compact))
            compacted_df = self._merge(
                base_df, delta_df.unionByName(incoming_df) if delta_df else incoming_df
            )
            output_df = output_df.filter(~bucket.isin(to_compact)).unionByName(
                compacted_df
            )
            for bucket_id in to_compact:
                layers[bucket_id] = []
        layers.extend([] for _ in range(num_added))

        path = self._path(version)
        sink_partitioned(
            output_df.withColumn("bucket", self._bucket(manifest)), path, "bucket"
        )
        for name in storage.list_names(self.spark, path):
            layers[int(name.removeprefix("bucket="))].append(version)
        text = json.dumps(manifest | {"version": version}) + "\n"
        storage.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", text)
        return True

    def superseded_paths(self) -> list[str]:
        """List the directories the latest version no longer references, for a retention job."""
        manifest = self._mark()
        return [
            f"{self._path(version)}/{name}"
            for version in (self._versions(manifest["version"]) if manifest else ())
            for name in storage.list_names(self.spark, self._path(version))
            if version not in manifest["layers"][int(name.removeprefix("bucket="))]
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}"

    def _versions(self, max_version: int | None) -> list[int]:
        versions = map(int, storage.list_names(self.spark, self.folder))
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]

    def _mark(self, max_version: int | None = None) -> dict[str, Any] | None:
        """Load the latest commit manifest, skipping truncated ones (no trailing newline)."""
        for version in reversed(self._versions(max_version)):
            path = f"{self._path(version)}/{_COMMIT_MARKER}"
            text = (
                storage.read_text(self.spark, path)
                if storage.exists(self.spark, path)
                else ""
            )
            if text.endswith("\n"):
                return json.loads(text)
        return None

    def _bucket(self, manifest: dict[str, Any]) -> Column:
        return pmod(xxhash64(*self.key), lit(len(manifest["layers"])))

    def _missing_buckets(self, manifest: dict[str, Any]) -> int:
        """Return how many buckets to add. Keys hash uniformly, so only one bucket is sampled."""
        num_buckets = len(manifest["layers"])
        base_layers = (
            (bucket, versions[0])
            for bucket, versions in enumerate(manifest["layers"])
            if versions
        )
        path = next(
            (f"{self._path(v)}/bucket={bucket}" for bucket, v in base_layers), None
        )
        fill_ratio = (
            storage.summary(self.spark, path).size / self.bucket_bytes if path else 0
        )
        return (
            max(min(int(2 * fill_ratio * num_buckets), _MAX_BUCKETS) - num_buckets, 0)
            if fill_ratio > 1
            else 0
        )

    def _scan(
        self, manifest: dict[str, Any], buckets: Collection[int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the given buckets' base layers and delta layers (None if there are no deltas)."""
        schema = StructType.fromJson(manifest["schema"]).add("_version", "long")
        reader = self.spark.read.schema(schema.add("_deleted", "boolean"))

        def get_layer_paths(layer_slice: slice) -> list[str]:
            layers = (
                (bucket, manifest["layers"][bucket][layer_slice]) for bucket in buckets
            )
            return [
                f"{self._path(v)}/bucket={bucket}"
                for bucket, versions in layers
                for v in versions
            ]

        base_paths = get_layer_paths(slice(1))
        delta_paths = get_layer_paths(slice(1, None))
        return reader.parquet(*base_paths), (
            reader.parquet(*delta_paths) if delta_paths else None
        )

    def _merge(self, base_df: DataFrame, delta_df: DataFrame | None) -> DataFrame:
        """Apply the latest change for each key to the base rows and drop tombstones."""
        if delta_df is None:
            return base_df.filter(~col("_deleted"))
        unchanged_df = self._by_key(base_df, delta_df, "left_anti").filter(
            ~col("_deleted")
        )
        return unchanged_df.unionByName(self._latest(delta_df))

    def _latest(self, layers_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, unless that row is a tombstone."""
        latest_df = top_per_group(layers_df, self.key, [desc("_version")], 1)
        return latest_df.filter(~col("_deleted")).select(*layers_df.columns)

    def _by_key(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key
        ]
        return df.alias("old").join(keys.select(*self.key).alias("new"), condition, how)
