"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

_RENAME_THREADS = 16
_BETWEEN_PATHS = "\0"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names in sorted order, excluding hidden files and markers.

    Return an empty list if the directory does not exist.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string to avoid a JVM round trip per file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    text = spark._jvm.scala.Predef.genericWrapArray(paths).mkString(_BETWEEN_PATHS)
    names = (path.rpartition("/")[2] for path in text.split(_BETWEEN_PATHS) if path)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def ensure_subfolder(spark: SparkSession, folder: str, name: str) -> None:
    """Create a subdirectory if it is missing. The parent directory must exist."""
    fs, hadoop_path = _resolve_input_path(spark, folder)
    if not fs.exists(subfolder := hadoop_path.suffix(f"/{name}")):
        fs.mkdirs(subfolder)


def rename_files(
    spark: SparkSession, folder: str, new_names: Mapping[str, str]
) -> None:
    """Rename files within a directory in parallel."""
    fs, hadoop_path = resolve_path(spark, folder)

    def rename(old_name: str) -> None:
        new_name = new_names[old_name]
        if not fs.rename(
            hadoop_path.suffix(f"/{old_name}"), hadoop_path.suffix(f"/{new_name}")
        ):
            raise OSError(f"Could not rename {old_name} to {new_name} in {folder}")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, new_names))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_input_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class PathSummary(NamedTuple):
    """File system metadata for a file or directory."""

    size: int
    file_count: int
    is_folder: bool
    changed_at: int


def summary(spark: SparkSession, path: str) -> PathSummary:
    """Return summary metadata for a file or directory."""
    fs, hadoop_path = _resolve_input_path(spark, path)
    content_summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return PathSummary(
        content_summary.getLength(),
        content_summary.getFileCount(),
        status.isDirectory(),
        status.getModificationTime(),
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file's `path`, `length` and `modificationTime` without reading its content."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash the paths, sizes and modification times of all files.

    File metadata is used because directories have no reliable timestamps on object stores.
    """
    return list_files(spark, *paths).select(bit_xor(xxhash64("*"))).first()[0]


def _resolve_input_path(spark: SparkSession, path: str):
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Input does not exist: {path}")
    return fs, hadoop_path
