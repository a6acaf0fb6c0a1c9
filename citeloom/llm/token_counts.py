"""Token counting, cached per distinct text and tokenizer."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from citeloom import storage
from citeloom.llm.arrays import Batches, limit_batch_bytes
from citeloom.llm.frames import doc_id, save, sanitize_text
from citeloom.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.scratch import release

_CACHE_SCHEMA = "digest string, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a cache-hit flag, `cached`, for each row.

    The cache has one directory per digest of the tokenizer file and library version, with counts
    keyed by the digest of the normalised text. Only distinct uncached texts are tokenized, and
    their counts are appended to the cache. No text is shuffled if there are no cache misses.

    Null text is treated as empty and has no tokens. Long texts are never truncated. Every input
    row produces an output row, including duplicates and rows with a null id. Other columns are
    ignored. Empty input returns no rows and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    texts = docs.select(doc_id(), sanitize_text()).withColumn(
        "digest", _digest(tokenizer)
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = texts.select("doc_id", n_bytes, "digest")
    cache_lookup = save(
        left_or_inner_lookup_join(
            digests, _read_cached_counts(spark, cache_path), "digest", "left"
        )
    )

    # Include the id in the join key so that duplicate texts do not skew a single partition.
    miss_groups = cache_lookup.filter(col("n_tokens").isNull()).groupBy("digest")
    miss_keys = save(
        miss_groups.agg(F.min("doc_id").alias("doc_id")).select(_cache_miss_key())
    )
    keyed = texts.select(_cache_miss_key(), "text")
    uncached = (
        keyed.limit(0)
        if miss_keys.isEmpty()
        else keyed.join(miss_keys, "miss", "left_semi")
    )
    new_counts = save(_encode(uncached.dropDuplicates(["miss"]), tokenizer))
    release(miss_keys)
    if not new_counts.isEmpty():
        new_counts.hint("rebalance").write.mode("append").parquet(cache_path)

    return left_or_inner_lookup_join(
        cache_lookup, new_counts.toDF("digest", "counted"), "digest", "left"
    ).select(
        "doc_id",
        "n_bytes",
        coalesce("n_tokens", "counted").alias("n_tokens"),
        col("n_tokens").isNotNull().alias("cached"),
    )


def _digest(tokenizer: SharedTokenizer) -> Column:
    """Return 128 bits of the text's SHA-256, collapsing whitespace first if the tokenizer does."""
    text = col("text")
    if tokenizer.collapses_space:
        text = regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return substring(sha2(text, 256), 1, 32)


def _cache_miss_key() -> Column:
    return struct("digest", "doc_id").alias("miss")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read and deduplicate the cache, since concurrent runs may append the same digest."""
    paths = [cache_path] if storage.exists(spark, cache_path) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths).dropDuplicates(["digest"])


def _encode(uncached: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, ENCODE_BYTES):
            lengths = pc.list_value_length(tokenizer.encode(batch["text"]))
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": lengths.cast(pa.int64())}
            )

    return uncached.select("miss.digest", "text").mapInArrow(
        count_batch_tokens, _CACHE_SCHEMA
    )
