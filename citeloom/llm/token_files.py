"""Read and write a corpus as range-coded token ids.

A token directory has one Parquet file per `shard` (a range of document ids), so it works with
Spark's commit protocol and any file system. Each row holds one `block` (see `range_coder`), the
`doc_ids` and `lengths` of its documents, and its token `offset` within the shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from citeloom.llm.arrays import (
    Batches,
    limit_batch_bytes,
    lengths_to_bounds,
    to_list_array,
)
from citeloom.llm.frames import TEXT_DEFAULTS, doc_id, sanitize_text
from citeloom.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from citeloom.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from citeloom.session import temporary_defaults

_BLOCKS_SCHEMA = """shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,
    block binary"""

# Tuned for a small number of large, already compressed rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_ids: int = 2**22,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `path` in `doc_id` order.

    Documents are never split across blocks. A block is flushed once it holds at least `block_ids`
    tokens, so a very long text produces a larger block.

    Null text is treated as empty and yields only `end_id`. Every row is written: duplicate ids are
    ordered by a hash of the text, and null ids sort last. Empty input produces a directory with no
    blocks. Other columns are ignored. The write fails if `path` already exists.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    vocab_size = max(tokenizer.size, end_id + 1)
    if end_id < 0 or vocab_size > MAX_VOCABULARY:
        raise ValueError(f"Ids must lie from 0 to below {MAX_VOCABULARY}")

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, ENCODE_BYTES):
            encoded = tokenizer.encode(batch["text"])
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id)
            terminated_ids = to_list_array(ids, bounds + np.arange(len(bounds)))
            yield batch.select(["shard", "doc_id"]).append_column("ids", terminated_ids)

    def encode_batches(batches: Batches) -> Batches:
        offset = 0
        for rows in _fill_blocks(tokenize_batches(batches), block_ids):
            ids = rows["ids"].combine_chunks()
            lengths = ids.value_lengths().cast(pa.int64())
            block_bounds = np.array([0, len(rows)])
            block = encode_block(ids.flatten().to_numpy(), vocab_size)
            yield pa.record_batch(
                {
                    "shard": rows["shard"][:1].combine_chunks(),
                    "offset": [offset],
                    "n_ids": [len(ids.flatten())],
                    "doc_ids": to_list_array(
                        rows["doc_id"].combine_chunks(), block_bounds
                    ),
                    "lengths": to_list_array(lengths, block_bounds),
                    "block": [block],
                }
            )
            offset += len(ids.flatten())

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    blocks = (
        docs.select(doc_id(), sanitize_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_batches, _BLOCKS_SCHEMA)
    )
    with temporary_defaults(docs.sparkSession, TEXT_DEFAULTS):
        blocks.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    If `packed` is set, `ids` is a binary column of little-endian unsigned 32-bit integers. A
    corrupt block fails the job.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for offset, doc_ids, lengths, block in zip(*batch.columns):
                ids = decode_block(block.as_py())
                bounds = lengths_to_bounds(lengths.values.to_numpy())
                if bounds[-1] != len(ids):
                    raise CorruptBlockError(
                        "A block's documents do not add up to its ids"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": offset.as_py() + bounds[:-1],
                        "n_tokens": lengths.values,
                        "ids": (
                            _pack_ids(ids, bounds)
                            if packed
                            else to_list_array(ids, bounds)
                        ),
                    }
                )

    ids_type = "binary" if packed else "array<int>"
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # Safe to broadcast: one small row per file is less than the file listing any scan holds.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    return (
        blocks.join(
            broadcast(shard_sizes.select("shard", shard_offset.alias("before"))),
            "shard",
        )
        .select(
            (col("before") + col("offset")).alias("offset"),
            "doc_ids",
            "lengths",
            "block",
        )
        .mapInArrow(
            decode_batches,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )
    )


def _fill_blocks(batches: Batches, block_ids: int) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        while len(batch):
            end_offsets = n_tokens + np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(np.searchsorted(end_offsets, block_ids) + 1, len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            n_tokens = end_offsets[n_rows - 1]
            if n_tokens >= block_ids:
                yield pa.Table.from_batches(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = (4 * bounds).astype(np.int32), np.ascontiguousarray(ids, "<i4")
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )
