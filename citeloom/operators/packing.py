"""Pack records into JSON documents with a maximum size in bytes.

The bytes a link adds depend on which nodes the document already contains, which no window function
can express. So Spark serializes, joins and partitions the records, and each task builds documents
sequentially from its Arrow batches, keeping its nodes and about one document in memory at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from citeloom.functions.records import to_json_with_nulls
from citeloom.operators.graph import Graph, link_ends
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.rows import union_all

# Pre-serialized JSON. If present, this column is written as is and all others are ignored.
RENDERED_JSON_COLUMN = "_json"

_LINK_DOCUMENT_TEMPLATE = b'{"nodes":[%(shared)b],"links":[%(records)b]}'
_NODE_DOCUMENT_TEMPLATE = b'{"nodes":[%(records)b],"links":[]}'
_ARRAY_DOCUMENT_TEMPLATE = b"[%(records)b]"
_BYTES_PER_TASK = 128 * 2**20
_ROWS_PER_BLOCK = 100_000

Batches = Iterator[pa.RecordBatch]


def pack_links(
    graph: Graph,
    max_bytes: int,
    cluster_key: Column | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    """Pack a graph into node-link documents: each link once, its endpoints once per document.

    No document exceeds `max_bytes`, including its trailing newline, unless it holds a single link.
    Links with the same `cluster_key` (by default, the same source) are packed together to reduce
    node duplication across documents. Each key value must cover only a few links. The links should
    be materialized, so that a retried task reads them in the same order. A dangling link fails
    the job.

    If `rank_col` names a node column, all nodes, including isolated ones, are written first in that
    order. The column itself is not written.
    """
    if cluster_key is None:
        # Cluster only within a block of rows, so a high-degree source still spreads across tasks.
        cluster_key = xxhash64(
            "source", floor(monotonically_increasing_id() / _ROWS_PER_BLOCK)
        )
    node_record = _serialize_record(
        graph.nodes.drop(rank_col) if rank_col else graph.nodes
    )
    nodes = graph.nodes.select("id", node_record.alias("record"))
    num_tasks = _task_count(
        graph.links.select(_serialize_record(graph.links).alias("record")),
        nodes,
        max_bytes,
    )
    keyed_links = graph.links.withColumn("_bundle", xxhash64(cluster_key))
    links = keyed_links.withColumn("_task", pmod("_bundle", lit(num_tasks)).cast("int"))
    # Send each node record once to every task that needs it, so the links are shuffled only once.
    node_tasks = (
        link_ends(links, "_task").groupBy("id").agg(collect_set("_task").alias("tasks"))
    )
    task_nodes = left_or_inner_lookup_join(node_tasks, nodes, "id").select(
        "id", "record", explode("tasks")
    )
    if rank_col:
        task_nodes = task_nodes.union(nodes.withColumn("task", lit(0)))
        # These rows have a null `_bundle`, so they sort before the links of the first task.
        ranked_nodes = graph.nodes.select("id", rank_col, lit(0)).toDF(
            "source", "_rank", "_task"
        )
        links = union_all([links, ranked_nodes])
    task_nodes = task_nodes.toDF("source", "_node", "_task").withColumn(
        "_rank", lit(None).cast("int")
    )
    is_link = col("_bundle").isNotNull()
    node_ids = when(is_link, array("source", "target")).otherwise(array("source"))
    sorted_df = (
        union_all([links, task_nodes])
        .repartitionById(num_tasks, "_task")
        .sortWithinPartitions("_bundle", isnull("_node"), "_rank")
        .select(
            when(is_link, _serialize_record(graph.links)),
            node_ids.cast("array<string>"),
            "_node",
        )
        .toDF("record", "ids", "node")
    )
    return _build_documents(
        sorted_df,
        _with_node_records(_make_document_packer(_LINK_DOCUMENT_TEMPLATE, max_bytes)),
    )


def pack_nodes(nodes: DataFrame, max_bytes: int) -> DataFrame:
    """Pack nodes into node-link documents with no links, writing each node once."""
    return _pack_rows(
        nodes.select(_serialize_record(nodes), _empty_shared_records()),
        _NODE_DOCUMENT_TEMPLATE,
        max_bytes,
    )


def pack_records(df: DataFrame, max_bytes: int) -> DataFrame:
    """Pack rows into JSON arrays, writing each row once."""
    return _pack_rows(
        df.select(_serialize_record(df), _empty_shared_records()),
        _ARRAY_DOCUMENT_TEMPLATE,
        max_bytes,
    )


def _task_count(links: DataFrame, nodes: DataFrame, max_bytes: int) -> int:
    """Choose enough tasks to bound the bytes per task.

    Use more, up to the default parallelism, if there is enough data for each to fill a document.
    """
    record_size = octet_length("record")
    stats = links.select(
        count("*"), F.sum(record_size), nodes.select(avg(record_size)).scalar()
    ).first()
    link_count, link_bytes, avg_node_bytes = (stat or 0 for stat in stats)
    min_tasks = math.ceil(
        (link_bytes + 2 * link_count * avg_node_bytes) / _BYTES_PER_TASK
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    return max(1, min_tasks, min(parallelism, math.ceil(link_bytes / max_bytes)))


def _serialize_record(df: DataFrame) -> Column:
    if RENDERED_JSON_COLUMN in df.columns:
        return col(RENDERED_JSON_COLUMN).cast("binary")
    return to_json_with_nulls(struct(*(f"`{name}`" for name in df.columns))).cast(
        "binary"
    )


def _empty_shared_records() -> Column:
    return array().cast("array<binary>")


def _pack_rows(df: DataFrame, template: bytes, max_bytes: int) -> DataFrame:
    return _build_documents(
        df.toDF("record", "shared"), _make_document_packer(template, max_bytes)
    )


def _build_documents(df: DataFrame, packer: Callable[[Batches], Batches]) -> DataFrame:
    def emit_documents(batches: Batches) -> Batches:
        for batch in packer(batches):
            yield batch
            # The worker retains the last batch it sent, so emit an empty one to free the document.
            batch = pa.RecordBatch.from_pylist([], batch.schema)
            yield batch

    return df.mapInArrow(emit_documents, "text binary").select(
        col("text").cast("string")
    )


def _with_node_records(
    packer: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap `packer` to resolve each row's `ids` to the `node` records at the start of the partition.

    Records are appended to one buffer that grows in place, since concatenating batches would hold
    them in memory twice. Rows reference that buffer through dictionary indices.
    """

    def append_records(offsets: bytearray, data: bytearray, records: pa.Array) -> None:
        end_offsets = len(data) + np.cumsum(
            pc.binary_length(records).to_numpy(), dtype=np.int64
        )
        offsets += end_offsets.tobytes()
        list_array = pa.ListArray.from_arrays(
            [0, len(records)], records.cast(pa.binary())
        )
        data += pc.binary_join(list_array, b"")[0].as_buffer()

    def view_as_array(offsets: bytearray, data: bytearray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) // 8 - 1, buffers)

    def find_node_indices(endpoints: pa.Array, node_ids: pa.Array) -> pa.Array:
        """Return each endpoint's index in `node_ids` without building a hash table of all ids."""
        used_indices = pc.indices_nonzero(pc.is_in(node_ids, endpoints))
        indices = used_indices.take(pc.index_in(endpoints, node_ids.take(used_indices)))
        if indices.null_count:
            raise ValueError(
                "A link's end is no node; set it aside with split_dangling"
            )
        return indices

    def resolve_nodes(batches: Batches) -> Batches:
        node_ids = pa.array([], pa.string())
        offsets = bytearray(8)
        data = bytearray()
        for batch in batches:
            num_nodes = batch.num_rows - batch["node"].null_count
            if num_nodes:
                node_ids = pa.concat_arrays(
                    [node_ids, batch["ids"][:num_nodes].flatten().cast(node_ids.type)]
                )
                append_records(offsets, data, batch["node"][:num_nodes])
            if (rows := batch.slice(num_nodes)).num_rows:
                indices = find_node_indices(
                    rows["ids"].flatten().cast(node_ids.type), node_ids
                )
                list_offsets = np.append(
                    0, np.cumsum(rows["ids"].value_lengths().to_numpy())
                )
                records = pa.DictionaryArray.from_arrays(
                    indices, view_as_array(offsets, data)
                )
                shared = pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), records
                )
                yield pa.record_batch({"record": rows["record"], "shared": shared})

    return lambda batches: packer(resolve_nodes(batches))


def _make_document_packer(
    template: bytes, max_bytes: int
) -> Callable[[Batches], Batches]:
    """Build the document packing function. It is self-contained, so executors need only PySpark."""
    max_payload_bytes = max_bytes - len(
        template % {b"shared": b"", b"records": b""} + b"\n"
    )
    before_records, _, suffix = template.partition(b"%(records)b")
    prefix, _, separator = before_records.partition(b"%(shared)b")

    def compute_cumulative_sizes(
        buffer: bytearray, item_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a list's byte size after appending 0, 1, ... items. Item sizes include a comma."""
        return np.maximum(
            len(buffer) + np.append(0, np.cumsum(item_sizes, dtype=np.int64)) - 1, 0
        )

    def count_within_limit(sizes: np.ndarray) -> int:
        return int(np.searchsorted(sizes, max_payload_bytes, side="right"))

    def append_items(buffer: bytearray, items: pa.Array) -> None:
        if len(items):
            list_array = pa.ListArray.from_arrays(
                [0, len(items)], items.cast(pa.binary())
            )
            buffer += pc.binary_join(list_array, b",")[0].as_buffer()
            buffer += b","

    def add_rows(
        batch: pa.RecordBatch,
        record_buf: bytearray,
        shared_buf: bytearray,
        seen_keys: set,
    ) -> int:
        """Add as many rows as fit, at least one if the document is empty, and return the count."""
        lengths = pc.binary_length(batch["record"]).fill_null(-1).to_numpy()
        sizes = compute_cumulative_sizes(record_buf, lengths + 1)[1:]
        batch = batch.slice(0, count_within_limit(sizes) + 1)
        items = batch["shared"].flatten()
        # Dictionary codes are assigned in order of first use, so a prefix of the rows needs only a
        # prefix of the dictionary.
        encoded = pc.dictionary_encode(
            items.indices if pa.types.is_dictionary(items.type) else items
        )
        distinct_counts = np.append(
            0, np.maximum.accumulate(encoded.indices.to_numpy()) + 1
        )
        shared_counts = distinct_counts[
            np.cumsum(batch["shared"].value_lengths().to_numpy())
        ]
        keys = encoded.dictionary.to_pylist()
        items = items.take(np.flatnonzero(np.diff(distinct_counts))).cast(
            pa.large_binary()
        )
        is_new = np.array([key not in seen_keys for key in keys], bool)
        added_bytes = (pc.binary_length(items).to_numpy() + 1) * is_new
        num_added = count_within_limit(
            sizes[: batch.num_rows]
            + compute_cumulative_sizes(shared_buf, added_bytes)[shared_counts]
        )
        if not (record_buf or shared_buf):
            num_added = max(1, num_added)
        if num_added:
            num_shared = shared_counts[num_added - 1]
            seen_keys.update(keys[:num_shared])
            append_items(shared_buf, items[:num_shared].filter(is_new[:num_shared]))
            append_items(record_buf, batch["record"][:num_added].drop_null())
        return num_added

    def finalize_document(
        record_buf: bytearray, shared_buf: bytearray
    ) -> pa.RecordBatch:
        """Assemble the document in place in `shared_buf` and return it as a zero-copy batch."""
        shared_buf[-1:] = separator
        shared_buf[:0] = prefix
        shared_buf += memoryview(record_buf)[:-1]
        shared_buf += suffix
        buffers = [
            None,
            pa.py_buffer(np.array([0, len(shared_buf)], np.int32)),
            pa.py_buffer(shared_buf),
        ]
        return pa.record_batch({"text": pa.Array.from_buffers(pa.binary(), 1, buffers)})

    def pack_batches(batches: Batches) -> Batches:
        record_buf = bytearray()
        shared_buf = bytearray()
        seen_keys = set()
        for batch in batches:
            while batch.num_rows:
                batch = batch.slice(add_rows(batch, record_buf, shared_buf, seen_keys))
                if batch.num_rows:
                    yield finalize_document(record_buf, shared_buf)
                    record_buf = bytearray()
                    shared_buf = bytearray()
                    seen_keys = set()
        if record_buf or shared_buf:
            yield finalize_document(record_buf, shared_buf)

    return pack_batches
