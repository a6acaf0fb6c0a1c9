"""Near-duplicate document clustering using SetSketch LSH banding and exact Jaccard verification."""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from citeloom.algorithms.components import component_labels
from citeloom.llm.arrays import (
    Batches,
    limit_batch_bytes,
    lengths_to_bounds,
    texts_to_bytes,
    to_list_array,
    concat_ranges,
    run_starts,
    window_hashes,
)
from citeloom.llm.frames import (
    ROW_KEY_SCHEMA,
    TEXT_DEFAULTS,
    keyed_rows,
    row_key,
    save,
    sanitize_text,
)
from citeloom.llm.setsketch import estimate_jaccard, sketch_sets
from citeloom.llm.words import Words
from citeloom.operators.joins import join_link_endpoints, left_or_inner_lookup_join
from citeloom.operators.ranking import top_per_group
from citeloom.scratch import release
from citeloom.session import temporary_defaults

_SKETCHES_SCHEMA = f"{ROW_KEY_SCHEMA}, size bigint, digest string, registers binary"

# Log-likelihood ratio cutoff for the prefilter. A true match is rejected about once in 10**8 times.
_REJECTION_THRESHOLD = 18
_FIRST_HUBS, _MOST_HUBS = 128, 1000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 40,
    band_registers: int = 4,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns `key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Each document is represented as a set of 64-bit hashes of `shingle_words`-word shingles. Text is
    split on ASCII whitespace and A-Z is lowercased; a text with fewer words yields one shingle. Two
    documents match if their Jaccard similarity is at least `min_percent` percent. `component_id` is
    the smallest id in the connected component, and the document with that id is kept.

    Identical shingle sets are deduplicated first. The rest share an LSH bucket if any band of their
    sketches is equal. With the defaults, a pair at exactly 75% is missed once in four million times.
    Each member is compared with its bucket's hub (the most central member), first by sketch
    estimate and then on the full sets. `_link_unresolved_members` handles members that remain in
    different components. Bucket sizes are not capped.

    Null texts and texts without words have no shingles and no matches. Texts are never truncated.
    Every row gets a result based on its own text, even if it is a duplicate or shares an id. A row
    with a null id is kept only if all ids in its cluster are null. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = docs.select(row_key(), sanitize_text())
    sketch_fn = partial(_sketch_batches, shingle_words, bands * band_registers)
    row_id = monotonically_increasing_id()
    sketches = save(
        texts.mapInArrow(sketch_fn, _SKETCHES_SCHEMA).withColumn("id", row_id)
    )
    by_digest = sketches.filter(col("size") > 0).groupBy("digest")
    representatives = save(
        by_digest.agg(F.min("id").alias("id"), F.min("key.doc_id").alias("first"))
    )
    unique_sketches = sketches.join(representatives, "id", "left_semi")

    hub_edges = _build_lsh_buckets(unique_sketches, bands, 2 * band_registers)
    pairs = hub_edges.select("source", "target").distinct()
    candidate_ids = hub_edges.select(
        explode(array("source", "target")).alias("id")
    ).distinct()
    sets = _fetch_shingle_sets(
        texts, save(sketches.drop("digest").join(candidate_ids, "id")), shingle_words
    )
    labels = _label_components(
        _verify_pairs(_prefilter_pairs(pairs, sets, min_percent), sets, min_percent)
    )
    labels = _link_unresolved_members(
        sets, _find_unresolved_members(hub_edges, labels), labels, min_percent
    )

    labeled = representatives.join(labels, "id")
    min_doc_ids = labeled.groupBy("group").agg(F.min("first").alias("group_first"))
    component_ids = left_or_inner_lookup_join(labels, min_doc_ids, "group").select(
        "id", "group_first"
    )
    digest_lookup = representatives.join(component_ids, "id", "left")
    digest_lookup = save(
        digest_lookup.select("digest", coalesce("group_first", "first").alias("first"))
    )
    release(representatives, hub_edges, sets, labels)
    component_id = coalesce("first", "key.doc_id")
    return sketches.join(digest_lookup, "digest", "left").select(
        "key",
        "key.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the row with the smallest id in each `find_near_duplicates` cluster, with all columns.

    Rows with the same id and text are deduplicated. Rows that tie on id but differ in text are all kept.
    """
    kept = find_near_duplicates(docs, **options).filter("kept")
    keys = save(kept.select("key"))
    return (
        keyed_rows(docs)
        .join(keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and their per-text bounds."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `width` words still yields a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    shingles = window_hashes(padded, width)[concat_ranges(starts, counts)]
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = np.append(run_starts(shingles), True)
    is_distinct[bounds] = True
    return shingles[is_distinct[:-1]], lengths_to_bounds(is_distinct)[bounds]


def _sketch_batches(width: int, n_registers: int, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches):
        shingles, bounds = shingle_sets(batch["text"], width)
        sets = (shingles[start:end] for start, end in pairwise(bounds.tolist()))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": np.diff(bounds),
                "digest": [
                    hashlib.sha256(shingle_set).hexdigest()[:32] for shingle_set in sets
                ],
                "registers": [
                    row.tobytes() for row in sketch_sets(shingles, bounds, n_registers)
                ],
            }
        )


def _build_lsh_buckets(sketches: DataFrame, bands: int, band_bytes: int) -> DataFrame:
    """Return an edge from each LSH `bucket` member (`source`) to the bucket's hub (`target`).

    The hub is the member with the largest total bucket size. Among near-duplicates this is the
    original, and it is usually the same across bands, so each member is compared with few hubs.
    """
    band_values = (
        substring("registers", 1 + band * band_bytes, band_bytes)
        for band in range(bands)
    )
    buckets = array(
        *(xxhash64(lit(band), value) for band, value in enumerate(band_values))
    )
    banded = sketches.select("id", explode(buckets).alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("id")).alias("reach")
    members = save(
        left_or_inner_lookup_join(banded, shared_buckets, "bucket").select(
            "bucket", "id", centrality
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("reach", "id"))["id"].alias("target")
    )
    hub_edges = left_or_inner_lookup_join(members, hubs, "bucket").filter(
        col("id") != col("target")
    )
    hub_edges = save(hub_edges.select("bucket", col("id").alias("source"), "target"))
    release(members)
    return hub_edges


def _fetch_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the `id`, `size`, `registers` and full `shingles` set of each candidate document."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            shingles, bounds = shingle_sets(batch["text"], width)
            column = to_list_array(shingles.view(np.int64), bounds)
            yield batch.select(["id", "size", "registers"]).append_column(
                "shingles", column
            )

    candidate_texts = texts.join(candidates, "key").dropDuplicates(["key"])
    schema = "id bigint, size bigint, registers binary, shingles array<bigint>"
    sets = save(candidate_texts.mapInArrow(add_shingles, schema))
    release(candidates)
    return sets


def _prefilter_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Drop candidate pairs ruled out by their set sizes or their estimated Jaccard similarity."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            source_registers, target_registers = (
                texts_to_bytes(batch[name])[0].view("<u2").reshape(len(batch), -1)
                for name in ("source_registers", "target_registers")
            )
            sizes = batch["source_size"].to_numpy(), batch["target_size"].to_numpy()
            _, log_ratio = estimate_jaccard(
                source_registers,
                target_registers,
                sizes[0] / sum(sizes),
                min_percent / 100,
            )
            passes_size_filter = 100 * np.minimum(*sizes) >= min_percent * np.maximum(
                *sizes
            )
            ids = batch.select(["source", "target"])
            yield ids.filter(passes_size_filter & (log_ratio < _REJECTION_THRESHOLD))

    return join_link_endpoints(pairs, sets.drop("shingles")).mapInArrow(
        filter_batches, pairs.schema
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least `min_percent` percent."""
    overlap = size(array_intersect("source_shingles", "target_shingles")).cast("bigint")
    is_match = (100 + min_percent) * overlap >= min_percent * (
        col("source_size") + col("target_size")
    )
    return (
        join_link_endpoints(pairs, sets.drop("registers"))
        .filter(is_match)
        .select(*pairs.columns)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return the connected component (`group`) of each `id` in the edge list."""
    with temporary_defaults(edges.sparkSession, TEXT_DEFAULTS):
        saved_edges = save(edges.toDF("source", "target"))
        labels = component_labels(saved_edges)
    release(saved_edges)
    return labels


def _with_group(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "id", "left").withColumn("group", coalesce("group", "id"))


def _find_unresolved_members(hub_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `id` and `group` of non-hub members in buckets where they span multiple groups."""
    members = _with_group(hub_edges.select("bucket", col("source").alias("id")), labels)
    mixed_buckets = (
        members.groupBy("bucket").agg(_spans_groups()).filter("spans_groups")
    )
    return (
        left_or_inner_lookup_join(members, mixed_buckets, "bucket", "left_semi")
        .select("id", "group")
        .distinct()
    )


def _spans_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("spans_groups")


def _link_unresolved_members(
    sets: DataFrame, unresolved: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame:
    """Find all remaining matches among unresolved members and return the updated component labels.

    Members are re-bucketed by their rarest shingles (prefix filtering). This is exact and separates
    documents that share only a common passage. Each iteration takes a bounded number of a bucket's
    smallest members as hubs, compares them with size-compatible members of other groups, and then
    removes them from the bucket. This repeats until each bucket's remaining members are in one group.
    """
    entries = _filter_unresolved_entries(
        _build_prefix_index(sets.join(unresolved, "id"), min_percent)
    )
    n_hubs = _FIRST_HUBS
    can_be_hub = col("size") <= col("largest_partner")
    while not entries.isEmpty():
        hubs = top_per_group(
            entries.filter(can_be_hub), ["shingle"], ["size", "id"], n_hubs
        )
        hubs = save(hubs.select("shingle", struct(*entries.columns).alias("hub")))
        pairs = left_or_inner_lookup_join(entries, hubs, "shingle").filter(
            (col("group") != col("hub.group"))
            & (struct("size", "id") > struct("hub.size", "hub.id"))
            & (col("size") <= col("hub.largest_partner"))
            & (col("hub.size") <= col("largest_partner"))
        )
        pairs = pairs.select("id", "hub.id", "group", "hub.group")
        pairs = pairs.toDF("source", "target", "one", "other").distinct()
        edges = _verify_pairs(pairs, sets, min_percent).select("one", "other")
        to_release = [entries, hubs, labels]
        labels = _label_components(edges.union(labels.select("id", "group")))
        remaining = entries.join(
            hubs.select("shingle", "hub.id"), ["shingle", "id"], "left_anti"
        )
        entries = _filter_unresolved_entries(
            _with_group(remaining.drop("group"), labels)
        )
        n_hubs = min(8 * n_hubs, _MOST_HUBS)
        release(*to_release)
    release(entries)
    return labels


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each set by the shingles that could be the rarest it shares with a match in another group.

    Any other shared shingle must be more frequent, which bounds the overlap and therefore the
    maximum size of a matching set (`largest_partner`).
    """
    postings = sets.select("id", "group", "size", explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), _spans_groups()
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("bigint")
    max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - col(
        "size"
    )
    return (
        left_or_inner_lookup_join(
            postings, doc_frequencies.filter("spans_groups"), "shingle"
        )
        .select(*postings.columns, max_match_size.alias("largest_partner"))
        .filter(100 * col("largest_partner") >= min_percent * col("size"))
    )


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries in multi-group buckets that are size-compatible with the smallest eligible hub."""
    entries = save(entries)
    if entries.isEmpty():
        return entries
    hub_size = when(col("size") <= col("largest_partner"), col("size"))
    buckets = entries.groupBy("shingle").agg(
        F.min(hub_size).alias("smallest"), _spans_groups()
    )
    buckets = save(buckets.filter("spans_groups and smallest is not null"))
    compatible = entries.join(buckets, "shingle").filter("smallest <= largest_partner")
    compatible = save(compatible.select(*entries.columns))
    release(entries, buckets)
    return compatible
