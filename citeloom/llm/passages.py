"""Passage-level deduplication using a sparse suffix array over the whole corpus.

A *window* is a sequence of `min_words` consecutive words. Its *seed* is its n-gram with the smallest
hash, and its *minimiser* is the position where the seed starts. Identical windows have the same
minimiser, so only suffixes starting at minimisers are indexed, about one in twenty. Each represents
the consecutive windows that selected it, which together form its *context*.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat,
    count,
    pmod,
    struct,
    xxhash64,
)

from citeloom.llm.arrays import (
    Batches,
    limit_batch_bytes,
    lengths_to_bounds,
    bytes_to_texts,
    to_list_array,
    segment_indices,
    concat_ranges,
    run_bounds,
    run_starts,
    to_struct_array,
    segment_sums,
    window_hashes,
)
from citeloom.llm.frames import ROW_KEY_SCHEMA, row_key, save, sanitize_text
from citeloom.llm.words import Words
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.scratch import release

_MINIMISERS_SCHEMA = f"{ROW_KEY_SCHEMA}, seed bigint, start int, position int, end int"
_SUFFIXES_SCHEMA = f"{_MINIMISERS_SCHEMA}, copies bigint, before binary, suffix binary"
_SPANS_SCHEMA = f"{ROW_KEY_SCHEMA}, seed bigint, start bigint, end bigint, is_copy boolean, digest bigint"
_CLEANED_SCHEMA = """doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words bigint,
    removed_spans array<struct<start: bigint, end: bigint>>, text string"""

_SUFFIXES_PER_BATCH = 4096


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    seed_words: int = 12,
    bucket_size: int = 256,
) -> DataFrame:
    """Remove repeated passages of at least `min_words` words, keeping the first occurrence.

    Text is split on ASCII whitespace, and words are compared by 64-bit hash. Occurrences are ordered
    by document id, then by position in the document. For each row, returns `doc_id`, `n_words`,
    `n_repeated_words` (including first occurrences), `n_removed_words`, `removed_spans` (as word
    offsets) and the remaining `text`.

    Indexed suffixes are bucketed by seed and sorted. Each is compared with its neighbours, and
    matches are extended left and right. Seeds with more than `bucket_size` suffixes are salted
    across several buckets. Windows not identified as duplicates by a neighbour are then compared by
    digest, so the result is complete regardless of bucketing.

    Null text is treated as empty. Texts are never truncated. Rows with the same id and text count as
    one document and get the same result. Null ids sort first. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("A seed needs from 1 to min_words words")
    texts = docs.select(row_key(), sanitize_text())
    minimisers = save(
        texts.mapInArrow(
            partial(_select_minimisers, min_words, seed_words), _MINIMISERS_SCHEMA
        )
    )
    # A suffix with a unique seed has nothing to match, so skip fetching its text.
    shared_seeds = (
        minimisers.groupBy("seed")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    suffix = struct("seed", "start", "position", "end", "copies")
    by_doc = left_or_inner_lookup_join(minimisers, shared_seeds, "seed").groupBy("key")
    candidates = save(by_doc.agg(collect_set(suffix).alias("suffixes")))
    release(minimisers)

    salt = pmod(xxhash64("key", "position"), ceil(col("copies") / bucket_size))
    compared = save(
        texts.join(candidates, "key")
        .mapInArrow(_extract_suffixes, _SUFFIXES_SCHEMA)
        .repartition("seed", salt)
        .sortWithinPartitions("seed", "suffix", "key", "position")
        .withColumn("text", concat("before", "suffix"))
        .drop("before", "suffix")
        .mapInArrow(partial(_compare_neighbours, min_words), _SPANS_SCHEMA)
    )
    matched = compared.filter(col("digest").isNull())
    spans = matched.unionByName(
        _resolve_ambiguous_windows(compared.filter(col("digest").isNotNull()))
    )
    span = struct("start", "end", "is_copy")
    spans_by_doc = save(spans.groupBy("key").agg(collect_set(span).alias("spans")))
    release(candidates, compared)
    return texts.join(spans_by_doc, "key", "left").mapInArrow(
        _remove_duplicate_spans, _CLEANED_SCHEMA
    )


def _select_minimisers(min_words: int, seed_words: int, batches: Batches) -> Batches:
    """Yield each minimiser's `position` and `seed`, with the `start` and `end` of its context."""
    for batch in limit_batch_bytes(batches):
        words = Words(batch["text"])
        seeds = window_hashes(words.hashes(), seed_words)
        windows = words.window_starts(min_words)
        minimisers = _leftmost_minima(seeds, min_words - seed_words + 1)[windows]
        runs = run_bounds(minimisers)
        positions = minimisers[runs[:-1]]
        rows = segment_indices(positions, words.bounds)
        word_offsets = {
            "start": windows[runs[:-1]],
            "position": positions,
            "end": windows[runs[1:] - 1] + min_words,
        }
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "seed": seeds[positions].view(np.int64)}
            | {
                name: (offsets - words.bounds[rows]).astype(np.int32)
                for name, offsets in word_offsets.items()
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_suffixes(batches: Batches) -> Batches:
    """Extract each candidate's context, split at its minimiser into `before` and `suffix`."""
    for batch in limit_batch_bytes(batches):
        words = Words(batch["text"])
        data, parent_rows = (
            words.data.tobytes(),
            batch["suffixes"].value_parent_indices().to_numpy(),
        )
        candidates = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
        for offset in range(0, len(candidates), _SUFFIXES_PER_BATCH):
            chunk = candidates.slice(offset, _SUFFIXES_PER_BATCH)
            rows = parent_rows[offset : offset + len(chunk)]
            start, position, end = (
                words.bounds[rows] + chunk[name].to_numpy()
                for name in ("start", "position", "end")
            )
            byte_offsets = [
                words.starts[start],
                words.starts[position],
                words.ends[end - 1],
            ]
            for name, byte_starts, byte_ends in zip(
                ("before", "suffix"), byte_offsets, byte_offsets[1:]
            ):
                slices = [
                    data[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())
                ]
                chunk = chunk.append_column(name, pa.array(slices, pa.binary()))
            yield chunk.add_column(0, "key", batch["key"].take(rows))


def _compare_neighbours(min_words: int, batches: Batches) -> Batches:
    """Yield spans that match an adjacent suffix, then the ambiguous windows with their `digest`."""
    for batch in limit_batch_bytes(batches):
        words = Words(batch["text"])
        seeds = batch["seed"].to_numpy()
        hashes = words.hashes()
        doc_offsets = words.bounds[:-1] - batch["start"].to_numpy()
        anchors = doc_offsets + batch["position"].to_numpy()
        rank = _corpus_order(batch)

        pair_starts = np.flatnonzero(
            (seeds[1:] == seeds[:-1]) & (rank[1:] != rank[:-1])
        )
        swapped = rank[pair_starts] > rank[pair_starts + 1]
        pairs = np.stack([pair_starts + swapped, pair_starts + 1 - swapped])
        right = _match_lengths(
            hashes, anchors[pairs], (words.bounds[1:] - anchors)[pairs], 1
        )
        left = _match_lengths(
            hashes, anchors[pairs] - 1, (anchors - words.bounds[:-1])[pairs], -1
        )
        is_match = left + right >= min_words
        (earlier, later), left, length = (
            pairs[:, is_match],
            left[is_match],
            (left + right)[is_match],
        )
        for rows in (earlier, later):
            yield _build_span_batch(
                batch,
                rows,
                anchors[rows] - doc_offsets[rows] - left,
                length,
                rows is later,
            )

        is_ambiguous = np.zeros(len(hashes), bool)
        is_ambiguous[words.window_starts(min_words)] = True
        is_ambiguous[concat_ranges(anchors[later] - left, length - min_words + 1)] = (
            False
        )
        is_ambiguous &= np.repeat(
            _may_hide_match(batch, words, is_ambiguous), words.counts
        )
        starts = np.flatnonzero(is_ambiguous)
        rows = segment_indices(starts, words.bounds)
        digests = window_hashes(hashes, min_words)[starts]
        yield _build_span_batch(
            batch,
            rows,
            starts - doc_offsets[rows],
            min_words,
            False,
            digests.view(np.int64),
        )


def _corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Return dense ranks by `key` and `position`, matching Spark's sort order."""
    key = batch["key"]
    sort_keys = (
        batch["position"],
        key.field("version"),
        key.field("doc_id").fill_null(-(2**63)),
    )
    sort_keys = [column.to_numpy() for column in sort_keys]
    order = np.lexsort(sort_keys)
    rank = np.empty(len(batch), np.int64)
    rank[order] = np.any(
        [run_starts(column[order]) for column in sort_keys], axis=0
    ).cumsum()
    return rank


def _match_lengths(
    hashes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray, step: int
) -> np.ndarray:
    """Count matching words from each pair of starts in direction `step`, capped by both `max_lengths`."""
    limit = max_lengths.min(axis=0)
    length = np.zeros_like(limit)
    active = np.flatnonzero(limit > 0)
    while len(active):
        hashes_a, hashes_b = hashes[starts[:, active] + step * length[active]]
        active = active[hashes_a == hashes_b]
        length[active] += 1
        active = active[length[active] < limit[active]]
    return length


def _may_hide_match(
    batch: pa.RecordBatch, words: Words, is_ambiguous: np.ndarray
) -> np.ndarray:
    """Flag suffixes for which comparing neighbours may have missed a match.

    False if the batch holds all of a seed's suffixes and either there are only two or at most one
    has ambiguous windows.
    """
    group_bounds = run_bounds(batch["seed"].to_numpy())
    sizes = np.diff(group_bounds)
    n_ambiguous = segment_sums(
        segment_sums(is_ambiguous, words.bounds) > 0, group_bounds
    )
    is_partial_group = sizes < batch["copies"].to_numpy()[group_bounds[:-1]]
    return np.repeat(is_partial_group | (sizes > 2) & (n_ambiguous > 1), sizes)


def _build_span_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    is_copy: bool,
    digests: np.ndarray | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "seed": batch["seed"].take(rows),
            "start": starts,
            "end": starts + lengths,
            "is_copy": np.full(len(rows), is_copy),
            "digest": pa.nulls(len(rows), pa.int64()) if digests is None else digests,
        }
    )


def _resolve_ambiguous_windows(windows: DataFrame) -> DataFrame:
    """Return the ambiguous windows whose digest repeats, marking all but the first as copies.

    Comparing neighbours never marks a first occurrence as a copy, so the input includes them.
    """
    location = struct("key", "start")
    occurrences = windows.groupBy("seed", "digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    repeated_digests = occurrences.filter(
        col("first") != col("last")
    ).withColumnRenamed("seed", "of_seed")
    repeated = left_or_inner_lookup_join(windows, repeated_digests, "digest").filter(
        col("seed") == col("of_seed")
    )
    return repeated.withColumn("is_copy", location != col("first")).select(
        *windows.columns
    )


def _remove_duplicate_spans(batches: Batches) -> Batches:
    """Remove duplicate spans and their trailing whitespace from each text."""
    for batch in limit_batch_bytes(batches):
        words, spans = Words(batch["text"]), batch["spans"].flatten()
        doc_offsets = words.bounds[batch["spans"].value_parent_indices().to_numpy()]
        starts, ends = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        is_copy = spans.field("is_copy").to_numpy(zero_copy_only=False)
        repeated = _merge(starts, ends, words.bounds)
        starts, ends, bounds = removed = _merge(
            starts[is_copy], ends[is_copy], words.bounds
        )

        rows = segment_indices(starts, words.bounds)
        byte_starts = words.starts[starts]
        next_word_starts = np.append(words.starts, len(words.data))[ends]
        byte_ends = np.minimum(next_word_starts, words.byte_bounds[rows + 1])
        kept_chunks = np.split(
            words.data, np.stack([byte_starts, byte_ends], axis=1).ravel()
        )[::2]
        byte_bounds = (
            words.byte_bounds - lengths_to_bounds(byte_ends - byte_starts)[bounds]
        )
        relative_spans = to_struct_array(
            start=starts - words.bounds[rows], end=ends - words.bounds[rows]
        )
        n_repeated, n_removed = (
            segment_sums(b - a, span_bounds)
            for a, b, span_bounds in (repeated, removed)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "n_repeated_words": n_repeated,
                "n_removed_words": n_removed,
                "removed_spans": to_list_array(relative_spans, bounds),
                "text": bytes_to_texts(np.concatenate(kept_chunks), byte_bounds).cast(
                    pa.string()
                ),
            }
        )


def _merge(
    starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans in each text and return starts, ends and per-text bounds."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = run_starts(segment_indices(starts, text_bounds))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        np.searchsorted(starts[is_new_span], text_bounds),
    )
