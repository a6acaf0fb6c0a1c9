"""Detect benchmark contamination in training documents, using one suffix array per shard."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
)

from citeloom.llm.arrays import (
    Batches,
    limit_batch_bytes,
    lengths_to_bounds,
    to_list_array,
    segment_indices,
    concat_ranges,
    run_bounds,
    run_starts,
    to_struct_array,
)
from citeloom.llm.frames import (
    ROW_KEY_SCHEMA,
    keyed_rows,
    let,
    row_key,
    save,
    sanitize_text,
)
from citeloom.llm.suffix_array import SEPARATOR, SuffixMatches, SuffixArray
from citeloom.llm.words import ALPHANUMERIC, Words

_SEARCH_RESULT_SCHEMA = f"""{ROW_KEY_SCHEMA}, n_words bigint, item_ids array<string>,
    matches array<struct<start: bigint, length: bigint, item_id: string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    block_chars: int = 8 * 2**20,
) -> DataFrame:
    """Search each document for every suffix of every benchmark item (`item_id`, `text`).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An exact
    match must span at least `window` words, or the entire item if the item is shorter. Returns
    each document's `key`, `doc_id` and `n_words`, along with:

    - `matches`: the `start` word offset, `length` and `item_id` of each maximal match;
    - `item_ids`: the ids of all matching items, as sorted strings;
    - `n_hit`: the number of words covered by any match;
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` of `n_words`.

    No text is shuffled. The benchmark is broadcast in blocks of at most `block_chars` plus one
    item, and each block requires one pass over the documents. Within a shard, searching for a
    suffix finds all occurrences of its first window, which are then extended to maximal matches.
    Both phases use doubling steps to avoid quadratic cost on long items or repetitive text.

    Null and empty texts have no words and never match, and an empty benchmark yields no matches.
    Long texts are searched in full. Rows are deduplicated by id and text, and a null id is treated
    as a regular value. Items that share an id are listed once; a null `item_id` becomes an empty
    string. Other columns are ignored, and empty `docs` returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(row_key(), sanitize_text())
    block_results = [
        texts.mapInArrow(
            partial(_search_shards, sc.broadcast(block)), _SEARCH_RESULT_SCHEMA
        )
        for block in _iter_query_blocks(benchmark, window, block_chars)
    ]
    merge_exprs = (
        let(sort_array(flatten(collect_set(name))), _deduplicate_sorted).alias(name)
        for name in ("item_ids", "matches")
    )
    doc_matches = (
        reduce(DataFrame.union, block_results)
        .groupBy("key", "n_words")
        .agg(*merge_exprs)
    )
    n_hit = col("n_hit")
    return doc_matches.select(
        "key.doc_id", "*", _count_covered_words(col("matches")).alias("n_hit")
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    return (
        keyed_rows(docs)
        .join(save(contaminated.select("key")), "key", "left_anti")
        .select("row.*")
    )


def _iter_query_blocks(
    benchmark: DataFrame, window: int, block_chars: int
) -> Iterator[dict]:
    items, n_chars = [], 0
    for item in benchmark.select(
        sanitize_text("item_id"), sanitize_text()
    ).toLocalIterator():
        if n_chars >= block_chars:
            yield _build_query(items, window)
            items, n_chars = [], 0
        items.append(item)
        n_chars += len(item.item_id) + len(item.text) + 1
    yield _build_query(items, window)


def _build_query(items: list, window: int) -> dict:
    """Encode the items' words as one sequence of `codes`, with a separator after each item.

    For each position, `item` holds the item index and `needed` the minimum match length in words.
    """
    texts = pa.array([item.text for item in items], pa.string())
    words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
    codes, vocabulary = words.coded()
    item_idx = np.repeat(np.arange(len(items), dtype=np.int32), words.counts + 1)
    return {
        "item_ids": pa.array([item.item_id for item in items], pa.string()),
        "vocabulary": vocabulary,
        "codes": np.insert(codes, words.bounds[1:], SEPARATOR),
        "item": item_idx,
        "needed": np.clip(words.counts, 1, window).astype(np.int32)[item_idx],
        "window": window,
    }


def _search_shards(block: Broadcast, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches):
        yield _search_shard(batch, block.value)


def _search_shard(batch: pa.RecordBatch, query: dict) -> pa.RecordBatch:
    words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    codes, vocabulary = words.coded()
    index = SuffixArray(np.insert(codes, words.bounds[1:], SEPARATOR))
    bounds = lengths_to_bounds(words.counts + 1)
    code_map = (
        pc.index_in(query["vocabulary"], value_set=vocabulary)
        .fill_null(SEPARATOR)
        .to_numpy()
    )
    query = query | {"codes": np.append(code_map, SEPARATOR)[query["codes"]]}

    candidates = index.search(query["codes"], query["needed"])
    suffixes = np.flatnonzero(candidates.length == query["needed"])
    hits = SuffixMatches(*(column[suffixes] for column in candidates))
    text_idx, item_idx = _find_text_item_pairs(
        index, bounds, hits, query["item"][suffixes]
    )
    starts, lengths, match_items = _longest_matches(index, query, suffixes, hits)
    matches = to_struct_array(
        start=starts - bounds[segment_indices(starts, bounds)],
        length=lengths,
        item_id=query["item_ids"].take(match_items),
    )
    item_bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_words": words.counts,
            "item_ids": to_list_array(query["item_ids"].take(item_idx), item_bounds),
            "matches": to_list_array(matches, np.searchsorted(starts, bounds)),
        }
    )


def _find_text_item_pairs(
    index: SuffixArray, bounds: np.ndarray, hits: SuffixMatches, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) index pairs that have a match, in ascending order."""
    unique_hits, window_ids = _distinct_pairs(hits.length, hits.low)
    counts = (hits.high - hits.low)[unique_hits]
    hit_windows = np.repeat(np.arange(len(unique_hits)), counts)
    hit_texts = segment_indices(
        index.order[concat_ranges(hits.low[unique_hits], counts)], bounds
    )
    # Deduplicate both sides before joining on the window, so repeated windows do not fan out.
    by_text = _distinct_pairs(hit_windows, hit_texts)[0]
    by_item = _distinct_pairs(window_ids, item_idx)[0]
    window_bounds = run_bounds(hit_windows[by_text])
    window_ids = window_ids[by_item]
    n_texts = np.diff(window_bounds)[window_ids]
    text_idx = hit_texts[by_text][concat_ranges(window_bounds[window_ids], n_texts)]
    item_idx = np.repeat(item_idx[by_item], n_texts)
    pair_idx, _ = _distinct_pairs(text_idx, item_idx)
    return text_idx[pair_idx], item_idx[pair_idx]


def _longest_matches(
    index: SuffixArray, query: dict, suffixes: np.ndarray, hits: SuffixMatches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and first item of each match not contained in another match."""
    unique_hits, _ = _distinct_pairs(hits.length, hits.low)
    lengths, item_idx = np.zeros((2, len(index.codes)), np.int64)
    for length in np.unique(hits.length):
        hit_idx = unique_hits[hits.length[unique_hits] == length]
        counts = (hits.high - hits.low)[hit_idx]
        starts = index.order[concat_ranges(hits.low[hit_idx], counts)]
        lengths[starts], item_idx[starts] = length, np.repeat(
            query["item"][suffixes[hit_idx]], counts
        )

    # A match longer than one window consists of matched windows, so all other words can be skipped.
    window = query["window"]
    item_positions, item_codes = _extract_window_runs(
        query["codes"], suffixes[hits.length == window], window
    )
    text_positions, text_codes = _extract_window_runs(
        index.codes, np.flatnonzero(lengths == window), window
    )
    item_suffix_array = SuffixArray(item_codes)
    full_matches = item_suffix_array.search(text_codes)
    lengths[text_positions] = np.where(
        full_matches.length >= window, full_matches.length, lengths[text_positions]
    )

    starts = np.flatnonzero(lengths)
    starts = starts[run_starts(np.maximum.accumulate(starts + lengths[starts]))]
    extended_starts = starts[lengths[starts] > window]
    match_idx = np.searchsorted(text_positions, extended_starts)
    sorted_items = query["item"][item_positions[item_suffix_array.order]]
    item_idx[extended_starts] = _range_minima(
        sorted_items, full_matches.low[match_idx], full_matches.high[match_idx]
    )
    return starts, lengths[starts], item_idx[starts]


def _extract_window_runs(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and codes covered by the windows, with a separator after each run."""
    window_ends = np.zeros(len(codes), np.int64)
    window_ends[starts] = starts + width
    is_covered = np.maximum.accumulate(window_ends) > np.arange(len(codes))
    positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    return positions, np.where(is_covered[positions], codes[positions], SEPARATOR)


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct pair, sorted by pair, and the inverse indices."""
    keys = major.astype(np.int64) * (int(minor.max(initial=0)) + 1) + minor
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each `values[low:high]`. Ranges must be non-empty."""
    unique_idx, inverse = _distinct_pairs(low, high)
    bounds = np.column_stack([low[unique_idx], high[unique_idx]]).ravel()
    return np.minimum.reduceat(np.append(values, 0), bounds)[::2][inverse]


def _deduplicate_sorted(ascending: Column) -> Column:
    """Deduplicate a sorted array by comparing adjacent elements.

    This avoids `array_distinct`, which compares all pairs when the elements are structs.
    """
    return F.filter(ascending, lambda x, i: ~x.eqNullSafe(get(ascending, i - 1)))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.alias("total"), end.alias("end"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_state(
            acc["total"] + end - greatest(acc["end"], match["start"]), end
        )

    zero = lit(0).cast("bigint")
    return aggregate(matches, make_state(zero, zero), merge_match)["total"]
