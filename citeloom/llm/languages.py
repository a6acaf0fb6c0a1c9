"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are interleaved, with one bit per language in each slot. The bitwise AND of an n-gram's slots
is therefore a bitmask of all languages that contain it.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from citeloom.llm.arrays import (
    Batches,
    limit_batch_bytes,
    lengths_to_bounds,
    texts_to_bytes,
    run_bounds,
)
from citeloom.llm.frames import doc_id, save, sanitize_text
from citeloom.scratch import release

UNDETERMINED = "und"

# Each language's filter takes 128 KiB, so this caps the broadcast size at 64 MiB.
MAX_LANGUAGES = 512

_SLOT_BITS, _PROBES, _ORDERS = 20, 3, (2, 3, 5)
_BATCH_BYTES, _GRAMS_PER_FLUSH = 2**19, 2**21


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, one per language.

    `languages` is sorted by descending training n-gram count. `slots` holds one row of bytes for
    every eight languages.
    """

    languages: list[str]
    slots: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        masks = (self.slots[i // 8] >> i % 8 & 1 for i in range(len(self.languages)))
        return np.array([mask.mean() for mask in masks]) ** _PROBES


def train_language_filters(
    labelled_docs: DataFrame, *, min_rate: float = 2e-6, min_relative_rate: float = 0.3
) -> LanguageFilters:
    """Train Bloom filters on the n-grams of labelled documents (`text`, `lang`).

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_rate`, which bounds the filter's fill ratio. That frequency must also be at least
    `min_relative_rate` times its maximum across languages, which excludes quotations and label
    noise.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    If no usable rows remain, the result has no languages. Raises `ValueError` if there are more
    than `MAX_LANGUAGES` languages.
    """
    texts = labelled_docs.select(col("lang").cast("string"), sanitize_text()).dropna()
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = save(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = dict(totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    slots = np.zeros((-(-len(totals) // 8), 2**_SLOT_BITS), np.uint8)
    if totals:
        lang_idx = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
        rate = col("count") / lit([float(total) for total in totals.values()])[lang_idx]
        ngram_rates = counts.select(
            lang_idx.alias("number"), "gram", rate.alias("rate")
        )
        selected_ngrams = (
            ngram_rates.filter(col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_relative_rate * col("highest"))
        )
        _set_bits(slots, selected_ngrams)
    release(counts)
    return LanguageFilters(list(totals), slots)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its full text only, as `doc_id`, `lang_pred` and `score`.

    A language's score is the fraction of the text's n-grams found in its filter, corrected for
    expected false positives. The highest-scoring language is selected, with ties broken in favour
    of the one with more training text. Null texts and texts without letters get `und` and a score
    of 0, as do all texts if there are no languages. Every input row produces a result, including
    duplicates and rows with a null id. No shuffle is required. Other columns are ignored, and empty
    input returns no rows.
    """
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(filters.slots)
    predict = partial(
        _predict, broadcast_slots, filters.languages, filters.false_positive_rates()
    )
    texts = docs.select(doc_id(), sanitize_text())
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _set_bits(slots: np.ndarray, ngrams: DataFrame) -> None:
    """Set the Bloom filter bits for `ngrams` in place.

    Bits are aggregated into 64-bit words of eight slots, so the amount collected to the driver is
    bounded by the size of the filter table.
    """
    probes = (
        shiftrightunsigned("gram", 64 - _SLOT_BITS * probe).bitwiseAND(
            2**_SLOT_BITS - 1
        )
        for probe in range(1, _PROBES + 1)
    )
    words = (
        ngrams.select("number", explode(array(*probes)).alias("slot"))
        .groupBy(
            expr(f"int((number div 8 * {2**_SLOT_BITS} + slot) div 8)").alias("word")
        )
        .agg(
            expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + number % 8)))").alias("bits")
        )
        .toArrow()
    )
    slots.ravel().view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with a 0 around and between words, and text bounds."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    bounds = lengths_to_bounds(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        texts_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.arange(code_points.max() + 1, dtype="<u4")
    code_points = (alphabet * np.char.isalpha(alphabet.view("<U1")))[code_points]
    keep_mask = code_points > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1]] = True
    return code_points[keep_mask], bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), bounds
    )


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-position hashes, a validity mask and text bounds for each n-gram order.

    An n-gram is valid if it does not cross a text boundary.
    """
    code_points, bounds = _extract_letters(texts)
    padded = np.append(code_points, np.zeros(max(_ORDERS), np.uint32)).astype(np.uint64)
    hashes = np.ones(len(code_points), np.uint64)
    is_valid = np.ones(len(code_points), bool)
    for order in range(1, max(_ORDERS) + 1):
        hashes ^= hashes >> 29
        hashes += padded[order - 1 : order - 1 + len(code_points)]
        hashes *= 0x9E3779B97F4A7C15
        if order in _ORDERS:
            yield hashes, is_valid, bounds
        is_valid[np.maximum(bounds[1:] - order, bounds[:-1])] = False


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per language, pre-aggregating across batches before the shuffle."""

    def merge_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(count_batches).group_by(
            ["lang", "gram"], use_threads=False
        )
        sums = groups.aggregate([("count", "sum")]).select(
            ["lang", "gram", "count_sum"]
        )
        return sums.rename_columns(count_batches[0].schema.names).to_batches()

    buffer = []
    for batch in limit_batch_bytes(batches, 4 * _BATCH_BYTES):
        for lang in batch["lang"].unique():
            for hashes, is_valid, _ in _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                ngrams = np.sort(hashes[is_valid].view(np.int64))
                runs = run_bounds(ngrams)
                columns = (
                    pa.repeat(lang, len(runs) - 1),
                    ngrams[runs[:-1]],
                    np.diff(runs),
                )
                buffer.append(pa.record_batch(list(columns), ["lang", "gram", "count"]))
        if sum(map(len, buffer)) >= _GRAMS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _predict(
    slots: Broadcast, languages: list[str], by_chance: np.ndarray, batches: Batches
) -> Batches:
    labels = pa.array([*languages, UNDETERMINED])
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        hits = np.zeros((len(languages), len(batch)))
        ngram_counts = np.zeros(len(batch))
        for hashes, is_valid, bounds in _hash_ngrams(batch["text"]):
            count_per_text = partial(
                np.add.reduceat, indices=bounds[:-1], dtype=np.uint32
            )
            ngram_counts += count_per_text(is_valid)
            probes = [
                (hashes >> 64 - _SLOT_BITS * probe & 2**_SLOT_BITS - 1).view(np.int64)
                for probe in range(1, _PROBES + 1)
            ]
            for row, packed_filters in enumerate(slots.value):
                masks = (
                    np.bitwise_and.reduce([packed_filters.take(idx) for idx in probes])
                    * is_valid
                )
                for bit, language_hits in enumerate(hits[8 * row : 8 * row + 8]):
                    language_hits += count_per_text(masks & 1 << bit > 0)
        hit_rates = (hits.T / np.maximum(ngram_counts, 1)[:, None] - by_chance) / (
            1 - by_chance
        )
        scores = np.column_stack([np.clip(hit_rates, 0, 1), np.zeros(len(batch))])
        best_idx = np.where(ngram_counts > 0, scores.argmax(axis=1), len(languages))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": scores.max(axis=1),
            }
        )
