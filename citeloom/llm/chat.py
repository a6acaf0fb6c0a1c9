"""Format conversations as token ids, with a loss mask aligned by character offsets."""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, chain, groupby, islice, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.llm.arrays import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    concat_ranges,
    run_bounds,
)
from citeloom.llm.frames import save, sanitize_text
from citeloom.llm.tokenizing import SharedTokenizer
from citeloom.operators.ranking import Order, with_sort_position
from citeloom.scratch import release
from citeloom.session import get_shuffle_partitions

# A turn is formatted as START, role, SEPARATOR, text, END. Each delimiter is its own token, so no
# token crosses a text boundary.
START, SEPARATOR, END = CONTROL_TOKENS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_FORMATTED_SCHEMA = """conv_id bigint, section bigint, part bigint, n_turns bigint, conv_turns bigint,
    text string, input_ids array<int>, loss_mask array<boolean>"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_tokens bigint, loss_tokens bigint"""
_DECODED_SCHEMA = (
    f"{_DIGESTS_SCHEMA}, section bigint, part bigint, text string, loss string"
)
_TOKEN_COLUMNS = ["input_ids", "loss_mask"]
_COUNTS = "n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"
_DIGESTS_PER_BATCH = 10_000


def escape(text: str) -> str:
    """Escape control tokens by inserting an extra backslash between each `<` and `|`."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by `escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    turns = (
        turn.removesuffix(END).split(SEPARATOR)
        for turn in formatted_text.split(START)[1:]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    *,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    section_turns: int = 4096,
    part_chars: int = 2**19,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) for training.

    Each conversation is rendered as `text` and tokenized once, with offsets, into `input_ids`.
    `loss_mask` marks the text tokens of turns whose role is in `loss_roles`, located by binary
    search over the offsets. With `loss_on_end`, it also marks their end tokens. The tokenizer must
    be a .json file; any missing control tokens are added with new ids.

    A conversation produces one row unless it is very long. Long conversations are split into a
    `section` every `section_turns` turns so that sections can run in separate tasks, and a new
    `part` starts after `part_chars` characters. Both splits fall on turn boundaries, so
    concatenating the rows by section and part reproduces the conversation exactly. `n_turns` is
    the row's turn count and `conv_turns` is the conversation's total.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    Texts are never split or truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = _chat_tokenizer(turns, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_part(part: list[dict]) -> dict:
        rendered, spans, length = [], [], 0
        for turn in part:
            header = START + escape(turn["role"]) + SEPARATOR
            body = escape(turn["text"])
            if turn["role"] in loss_roles:
                start = length + len(header)
                spans.append((start, start + len(body) + loss_on_end * len(END)))
            rendered.append(header + body + END)
            length += len(rendered[-1])
        counts = {"n_turns": len(part), "conv_turns": part[0]["conv_turns"]}
        return counts | {"text": "".join(rendered), "spans": spans}

    def encode_parts(parts: list[dict]) -> pa.RecordBatch:
        columns = {name: [part[name] for part in parts] for name in parts[0]}
        ids, starts, ends = tokenizer.encode_with_offsets(
            pa.array(columns["text"], pa.string())
        )
        part_offsets = accumulate(map(len, columns["text"]), initial=0)
        spans = [
            (offset + start, offset + end)
            for offset, part_spans in zip(part_offsets, columns.pop("spans"))
            for start, end in part_spans
        ]
        mask = to_list_array(
            _span_overlap_mask(starts, ends, spans), ids.offsets.to_numpy()
        )
        return pa.RecordBatch.from_pydict(
            columns | {"input_ids": ids, "loss_mask": mask}, schema
        )

    def format_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        parts = (
            {
                "conv_id": conv_id,
                "section": section,
                "part": part_idx,
                **render_part(part),
            }
            for (conv_id, section), group in groupby(
                rows, itemgetter("conv_id", "section")
            )
            for part_idx, part in enumerate(_batch_by_chars(group, part_chars))
        )
        return map(encode_parts, _batch_by_chars(parts, BATCH_BYTES))

    return _split_into_sections(turns, section_turns).mapInArrow(
        format_partition, _FORMATTED_SCHEMA
    )


def digest_decoded_chats(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ids and masks from `format_chats` and hash them for comparison with the source.

    Returns one row per conversation with `n_turns`, `turns_sha256` (over each turn's role, newline,
    text and newline), `loss_chars` and `loss_sha256` (over the unescaped text selected by the loss
    mask), `formatted_chars`, `n_tokens` and `loss_tokens`.

    All rows are decoded, and single-row conversations are hashed, before the shuffle. Hashing is
    sequential, so the decoded parts of a longer conversation stream through one task in order.
    """
    tokenizer = _chat_tokenizer(formatted, tokenizer_path)
    decoded_schema, digests_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_DECODED_SCHEMA, _DIGESTS_SCHEMA)
    )

    def decode_part(metadata: dict, ids: np.ndarray, mask: np.ndarray) -> dict:
        runs = [
            ids[start:end].tolist()
            for start, end in pairwise(run_bounds(mask).tolist())
        ]
        runs = tokenizer.loaded().decode_batch(runs, skip_special_tokens=False)
        turn_texts = [f"{role}\n{text}\n" for role, text in parse_turns("".join(runs))]
        # The mask is false at the start of a part, so the odd-indexed runs hold the loss text.
        loss_text = "".join(map(unescape, runs[1::2]))
        counts = (
            len(turn_texts),
            len(loss_text),
            sum(map(len, runs)),
            len(ids),
            np.count_nonzero(mask),
        )
        part = metadata | dict(
            zip(_COUNTS, counts), text="".join(turn_texts), loss=loss_text
        )
        return (
            _digest_conversation(metadata["conv_id"], [part]) | {"text": ""}
            if metadata["is_whole"]
            else part
        )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            metadata_rows = batch.drop_columns(_TOKEN_COLUMNS).to_pylist()
            token_arrays = (
                batch[name].to_numpy(zero_copy_only=False) for name in _TOKEN_COLUMNS
            )
            for chunk in _batch_by_chars(
                map(decode_part, metadata_rows, *token_arrays), BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, decoded_schema)

    def digest_partition(batches: Batches) -> Batches:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = starmap(_digest_conversation, groupby(parts, itemgetter("conv_id")))
        while chunk := list(islice(records, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, digests_schema)

    is_whole = (col("n_turns") == col("conv_turns")).alias("is_whole")
    return (
        formatted.select("conv_id", "section", "part", is_whole, *_TOKEN_COLUMNS)
        .mapInArrow(decode_partition, _DECODED_SCHEMA)
        .repartition(get_shuffle_partitions(formatted.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    )


def _split_into_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Add `section` and `conv_turns` to each turn, and sort the turns within each section."""
    # Wrap the id in a struct to make the join key null-safe.
    key = struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key")
    keyed_turns = turns.select(
        key, col("turn").cast("bigint"), sanitize_text("role"), sanitize_text()
    )
    order = asc_nulls_last("turn"), "role", "text"
    long_convs = save(
        keyed_turns.groupBy("key").count().where(col("count") > section_turns)
    )
    sectioned = keyed_turns.withColumns(
        {"count": lit(None), "section": lit(0).cast("bigint")}
    )
    # Partition by `section` only if it varies. The optimizer drops constants from a window's
    # partition keys, which would cause a second shuffle.
    partition_keys = ["key"]
    if not long_convs.isEmpty():
        long_sectioned = _assign_sections_by_rank(
            keyed_turns.join(long_convs, "key"), order, section_turns
        )
        sectioned = sectioned.join(long_convs, "key", "left_anti").unionByName(
            long_sectioned
        )
        partition_keys.append("section")
    section_window = Window.partitionBy(*partition_keys).orderBy(*order)
    section_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sectioned.repartition(
            get_shuffle_partitions(turns.sparkSession), *partition_keys
        )
        .withColumn("conv_turns", coalesce("count", count("*").over(section_window)))
        .sortWithinPartitions(*partition_keys, *order)
        .select("key.conv_id", "section", "conv_turns", "role", "text")
    )


def _assign_sections_by_rank(
    turns: DataFrame, order: Order, section_turns: int
) -> DataFrame:
    """Add `section` using a range sort that distributes even duplicate rows across tasks."""
    with_tiebreaker = save(turns.withColumn("tie", monotonically_increasing_id()))
    ranked = save(with_sort_position(with_tiebreaker, ["key", *order, "tie"]))
    release(with_tiebreaker)
    first_positions = save(
        ranked.groupBy("key").agg(F.min("sort_position").alias("first"))
    )
    section = floor((col("sort_position") - col("first")) / section_turns)
    return ranked.join(first_positions, "key").select(
        *turns.columns, section.alias("section")
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Compute a conversation's digests and counts from its decoded parts, unless precomputed."""
    turns_hash, loss_hash, totals = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_COUNTS, 0),
    )
    for part in parts:
        if part.get("turns_sha256"):
            return part
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _chat_tokenizer(df: DataFrame, path: str) -> SharedTokenizer:
    if not path.endswith(".json"):
        raise ValueError(f"Offsets need a tokenizer in a .json file, not {path}")
    return SharedTokenizer(df.sparkSession, path, CONTROL_TOKENS)


def _span_overlap_mask(
    token_starts: np.ndarray, token_ends: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Inputs must be in ascending order."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    start_idx = np.searchsorted(token_ends, starts, "right")
    stop_idx = np.searchsorted(token_starts, ends)
    mask = np.zeros(len(token_starts), bool)
    mask[concat_ranges(start_idx, np.maximum(stop_idx - start_idx, 0))] = True
    return mask


def _batch_by_chars(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Batch consecutive rows, yielding each batch once its `text` reaches `max_chars`."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row["text"]) + len(START + SEPARATOR + END)
        if n_chars >= max_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch
