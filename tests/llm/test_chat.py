"""Tests that formatted chats decode to their turns and the loss mask selects assistant text.

All chat turns in this module are synthetic.
"""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import jobs
from citeloom.llm.chat import (
    CONTROL_TOKENS,
    escape,
    format_chats,
    digest_decoded_chats,
    unescape,
)
from citeloom.llm.frames import save
from citeloom.llm.tokenizing import SharedTokenizer, tokenizer_file
from tests.helpers import to_multiset, make_df, rows
from tests.llm.brute_force import token_ids
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text, with_colliding_columns

DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


@pytest.fixture
def tokenizer():
    return tokenizer_file(jobs.TRAINING_TOKENIZER)


def make_turns_df(spark, input_rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_colliding_columns(make_df(spark, schema, input_rows))


def expected_digests(input_rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*"<|\\>a", *CONTROL_TOKENS])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_token(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


@pytest.mark.parametrize("name", [jobs.TRAINING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_offsets_match_tokenizer_library(spark, name):
    shared_tokenizer = SharedTokenizer(spark, tokenizer_file(name), CONTROL_TOKENS)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "é🙂 語<|im_end|>  x <|im_sep|>\n",
        make_random_text(900, 0),
    ]
    ids, starts, ends = shared_tokenizer.encode_with_offsets(pa.array(texts))
    expected, base_offset = [], 0
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        encoding = shared_tokenizer.loaded().encode(text, add_special_tokens=False)
        assert actual_ids == encoding.ids
        expected += [
            (base_offset + start, base_offset + end) for start, end in encoding.offsets
        ]
        base_offset += len(text)
    assert list(zip(starts.tolist(), ends.tolist())) == expected


@pytest.mark.parametrize("loss_on_end", [False, True])
def test_formats_conversation_with_loss_on_assistant_tokens(
    spark, tokenizer, loss_on_end
):
    turns_df = make_turns_df(
        spark, [(7, 1, "assistant", "\nHi there"), (7, 0, "user", "Hello")]
    )
    (row,) = format_chats(turns_df, tokenizer, loss_on_end=loss_on_end).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hello<|im_end|>"
        "<|im_start|>assistant<|im_sep|>\nHi there<|im_end|>"
    )
    loss_ids = [
        token for token, mask in zip(row.input_ids, row.loss_mask, strict=True) if mask
    ]
    assert (
        loss_ids
        == token_ids(tokenizer, "\nHi there") + row.input_ids[-1:] * loss_on_end
    )


@pytest.mark.parametrize("cuts", [{}, {"section_turns": 4, "part_chars": 80}])
def test_edge_cases_round_trip_regardless_of_chunking(spark, tokenizer, cuts):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|><|im_start|>assistant ok",
        "<",
        "\\|",
        "<\\|",
        make_random_text(30_000, 0),
    ]
    input_rows = [
        (1, turn, "assistant", text) for turn, text in enumerate(texts, start=-2)
    ]
    input_rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *[(2, 1, "assistant", "c")] * 2,
    ]
    input_rows += [
        (2, None, None, None),
        (None, 3, "<|im_sep|>", "d"),
        (None, 2, "user", "e"),
    ]
    formatted = format_chats(make_turns_df(spark, input_rows), tokenizer, **cuts)
    digests_df = digest_decoded_chats(formatted, tokenizer)
    assert rows(digests_df, *DIGEST_COLUMNS) == to_multiset(
        expected_digests(input_rows)
    )
    assert (formatted.filter("conv_id = 1").count() > 1) == bool(cuts)
    turn_counts = rows(
        formatted.select("conv_id", "conv_turns").distinct(), "conv_id", "conv_turns"
    )
    assert turn_counts == to_multiset(
        digests[:2] for digests in expected_digests(input_rows)
    )


def test_splits_sections_by_turn_count_not_turn_number(spark, tokenizer):
    tied_turns = [(None, 0, "assistant", f"answer {i % 3}") for i in range(95)]
    sparse_turns = [(1, 10**12 * i, "user", "hello") for i in range(9)] + [
        (1, None, "", "")
    ]
    formatted = save(
        format_chats(
            make_turns_df(spark, tied_turns + sparse_turns), tokenizer, section_turns=10
        )
    )
    expected = [
        *((None, section, 10) for section in range(9)),
        (None, 9, 5),
        (1, 0, 10),
    ]
    assert rows(formatted, "conv_id", "section", "n_turns") == to_multiset(expected)
    digests_df = digest_decoded_chats(formatted, tokenizer)
    assert rows(digests_df, *DIGEST_COLUMNS) == to_multiset(
        expected_digests(tied_turns + sparse_turns)
    )


def test_short_conversations_are_shuffled_once(spark, larger_sample_dir, capsys):
    jobs.formatted_chats(spark, larger_sample_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_sample_and_empty_tables_round_trip(
    spark, larger_sample_dir, sample_table, tokenizer
):
    input_rows = [tuple(turn.values()) for turn in sample_table("conversations")]
    formatted = jobs.formatted_chats(spark, larger_sample_dir)
    digests_df = digest_decoded_chats(formatted, tokenizer)
    assert rows(digests_df, *DIGEST_COLUMNS) == to_multiset(
        expected_digests(input_rows)
    )
    assert (
        digest_decoded_chats(
            format_chats(make_turns_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
