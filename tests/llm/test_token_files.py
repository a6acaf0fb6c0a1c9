"""Tests for lossless range coder and token file round trips, and for corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from citeloom.llm import jobs
from citeloom.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from citeloom.llm.token_files import read_token_files, write_token_files
from citeloom.llm.tokenizing import tokenizer_file
from tests import helpers
from tests.helpers import to_multiset, rows
from tests.llm.brute_force import token_ids
from tests.llm.texts import documents, make_edge_case_rows

TOKENIZER_NAME = jobs.TRAINING_TOKENIZER


def bits_per_id(ids, vocab_size):
    block = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 998, 999]) | st.integers(0, 999)),
    st.integers(1, 30),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    assert (
        decode_block(encode_block(np.array(ids * repeats, int), 1000)).tolist()
        == ids * repeats
    )


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 300_000
    assert bits_per_id(rng.integers(0, MAX_VOCABULARY, size), MAX_VOCABULARY) < 21
    assert bits_per_id(rng.integers(0, 16, size), 50_000) < 4.4
    assert bits_per_id(np.arange(size) % 1000, 50_000) < 0.5
    # Every third ID is determined by the previous two together, but by neither alone.
    first, second = rng.integers(0, 16, (2, size // 3))
    triples = np.stack([first, 16 + second, 32 + (first + second) % 16], axis=1).ravel()
    assert bits_per_id(triples, 50_000) < 4.2 < np.log2(48)


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(100), 100)
    # Synthetic blocks, deliberately corrupted for this test.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (b"", block[:-1], *bit_flipped_blocks):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError):
        encode_block(np.array([100]), 100)


@pytest.mark.parametrize(
    "given_rows", [make_edge_case_rows()[::-1], []], ids=["odd", "empty"]
)
def test_writes_all_rows_in_order_across_blocks_and_shards(spark, tmp_path, given_rows):
    docs = documents(spark, given_rows)
    output_dir = str(tmp_path / "tokens")
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, output_dir, tokenizer_file(TOKENIZER_NAME), end_id=2, block_ids=20
        )
    result = read_token_files(spark, output_dir).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in result) == to_multiset(
        (doc_id, [*token_ids(TOKENIZER_NAME, text), 2]) for doc_id, text in given_rows
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start + row.n_tokens for row in result] == [
        *accumulate(len(r.ids) for r in result)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, tokenizer_file(TOKENIZER_NAME), end_id=2)


def test_sample_documents(spark, larger_sample_dir, sample_table):
    expected, offset = [], 0
    for doc in sorted(sample_table("documents"), key=lambda doc: doc["doc_id"]):
        ids = [*token_ids(TOKENIZER_NAME, doc["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert rows(jobs.token_files(spark, larger_sample_dir)) == to_multiset(expected)
