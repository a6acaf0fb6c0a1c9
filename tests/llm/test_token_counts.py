"""Tests that token counts match the tokenizer library and each distinct text is encoded once."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import jobs
from citeloom.llm.token_counts import count_tokens
from citeloom.llm.tokenizing import PieceEncoder, SharedTokenizer, tokenizer_file
from tests.helpers import to_multiset, rows
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_edge_case_rows

WORDS = jobs.COUNTING_TOKENIZER
BYTES = jobs.TRAINING_TOKENIZER
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　́.,;:!?'<|é日Σ🙂aZs1",
    "'ll",
    "<|endoftext|>",
    "\n\n",
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join) | st.text()
)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_piece_encoding_matches_full_text_encoding_under_cache_eviction(name):
    encoder = PieceEncoder(tokenizer(name), max_bytes=2000)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
    def check_encoding(texts):
        expected = [token_ids(name, text) for text in texts]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected

    check_encoding()


def test_custom_tokenizer_encodes_without_splitting_or_truncation(spark, tmp_path):
    config = json.loads(Path(tokenizer_file(BYTES)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    shared_tokenizer = SharedTokenizer(spark, str(path))
    assert not shared_tokenizer.can_cut
    assert shared_tokenizer.encode(pa.array(["a, b, c"])).to_pylist() == [
        token_ids(BYTES, " a, b, c")
    ]
    assert all(
        SharedTokenizer(spark, tokenizer_file(name)).can_cut for name in (WORDS, BYTES)
    )


def test_sample_documents(spark, larger_sample_dir, sample_table):
    expected = []
    for doc in sample_table("documents"):
        count = len(token_ids(WORDS, doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), count, count > 2048, False)
        )
    assert rows(jobs.token_counts(spark, larger_sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "given_rows", [make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_tables(spark, tmp_path, given_rows):
    counts = count_tokens(
        documents(spark, given_rows), tokenizer_file(WORDS), str(tmp_path)
    )
    assert rows(counts, "doc_id", "n_bytes", "n_tokens") == to_multiset(
        (doc_id, len((text or "").encode()), len(token_ids(WORDS, text)))
        for doc_id, text in given_rows
    )


def test_sentencepiece(spark, tmp_path):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = count_tokens(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), path, str(tmp_path)
    )
    expected = enumerate(len(model.encode(text or "")) for text in EDGE_CASE_TEXTS)
    assert rows(counts, "doc_id", "n_tokens") == to_multiset(expected)


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    def count_with_cache(name, *texts):
        docs = documents(spark, enumerate(texts))
        counts = sorted(
            count_tokens(docs, tokenizer_file(name), str(tmp_path)).collect()
        )
        assert [row.n_tokens for row in counts] == [
            len(token_ids(name, text)) for text in texts
        ]
        return [row.cached for row in counts], ds.dataset(tmp_path).count_rows()

    assert count_with_cache(WORDS, "a b", "a \n b", "c", "c") == ([False] * 4, 2)
    assert count_with_cache(WORDS, "a\tb", "d") == ([True, False], 3)
    assert count_with_cache(WORDS, "c", "d") == ([True, True], 3)
    assert count_with_cache(BYTES, "a b", "a \n b") == ([False, False], 5)
