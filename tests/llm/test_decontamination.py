"""Tests that suffix-array decontamination matches a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import jobs
from citeloom.llm.decontamination import find_contamination, remove_contaminated
from citeloom.llm.suffix_array import SEPARATOR, SuffixArray, sort_suffixes
from tests.helpers import to_multiset, make_df, rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_colliding_columns,
)


def benchmark(spark, items):
    return with_colliding_columns(make_df(spark, "item_id bigint, text string", items))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_fully_sorted(codes):
    codes = [*codes, 3]
    expected = sorted(range(len(codes)), key=lambda start: codes[start:])
    assert sort_suffixes(np.array(codes)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from([0, 0, 0, 1, 70, SEPARATOR]), max_size=40)] * 2,
    st.integers(1, 40),
)
def test_search_finds_all_occurrences_of_each_longest_match(text, query, max_length):
    text, query = [*text, SEPARATOR], [*query, SEPARATOR]
    index = SuffixArray(np.array(text))
    result = index.search(np.array(query), np.full(len(query), max_length))
    for start, (length, low, high) in enumerate(zip(*result)):
        suffix = query[start : query.index(SEPARATOR, start)][:max_length]
        lcp_lengths = [
            brute_force.common_prefix_length(text[i:], suffix) for i in range(len(text))
        ]
        assert length == max(lcp_lengths)
        assert set(index.order[low:high]) == {
            i for i, n in enumerate(lcp_lengths) if n == length > 0
        }


def test_sample_documents_match_reference(spark, larger_sample_dir, sample_table):
    docs = sample_table("documents")
    items = [(item["item_id"], item["text"]) for item in sample_table("benchmark")]
    expected = []
    for doc, stats in zip(
        docs, brute_force.contamination([doc["text"] for doc in docs], items)
    ):
        n_words, n_hit, ids = stats
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        is_contaminated = n_hit > 0 and 20 * n_hit >= n_words
        expected.append(
            (doc["doc_id"], n_words, n_hit, len(ids), digest, is_contaminated)
        )
    result = jobs.benchmark_contamination(spark, larger_sample_dir).drop(
        "longest_match"
    )
    assert rows(result) == to_multiset(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_chars", [10**6, 400])
def test_handles_edge_cases_and_overlapping_items_at_any_block_size(spark, block_chars):
    rng = random.Random(1)

    def make_repetitive_text(n_words):
        return "".join(rng.choices(["a ", "A-", "a, ", "b_"], k=n_words))

    items = [
        (9, "ONE"),
        (10, "one"),
        (10, "42"),
        (None, "日本語のテキスト"),
        (3, None),
        (4, "?!"),
    ]
    items += [(20 + n, make_repetitive_text(8 + 2 * n)) for n in range(10)] + [
        (5, make_random_text(40, 4))
    ] * 2
    input_rows = make_edge_case_rows() + [
        (100 + n, make_repetitive_text(3 * n)) for n in range(30)
    ]
    result = find_contamination(
        documents(spark, input_rows), benchmark(spark, items), block_chars=block_chars
    )
    ids, texts = zip(*set(input_rows))
    expected = [
        (doc_id, *stats)
        for doc_id, stats in zip(ids, brute_force.contamination(texts, items))
    ]
    assert rows(result, "doc_id", "n_words", "n_hit", "item_ids") == to_multiset(
        expected
    )


def test_locates_longest_matches_and_drops_documents_at_five_percent_overlap(spark):
    item = [f"item{i}" for i in range(30)]

    def embed_excerpt(start, end, n_before, n_after):
        return f"{make_random_text(n_before, 1)} {' '.join(item[start:end])} {make_random_text(n_after, 2)}"

    texts = [
        embed_excerpt(5, 25, 7, 9),
        embed_excerpt(0, 12, 0, 0),
        embed_excerpt(12, 24, 0, 0),
    ]
    docs = documents(
        spark,
        enumerate([*texts, embed_excerpt(1, 14, 0, 247), embed_excerpt(1, 14, 0, 248)]),
    )
    items = benchmark(spark, [(8, " ".join(item))])
    assert rows(find_contamination(docs, items), "doc_id", "matches") == to_multiset(
        enumerate([[(7, 20, "8")], [], [], [(0, 13, "8")], [(0, 13, "8")]])
    )
    assert rows(remove_contaminated(docs, items)) == rows(
        docs.filter("doc_id in (1, 2, 4)")
    )


def test_reports_longest_matches_with_first_matching_item_id(spark):
    rng = random.Random(2)
    items = [rng.choices("aab", k=n_words) for n_words in (3, 40, 4, 6, 25, 7, 40)]
    texts = [rng.choices("aaabc", k=2 * n) for n in range(40)]

    def find_matches(text):
        max_end = 0
        for start in range(len(text)):
            candidates = [
                (length, -item_id)
                for item_id, item in enumerate(items)
                for offset in range(len(item))
                for length in [
                    brute_force.common_prefix_length(text[start:], item[offset:])
                ]
                if length >= min(6, len(item))
            ]
            length, negated_id = max(candidates, default=(0, 0))
            if length and start + length > max_end:
                max_end = start + length
                yield start, length, str(-negated_id)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_contamination(
        docs, benchmark(spark, enumerate(map(" ".join, items))), window=6
    )
    assert rows(result, "doc_id", "matches") == to_multiset(
        enumerate(map(list, map(find_matches, texts)))
    )


def test_very_long_and_repetitive_items_are_matched_in_full(spark):
    long_text = make_random_text(60_000, 5)
    docs = documents(spark, [(1, f"so it begins {long_text}"), (2, "ha " * 100_000)])
    result = find_contamination(
        docs, benchmark(spark, [(7, long_text), (8, "ha " * 20_000)])
    )
    assert rows(
        result.selectExpr("doc_id", "n_hit", "size(matches)", "matches[0]")
    ) == to_multiset(
        [(1, 60_000, 1, (3, 60_000, "7")), (2, 100_000, 80_001, (0, 20_000, "8"))]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, make_edge_case_rows())
    assert rows(remove_contaminated(docs, benchmark(spark, []))) == rows(docs)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
