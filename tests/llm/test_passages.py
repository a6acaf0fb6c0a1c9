"""Tests that the sparse suffix array finds every repeated window, regardless of bucketing."""

import random

import pytest

from citeloom.llm import jobs
from citeloom.llm.passages import remove_repeated_passages
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    make_random_text,
)


def collect_results(result):
    return to_multiset(
        (
            row.doc_id,
            row.n_repeated_words,
            row.n_removed_words,
            brute_force.words(row.text),
        )
        for row in result.collect()
    )


def test_preserves_first_occurrence_and_surrounding_text(spark):
    passage = " ".join(f"shared{i}" for i in range(50))
    respaced = passage.replace(" ", " \n")
    too_short = passage.rpartition(" ")[0]
    input_rows = [
        (3, f"é  x\n{respaced}\ty  z "),
        (1, f"a {passage}"),
        (2, too_short),
        (4, passage),
    ]
    result = remove_repeated_passages(documents(spark, input_rows))
    assert rows(
        result, "doc_id", "n_repeated_words", "removed_spans", "text"
    ) == to_multiset(
        [
            (1, 50, [], f"a {passage}"),
            (2, 0, [], too_short),
            (3, 50, [(2, 52)], "é  x\ny  z "),
            (4, 50, [(0, 50)], ""),
        ]
    )


@pytest.mark.parametrize(("seed_words", "bucket_size"), [(1, 10_000), (4, 3), (9, 256)])
def test_overlapping_repeats_with_small_vocabulary(spark, seed_words, bucket_size):
    rng = random.Random(seed_words)
    input_rows = [
        (n, " ".join(rng.choices("aabc", k=rng.randint(0, 60)))) for n in range(80)
    ]
    result = remove_repeated_passages(
        documents(spark, input_rows),
        min_words=9,
        seed_words=seed_words,
        bucket_size=bucket_size,
    )
    assert collect_results(result) == to_multiset(
        brute_force.repeated_passages(input_rows, 9)
    )


def test_edge_case_rows_and_high_frequency_passage(spark):
    shared_passage = make_random_text(80, 5)
    input_rows = make_edge_case_rows() + [
        (30, "la " * 6000),
        (31, make_near_duplicate(make_random_text(60_000, 4), 500, 0)),
    ]
    input_rows += [
        (
            n,
            f"{make_random_text(n % 40, n)} {make_near_duplicate(shared_passage, n % 2, n)} end",
        )
        for n in range(100, 400)
    ]
    result = remove_repeated_passages(documents(spark, input_rows), bucket_size=32)
    assert collect_results(result) == to_multiset(
        brute_force.repeated_passages(input_rows, 50)
    )


def test_sample_and_empty_tables(spark, larger_sample_dir, sample_table):
    input_rows = [(doc["doc_id"], doc["text"]) for doc in sample_table("documents")]
    result = jobs.repeated_passages(spark, larger_sample_dir)
    assert collect_results(result) == to_multiset(
        brute_force.repeated_passages(input_rows, 50)
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    null_text_result = remove_repeated_passages(documents(spark, [(1, None)]))
    assert rows(null_text_result) == to_multiset([(1, 0, 0, 0, [], "")])
