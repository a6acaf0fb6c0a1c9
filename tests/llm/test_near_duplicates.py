"""Tests for SetSketch's theoretical properties and for grouping against an all-pairs reference."""

import numpy as np
import pytest

from citeloom.llm import jobs
from citeloom.llm.arrays import lengths_to_bounds
from citeloom.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from citeloom.llm.setsketch import estimate_jaccard, merge_sketches, sketch_sets
from tests.helpers import to_multiset, rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    make_random_text,
)


def compute_sketches(sets):
    return sketch_sets(
        np.concatenate(sets), lengths_to_bounds([len(members) for members in sets]), 160
    )


def elements(*shape):
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def assert_groups(result, input_rows):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_duplicates(input_rows)
    ]
    assert rows(result, "doc_id", "n_shingles", "component_id", "kept") == to_multiset(
        expected
    )


def test_merged_sketch_equals_sketch_of_union():
    members = elements(5000)
    small, large, union, empty = compute_sketches(
        [members[:30], members[10:], members, members[:0]]
    )
    assert np.array_equal(merge_sketches(small, large), union)
    assert not empty.any()


@pytest.mark.parametrize(("end", "start"), [(90, 15), (100, 25), (60, 40)])
def test_joint_estimate_is_unbiased_and_rejects_only_dissimilar_sets(end, start):
    members = elements(300, 100)
    similarity = (end - start) / 100
    left = compute_sketches(members[:, :end])
    right = compute_sketches(members[:, start:])
    left_size_fraction = np.full(300, end / (end + 100 - start))
    estimate, test_statistic = estimate_jaccard(left, right, left_size_fraction, 0.75)
    assert estimate.mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.std() < 0.04
    assert np.all((test_statistic > 18) == (similarity < 0.75))
    equal_bands = (left == right).reshape(300, 40, 4).all(axis=2)
    assert equal_bands.mean() == pytest.approx(similarity**4, abs=0.015)


def test_sample_documents(spark, larger_sample_dir, sample_table):
    input_rows = [(doc["doc_id"], doc["text"]) for doc in sample_table("documents")]
    assert_groups(jobs.near_duplicate_groups(spark, larger_sample_dir), input_rows)


def test_groups_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    chain_words = make_random_text(700, 6).split()
    input_rows = make_edge_case_rows() + [
        (30, "ONE"),
        (31, "a b c"),
        (32, "A\nb  C"),
        (33, "a b c d"),
        (34, "É"),
    ]
    input_rows += [
        (35, "é"),
        (36, make_random_text(70, 3)),
        (37, make_near_duplicate(make_random_text(60_000, 4), 900, 0)),
    ]
    input_rows += [
        (40, make_random_text(79, 7)),
        (41, make_random_text(104, 7)),
        (42, make_random_text(78, 8)),
        (43, make_random_text(104, 8)),
    ]
    input_rows += [
        (200 - n, " ".join(chain_words[12 * n : 12 * n + 104])) for n in range(45)
    ]
    assert_groups(find_near_duplicates(documents(spark, input_rows)), input_rows)


def test_no_matches_are_missed_in_large_lsh_buckets(spark):
    original = make_random_text(100, 9)
    passage = make_random_text(80, 10)
    blocks = [make_random_text(14, -n) for n in range(12)]
    input_rows = [(n, make_near_duplicate(original, n % 5, n)) for n in range(300)]
    input_rows += [
        (n, f"{passage} {make_random_text(8 + n % 40, n // 2)}")
        for n in range(300, 600)
    ]
    # Texts built from the same few blocks have no rare shingle to distinguish them.
    for n in range(600, 700):
        block_indices = np.sort(np.random.default_rng(n).permutation(12)[:7])
        input_rows.append((n, " ".join(blocks[i] for i in block_indices)))
    assert_groups(find_near_duplicates(documents(spark, input_rows)), input_rows)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_random_text(100, 0)
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, make_near_duplicate(text, 1, 0)),
            (4, None),
            (5, None),
        ],
    )
    assert rows(remove_near_duplicates(docs)) == to_multiset(
        set(docs.filter("doc_id != 3").collect())
    )
    assert remove_near_duplicates(documents(spark, [])).collect() == []
