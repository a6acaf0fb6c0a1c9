"""Tests that quality rules compute exact counts, keep clean texts and need no shuffle or UDF."""

import random

import pytest

from citeloom.llm import jobs
from citeloom.llm.quality import (
    COUNTS,
    QualityRule,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import to_multiset, get_executed_plan, rows
from tests.llm.brute_force import quality_counts
from tests.llm.texts import documents, make_edge_case_rows, make_random_text


def test_counts_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    input_rows = make_edge_case_rows() + [
        (100, "a " * 50_000),
        (101, "x\n \nx\r\nx\n \n"),
        (102, "a a a a a a"),
    ]
    input_rows += [
        (200 + n, "".join(rng.choices(["a ", "b ", "a\n"], k=n))) for n in range(40)
    ]
    expected = to_multiset(
        (doc_id, *quality_counts(text)) for doc_id, text in input_rows
    )
    assert (
        rows(evaluate_quality(documents(spark, input_rows)), "doc_id", *COUNTS)
        == expected
    )


def test_sample_documents(spark, larger_sample_dir, sample_table):
    result = jobs.quality_verdicts(spark, larger_sample_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc in sample_table("documents"):
        counts, row = quality_counts(doc["text"]), rows_by_id[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in sample_table("labels")
    ]
    label_matches = [
        row.kept == bool(quality) for row, quality in labelled if not row.base_failed
    ]
    assert sum(label_matches) >= 0.9 * len(label_matches)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_each_rule_rejects_violating_text(spark):
    clean_text = make_random_text(100, 0)
    # Synthetic text, deliberately corrupted for this test.
    cases = {
        (): clean_text,
        ("n_words",): make_random_text(9, 0),
        ("repeat_word_ratio",): f"{clean_text} {clean_text}",
        ("stutter_ratio",): " ".join(f"{word} {word}" for word in clean_text.split()),
        ("mean_word_length",): f"{clean_text} {'x' * 2000}",
        ("symbol_ratio",): clean_text.replace(" ", " | ", 60),
        ("upper_case_ratio", "stop_word_ratio"): clean_text.upper(),
        ("stop_word_ratio",): " ".join(
            word for word in clean_text.split() if len(word) > 3
        ),
        ("dup_line_ratio",): clean_text + "\nmenu" * 5,
        ("words_per_line",): clean_text.replace(" ", "\n"),
    }
    result = evaluate_quality(documents(spark, enumerate(cases.values())))
    assert rows(result, "doc_id", "failed_rules") == to_multiset(enumerate(cases))


def test_ratio_equal_to_threshold_passes(spark):
    repeated_phrase = "v w x y z"
    docs = documents(
        spark,
        [
            (n, f"{repeated_phrase} {make_random_text(n, 0)} {repeated_phrase}")
            for n in (39, 40)
        ],
    )
    assert rows(filter_by_quality(docs), "doc_id") == to_multiset([(40,)])


def test_filter_preserves_columns_and_accepts_custom_rules(spark):
    docs = documents(spark, make_edge_case_rows())
    assert rows(filter_by_quality(docs)) == rows(docs.filter("length(text) > 200"))
    assert filter_by_quality(docs, []).count() == docs.count()
    assert rows(
        filter_by_quality(docs, [QualityRule("n_words", 1, 1)]), "text"
    ) == to_multiset([("one",)])
    assert evaluate_quality(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="Unknown measures: beauty"):
        filter_by_quality(docs, [QualityRule("beauty", least=1)])
