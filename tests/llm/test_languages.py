"""Tests for language identification on held-out documents, using only their text."""

import random
import zlib

import numpy as np
import pytest

from citeloom.llm import jobs
from citeloom.llm.languages import (
    MAX_LANGUAGES,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.helpers import to_multiset, rows
from tests.llm.texts import documents, make_edge_case_rows, make_random_text


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample_dir, sample_table):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_table("documents")}
    result = jobs.document_languages(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)

    def make_text(language_index):
        letters = [chr(0x430 + 2 * language_index + offset) for offset in range(5)]
        return "".join(rng.choices([*letters, " "], k=2000))

    train_df = documents(spark, [(0, make_text(n), "", str(n)) for n in range(11)])
    filters = train_language_filters(train_df)
    test_df = documents(
        spark, [(n, make_text(n).upper(), "", "wrong") for n in range(11)]
    )
    assert rows(
        identify_languages(test_df, filters), "doc_id", "lang_pred"
    ) == to_multiset((n, str(n)) for n in range(11))


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    trained = train_language_filters(
        documents(spark, [(1, make_random_text(300, 1), "", "real")])
    )
    noise = np.random.default_rng(0).random(trained.slots.shape) < 0.95
    filters = LanguageFilters(
        ["real", "crowded"], trained.slots | noise.astype(np.uint8) << 1
    )
    (row,) = identify_languages(
        documents(spark, [(2, make_random_text(3000, 2))]), filters
    ).collect()
    assert row.lang_pred == "real"
    assert row.score < filters.false_positive_rates()[1]


def test_handles_edge_cases_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows())
    labeled_df = documents(
        spark,
        [(*row, None, "xx") for row in make_edge_case_rows()] + [(1, "12", "", "yy")],
    )
    filters = train_language_filters(labeled_df.union(docs))
    assert filters.languages == ["xx"]
    assert rows(
        identify_languages(docs, filters), "doc_id", "lang_pred"
    ) == to_multiset(
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in make_edge_case_rows()
    )
    assert identify_languages(documents(spark, []), filters).collect() == []
    untrained_result = identify_languages(
        docs, train_language_filters(documents(spark, []))
    )
    assert set(untrained_result.select("lang_pred", "score").collect()) == {
        ("und", 0.0)
    }


def test_rejects_too_many_labels(spark):
    train_df = documents(
        spark, [(n, "text", "", str(n)) for n in range(MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="more than"):
        train_language_filters(train_df)
