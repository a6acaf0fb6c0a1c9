"""Tests that source mixing follows fair queuing, meets its targets and is partition-independent."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from citeloom.llm import jobs
from citeloom.llm.mixing import mix_sources, mixed_documents, named_weights
from tests.helpers import to_multiset, rows, settings
from tests.llm.brute_force import mix_targets, words
from tests.llm.texts import documents, make_edge_case_rows


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["Zed"] * 5 + ["a10", "a2", "a2", "é", None, None, None]
    return [(n, "w " * rng.randint(1, 30), rng.choice(sources)) for n in range(1500)]


def assert_meets_targets(result, input_rows):
    sizes = Counter()
    max_doc_size = max(len(words(row[1])) for row in input_rows)
    sampled_sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(words(text))
    targets = mix_targets(sizes)
    assert to_multiset((row.doc_id, row.size) for row in result) == to_multiset(
        (doc_id, len(words(text))) for doc_id, text, _ in input_rows
    )
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 2 * max_doc_size
        for source, target in targets.items()
    )
    assert abs(sampled_sizes.total() - 1.5 * sizes.total()) <= max_doc_size / 2


def test_schedule_follows_fair_queuing_regardless_of_partitioning(spark):
    docs = documents(spark, make_skewed_rows())
    mix = jobs.training_mix(docs)
    result = mix.documents.collect()
    schedule = mix.schedule.orderBy("position").collect()
    assert_meets_targets(result, make_skewed_rows())
    targets = {row.source: row.target for row in result}
    queued_sizes = Counter()
    for row, position in zip(
        schedule, accumulate((row.size for row in schedule), initial=0)
    ):
        queued_sizes[row.source] += row.size
        assert row.position == position
        assert row.finish_time == queued_sizes[row.source] / targets[row.source]
    assert [row.finish_time for row in schedule] == sorted(
        row.finish_time for row in schedule
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert rows(jobs.training_mix(docs.repartition(5)).schedule) == to_multiset(
            schedule
        )


def test_sample_documents(spark, larger_sample_dir, sample_table):
    input_rows = [
        (doc["doc_id"], doc["text"], doc["source"]) for doc in sample_table("documents")
    ]
    assert_meets_targets(
        jobs.source_mix(spark, larger_sample_dir).collect(), input_rows
    )


def test_edge_case_rows_are_returned_unchanged_once_per_epoch(spark):
    input_rows = [
        (*row, "a" if row[0] == 20 else None) for row in make_edge_case_rows()
    ] + [(9, "", "wordless")]
    docs = documents(spark, input_rows)
    assert_meets_targets(jobs.training_mix(docs).documents.collect(), input_rows)
    mix = mix_sources(
        docs, named_weights({"a": 1, "wordless": 5}), budget_ratio=9, max_epochs=2
    )
    epoch_rows = rows(docs.filter("source = 'a'"))
    assert rows(mixed_documents(docs, mix)) == epoch_rows + epoch_rows
    assert rows(mixed_documents(docs, mix, "at"), "at") == to_multiset(
        (70 * n,) for n in range(6)
    )


def test_empty_table(spark):
    mix = jobs.training_mix(documents(spark, []))
    assert mix.documents.collect() == mix.schedule.collect() == []
