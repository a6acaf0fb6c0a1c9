"""Tests that each pipeline stage operates on the previous stage's output."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from citeloom.llm.jobs import TRAINING_TOKENIZER
from citeloom.llm.token_files import read_token_files
from citeloom.sources.stages import StaleStateError
from tests.helpers import make_df, rows
from tests.llm.brute_force import token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    make_random_text,
)


def write_tables(spark, data_dir, docs, benchmark_rows):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_drops_bad_documents_and_writes_clean_ones_to_token_files(spark, tmp_path):
    clean_texts = {n: make_random_text(100, n) for n in range(40)}
    benchmark_text = make_random_text(30, 99)
    bad_texts = [
        clean_texts[0],
        make_near_duplicate(clean_texts[1], 1, 0),
        f"{make_random_text(70, 98)} {benchmark_text}",
        "buy now " * 50,
    ]
    input_rows = [
        *clean_texts.items(),
        (2, clean_texts[2]),
        *enumerate(bad_texts + EDGE_CASE_TEXTS, start=100),
    ]
    data_dir = write_tables(
        spark, tmp_path, [(*row, "web") for row in input_rows], [(1, benchmark_text)]
    )
    result = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(row.doc_id for row in result)
    assert doc_counts.keys() == clean_texts.keys()
    assert Counter(doc_counts.values()) == {1: 20, 2: 20}
    for row in result:
        assert (
            row.n_tokens
            == len(token_ids(TRAINING_TOKENIZER, clean_texts[row.doc_id])) + 1
        )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_rows = [(n, make_random_text(60, n), "web") for n in range(5)]
    output_dir = tmp_path / "out"
    data_dir = write_tables(spark, tmp_path, input_rows, [(1, make_random_text(60, 4))])
    paths = {name: f"{data_dir}/{name}.parquet" for name in ("documents", "benchmark")}
    (tmp_path / "paths.json").write_text(json.dumps(paths))
    stages = corpus_pipeline.STAGES

    def fail_stage(spark, docs, sf_dir):
        return docs.filter(raise_error("stopped").isNull())

    def run_pipeline(*failing_stages):
        patched = [
            (name, fail_stage if name in failing_stages else stage)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)
        return corpus_pipeline.run_with_restart(
            spark, f"{data_dir}/paths.json", str(output_dir)
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("source_mix")
    result = run_pipeline("quality_rules", "near_duplicates", "decontamination")
    assert {row.doc_id for row in result.collect()} == {0, 1, 2, 3}
    attempt_dir = (
        output_dir
        / "token_output"
        / (output_dir / "token_output" / "_FINISHED").read_text()
    )
    tokens_df = read_token_files(spark, f"{attempt_dir}/tokens")
    assert rows(tokens_df, "doc_id", "start") == rows(result, "doc_id", "start")
    assert rows(run_pipeline(*dict(stages))) == rows(result)

    documents(spark, [(9, "a late text")]).write.mode("append").parquet(
        paths["documents"]
    )
    with pytest.raises(StaleStateError):
        run_pipeline()


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
