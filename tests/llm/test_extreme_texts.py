"""Tests that jobs match brute-force results on very long, pathological texts."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom.jobs import discover_jobs
from citeloom.llm import jobs
from citeloom.llm.chat import parse_turns
from tests.llm import brute_force
from tests.llm.texts import make_random_text

# Synthetic inputs, including a repeated word, a very long word, many lines and unclosed markup.
TEXTS = [
    None,
    make_random_text(50_000, 0),
    make_random_text(50_001, 0),
    "ha " * 50_000,
    "x" * 100_000,
    "é\n" * 30_000,
    "&" * 30_000,
    "<p " * 20_000,
    "<" + "\\" * 30_000,
]
ITEMS = [(1, make_random_text(20_000, 0)), (2, "ha " * 5_000), (3, "é")]
ROWS = list(enumerate(TEXTS))


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    """Yield a function that returns a job's rows sorted by id.

    Jobs run concurrently because a single job leaves cores idle.
    """
    data_dir = tmp_path_factory.mktemp("extreme")
    tables = {
        "documents": [
            dict(doc_id=n, text=text, lang="en", source="web") for n, text in ROWS
        ],
        "benchmark": [dict(item_id=n, text=text) for n, text in ITEMS],
        "pages": [dict(page_id=n, url="//example.org", html=text) for n, text in ROWS],
        "conversations": [
            dict(conv_id=1, turn=n, role="user", text=text) for n, text in ROWS
        ],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")

    def run_job(job):
        return sorted(job(spark, str(data_dir)).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(run_job, job) for job in discover_jobs(jobs).values()
        }
        yield lambda job: futures[job].result()


def test_token_counts_match_reference(result_of):
    expected = [
        len(brute_force.token_ids(jobs.COUNTING_TOKENIZER, text)) for text in TEXTS
    ]
    assert [row.n_tokens for row in result_of(jobs.token_counts)] == expected


def test_quality_counts_match_reference(result_of):
    expected = list(map(brute_force.quality_counts, TEXTS))
    assert [row[1:6] for row in result_of(jobs.quality_verdicts)] == expected


def test_contamination_matches_reference(result_of):
    expected = [
        (*counts, len(ids)) for *counts, ids in brute_force.contamination(TEXTS, ITEMS)
    ]
    assert [row[1:4] for row in result_of(jobs.benchmark_contamination)] == expected


def test_boilerplate_removal_preserves_page_specific_lines(result_of):
    expected = [(text or "").strip() for text in TEXTS]
    assert [row.text for row in result_of(jobs.pages_without_boilerplate)] == expected


def test_formatted_chats_round_trip(result_of):
    formatted = "".join(row.text for row in result_of(jobs.formatted_chats))
    assert parse_turns(formatted) == [("user", text or "") for text in TEXTS]


def test_source_mix_is_within_tolerance_of_target(result_of):
    mix = result_of(jobs.source_mix)
    assert [row.size for row in mix] == [len(brute_force.words(text)) for text in TEXTS]
    assert (
        abs(sum(row.taken for row in mix) - mix[0].target)
        <= max(row.size for row in mix) / 2
    )


def test_repeated_passages_match_reference(result_of):
    assert brute_force.repeated_passages(ROWS, 50) == [
        (
            row.doc_id,
            row.n_repeated_words,
            row.n_removed_words,
            brute_force.words(row.text),
        )
        for row in result_of(jobs.repeated_passages)
    ]


def test_token_file_checksums_match_reference(result_of):
    ids = (
        [*brute_force.token_ids(jobs.TRAINING_TOKENIZER, text), jobs.END_ID]
        for text in TEXTS
    )
    expected = [zlib.crc32(np.array(doc_token_ids, "<u4")) for doc_token_ids in ids]
    assert [row.ids_crc32 for row in result_of(jobs.token_files)] == expected


def test_near_duplicates_match_reference(result_of):
    expected = brute_force.near_duplicates(ROWS)
    assert [row[:3] for row in result_of(jobs.near_duplicate_groups)] == expected


def test_identifies_language_only_for_texts_with_letters(result_of):
    expected = ["en" if any(map(str.isalpha, text or "")) else "und" for text in TEXTS]
    assert [row.lang_pred for row in result_of(jobs.document_languages)] == expected
