"""Tests for input file validation and loading, against a Python reference implementation."""

import csv
import io
import json
import math

import pyarrow.parquet as pq
import pytest

from citeloom.plans import files
from tests.corpora import write_corpus
from tests.helpers import to_multiset, rows

# Synthetic input files, many of them intentionally malformed.
INPUT_FILES = [
    (
        "a.CSV",
        ' Year ,PATENT_COUNT,paperid\r\n\r\nx,1,W1\r\n2020.9,"3.7",W1\r\n2021,1,W1\r\n',
    ),
    (
        "a.csv",
        'note,year,patent_count\n"two\n\nlines, ""quoted""",2020,1\n,2020\n,2020,1,extra',
    ),
    ("a.csv", 'paperid,year,patent_count\n,2020,1\n"",2021,2\n ,2022,3\n"W1",2023,"4'),
    ("a.csv", "year,patent_count"),
    ("a.csv", "year,patents\n2020,1"),
    ("a.csv", " \n\t"),
    ("a.csv", None),
    ("a.csv.bak", "year,patent_count\n2020,1"),
    ("csv", "year,patent_count\n2020,1"),
    ("a.parquet", "year,patent_count\n2020,1"),
    (
        "a.js",
        '[{"year": 2020}, {" Patent_Count": null}, {"YEAR": "2021", "paperid": "W1"}]',
    ),
    ("a.json", '{"year": 2020, "patent_count": 1}'),
    ("a.json", '[{"year": 2020, "patent_count": 1}, null]'),
    ("a.json", '[{"year": 2020, "patent_count": 1}] trailing'),
    ("a.json", "[]"),
    (
        "a.jsonl",
        '{"year": 1e3, "patent_count": [1]}\r\n \n{"year": true}\n{"year": 3000000000}\n',
    ),
    ("a.jsonl", '{"year": 2020, "patent_count": 1}\n[{"year": 2020}]'),
    ("a.jsonl", '{"year": 2020, "patent_count": 1}\n{"year": 20'),
]


def parse_paper_file(
    file_name: str, text: str | None
) -> tuple[str, set[str], list[dict]]:
    suffix = file_name.lower().rpartition(".")[2] if "." in file_name else ""
    if suffix not in ("csv", "json", "js", "jsonl"):
        return "unsupported_type", set(), []
    if not (text or "").strip():
        return "unreadable", set(), []
    if suffix == "csv":
        header, *lines = (
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        )
        records = [dict(zip(header, line)) for line in lines]
    else:
        try:
            lines = [line for line in text.splitlines() if line.strip()]
            records = (
                list(map(json.loads, lines)) if suffix == "jsonl" else json.loads(text)
            )
        except ValueError:
            records = None
        if not isinstance(records, list) or not all(
            isinstance(item, dict) for item in records
        ):
            return "unreadable", set(), []
        header = [key for record in records for key in record]
    columns = {key.strip().lower() for key in header}
    records = [
        {key.strip().lower(): value for key, value in r.items()} for r in records
    ]
    return (
        "ok" if {"year", "patent_count"} <= columns else "missing_columns",
        columns,
        records,
    )


def parse_int(value, bits: int) -> int | None:
    try:
        number = float(str(value))
    except ValueError:
        return None
    return (
        int(number) if math.isfinite(number) and abs(number) < 2 ** (bits - 1) else None
    )


@pytest.fixture(scope="module")
def handed_in(tmp_path_factory, sample_dir):
    sample_files = pq.read_table(f"{sample_dir}/paper_files.parquet").to_pylist()
    all_files = INPUT_FILES + [
        (file["file_name"], file["file_text"]) for file in sample_files
    ]
    file_rows = [(file_id, *file) for file_id, file in enumerate(all_files)]
    return (
        write_corpus(tmp_path_factory.mktemp("files"), paper_files=file_rows),
        file_rows,
    )


def test_validation_assigns_first_matching_status(spark, handed_in, tmp_path):
    data_dir, file_rows = handed_in
    expected, rejected = [], []
    for file_id, file_name, text in file_rows:
        status, columns, records = parse_paper_file(file_name, text)
        if status == "ok":
            expected.append((file_id, status, len(records), "paperid" in columns))
        else:
            expected.append((file_id, status, None, None))
            rejected.append((file_id, file_name, text, status))

    report = files.validate_paper_files(spark, data_dir, output_dir=str(tmp_path))
    assert rows(report) == to_multiset(expected)
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    ) == to_multiset(rejected)


def test_valid_files_load_into_one_table(spark, handed_in):
    data_dir, file_rows = handed_in
    expected = {}
    for file_id, file_name, text in file_rows:
        status, columns, records = parse_paper_file(file_name, text)
        for row_number, record in enumerate(records if status == "ok" else [], start=1):
            paper_id = record.get("paperid") or None
            year = parse_int(record.get("year"), 32)
            if year is not None:
                row = (
                    file_id,
                    row_number,
                    paper_id,
                    year,
                    parse_int(record.get("patent_count"), 64) or 0,
                )
                expected.setdefault(
                    (file_id, paper_id if "paperid" in columns else row_number), row
                )
    assert rows(files.load_paper_files(spark, data_dir)) == to_multiset(
        expected.values()
    )
