"""Tests for the output files of the data quality reports."""

import pyarrow.parquet as pq

from citeloom.plans import quality
from tests.helpers import to_multiset, read_json


def test_every_reference_row_is_either_valid_or_quarantined(
    spark, make_corpus, tmp_path
):
    valid = ("W2", "W1", 2021, 2020, 1)
    self_citation = ("W1", "W1", 2020, 2020, 0)
    missing_id = (None,) * 5
    data_dir = make_corpus(
        papers=[("W1", 2020), ("W2", 2021)],
        paperrefs=[valid] * 20_002 + [self_citation] * 2 + [missing_id],
    )
    counts_df = quality.validate_references(spark, data_dir, output_dir=str(tmp_path))

    def read_output(name: str):
        return to_multiset(
            list(row.values()) for row in pq.read_table(tmp_path / name).to_pylist()
        )

    expected = {"ok": 1, "duplicate": 20_001, "self_citation": 2, "missing_id": 1}
    assert dict(counts_df.collect()) == expected
    assert read_output("references.parquet") == {valid: 1}
    assert read_output("quarantine.parquet") == {
        (*valid, "duplicate"): 20_001,
        (*self_citation, "self_citation"): 2,
        (*missing_id, "missing_id"): 1,
    }


def test_previews_do_not_depend_on_row_order(spark, make_corpus, tmp_path):
    data_dir = make_corpus(papers=[(None,), *((f"W{i}",) for i in range(9, 0, -1))])
    quality.source_table_summary(spark, data_dir, output_dir=str(tmp_path))
    previews = read_json(tmp_path / "previews.json")
    assert [row["paperid"] for row in previews["papers"]["rows"]] == [
        "W1",
        "W2",
        "W3",
        "W4",
        "W5",
    ]
    assert previews["paperrefs"]["columns"][:2] == ["citing_paperid", "cited_paperid"]
