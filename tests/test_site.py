"""End-to-end tests for site builds, including resuming an interrupted build."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom.plans import site, site_sql
from citeloom.schemas import MissingColumnsError
from citeloom.sources import stages
from tests.helpers import to_multiset, make_df, read_csv, read_json, rows, sql


def test_chart_totals_match_unique_paper_count(spark, sample_dir, tmp_path):
    site.ror_to_dashboard(spark, sample_dir, output_dir=str(tmp_path))
    paper_ids = {row["paperid"] for row in read_csv(tmp_path / "unique_papers.csv")}
    timeline = read_json(tmp_path / "timeline.json")
    distribution = read_json(tmp_path / "patent_distribution.json")
    assert paper_ids and paper_ids <= {
        row["paperid"] for row in read_csv(tmp_path / "cohort.csv")
    }
    assert read_json(tmp_path / "dashboard.json")["timeline"] == timeline
    assert distribution["total_unique_papers"] == len(paper_ids)
    for chart in (timeline, distribution["histogram"]):
        assert sum(entry["paper_count"] for entry in chart) == len(paper_ids)


def test_build_resumes_from_partially_written_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_write = stages.sink_parquet
    written_files = []

    def fail_after_partial_write(df, path):
        if path.endswith("authorships.parquet"):
            original_write(df.limit(1), path)
            raise InterruptedError
        original_write(df, path)

    def record_write(df, path):
        written_files.append(path.rsplit("/", 1)[1])
        original_write(df, path)

    monkeypatch.setattr(stages, "sink_parquet", fail_after_partial_write)
    with pytest.raises(InterruptedError):
        site.site_build_with_restart(spark, sample_dir, output_dir=str(tmp_path))
    monkeypatch.setattr(stages, "sink_parquet", record_write)
    counts_df = site.site_build_with_restart(
        spark, sample_dir, output_dir=str(tmp_path)
    )

    expected = dict(sql(sample_dir, site_sql.SITE_BUILD_WITH_RESTART).fetchall())
    assert written_files == ["authorships.parquet", "coauthor_links.parquet"]
    assert dict(counts_df.collect()) == expected
    for network, stage in (
        ("coauthors", "coauthor_links"),
        ("citations", "citation_links"),
    ):
        manifest = read_json(tmp_path / "site" / network / "manifest.json")
        assert manifest["linkCount"] == expected[stage]
    assert read_json(tmp_path / "site" / "dashboard.json")["timeline"]


def test_stage_is_recomputed_when_settings_change(spark, tmp_path):
    def run_stage(setting: str, value: int):
        runner = stages.StageRunner(spark, str(tmp_path), {"field": setting})
        return rows(runner.table("numbers", make_df(spark, "n int", [(value,)])))

    assert [run_stage("a", 1), run_stage("a", 2), run_stage("b", 3)] == [
        to_multiset([(n,)]) for n in (1, 1, 3)
    ]


def test_source_schemas_are_validated_before_any_stage_runs(
    spark, make_corpus, tmp_path
):
    data_dir = make_corpus()
    pq.write_table(
        pa.table({"citing_paperid": ["W1"]}), f"{data_dir}/paperrefs.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="paperrefs.parquet lacks .* cited_paperid"
    ):
        site.site_build_with_restart(spark, data_dir, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())
