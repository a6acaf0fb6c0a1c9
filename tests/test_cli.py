"""Tests for the command-line interface."""

import pytest

from citeloom import cli
from citeloom.jobs import JOBS
from tests.helpers import read_csv


def test_every_job_has_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        common_args = {"job": name, "data_dir": ".", "result": None}
        assert vars(parser.parse_args([name])) == common_args | (
            job.__kwdefaults__ or {}
        )


@pytest.mark.usefixtures("spark")
def test_passes_options_to_job_and_saves_result(sample_dir, tmp_path):
    result_path = tmp_path / "audit.csv"
    options = [
        "--data-dir",
        sample_dir,
        "--caps",
        "3",
        "7",
        "--result",
        str(result_path),
    ]
    cli.main(["team_size_cap_audit", *options])
    assert [row["max_authors"] for row in read_csv(result_path)] == ["3", "7"]


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(
        SystemExit, match="Input does not exist: .*author_papers.parquet"
    ):
        cli.main(["cohort_authorships", "--data-dir", str(tmp_path)])
