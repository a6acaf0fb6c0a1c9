"""Command-line interface with one subcommand per job and the job's arguments as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence

from citeloom.jobs import JOBS, Job
from citeloom.session import build_session
from citeloom.sources.readers import resolve_format
from citeloom.sources.writers import sink_table

# Help text for options shared by many jobs. Other options are covered by their job's description.
_OPTION_HELP = {
    "ror_pattern": "regular expression that the registry id must contain",
    "institution_id": "the cohort's institution",
    "field_id": "the cohort's research field",
    "since_year": "first publication year",
    "start_year": "first publication year",
    "end_year": "last publication year",
    "years": "how many calendar years to span",
    "max_authors": "leave out papers with more authors",
    "min_shared": "papers that a pair must share to be linked",
    "min_papers": "papers that an author must have to be a node",
    "max_bytes": "size cap of a published file",
    "ids_path": "list of paper ids to use in place of selected_papers",
    "extract_path": "paper extract to use in place of paper_extract",
    "authorships_path": "author rows to use in place of author_papers",
    "document_path": "also write the network as one JSON file here",
    "feed_dir": "folder in which new Parquet files arrive, by table",
    "output_dir": "folder for the job's files",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, then write its result or show the first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, result_path = (
        arguments.pop(key) for key in ("job", "data_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("citeloom").setLevel(logging.INFO)
    try:
        result_format = result_path and resolve_format(result_path)
        result = jobs[name](build_session(f"citeloom {name}"), data_dir, **arguments)
        if result_path:
            sink_table(result, result_path, result_format)
        else:
            result.show()
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"citeloom {name}: {error}") from error


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Scholarly publication analytics"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--data-dir", default=".", help="the tables' folder, or a .json map"
        )
        subparser.add_argument(
            "--result", help="save the result here; the suffix tells the format"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, default in (job.__kwdefaults__ or {}).items():
        annotation = job.__annotations__[name]
        help_text = _OPTION_HELP.get(name, "")
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=next(iter(typing.get_args(annotation)), annotation),
            nargs="+" if typing.get_origin(annotation) is tuple else None,
            default=default,
            help=help_text if default is None else f"{help_text} (default: {default})",
        )
