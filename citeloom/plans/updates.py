"""Incremental update jobs that write only changed rows to stored tables.

Rerun a job with the same `output_dir` to update the table stored there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from citeloom import defaults
from citeloom.operators import coauthors, papers, teams
from citeloom.operators.rows import filter_years
from citeloom.schemas import EXTRACT_COLUMNS
from citeloom.scratch import materialize, resolve_output_folder, scratch_scope
from citeloom.sources.corpus import Corpus
from citeloom.sources.keyed_table import KeyedTable
from citeloom.sources.stages import pin_settings

_TEAMS = "paperid string, members array<string>"
_LINKS = "source string, target string, weight bigint, shared_papers array<string>"
_VERSIONS_PER_YEAR = 100_000


def upsert_paper_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a newer extract into the paper table, increasing counts and inserting new papers.

    The stored `papers` table is initialized from the source table of the same name. Returns all
    of its rows, each labelled with its `change_type` for this run.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "paper_table")
    deduplicated_extract = papers.merge_duplicates(
        papers.parse_extract(corpus.extract(extract_path))
    )
    table = KeyedTable(spark, f"{folder}/papers", ["paperid"])
    if table.latest_version() is None:
        source = corpus.read("papers", *EXTRACT_COLUMNS)
        table.commit(0, papers.max_per_paper(source, *source.drop("paperid").columns))

    changes = materialize(
        papers.compute_paper_upserts(table.read(), deduplicated_extract)
    )
    if changes.count():
        table.commit(table.latest_version() + 1, changes.drop("change_type"))
    labelled_papers = table.read().join(
        changes.select("paperid", "change_type"), "paperid", "left"
    )
    return labelled_papers.fillna({"change_type": "unchanged"})


def coauthor_window_roll(
    spark: SparkSession,
    data_dir: str,
    *,
    end_year: int = 2025,
    years: int = defaults.RECENT_YEARS,
    max_authors: int = defaults.MAX_AUTHORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Advance the stored rolling window of co-authorship links to end in `end_year`.

    The window's teams are stored alongside the `links` table. Only changed teams are expanded into
    pairs: those in the outgoing and incoming years, and those of papers added, retracted, redated
    or corrected since the last run. The result matches a full rebuild, and the job is idempotent.
    If the table does not exist yet, the previous window is built first. Returns each link's change
    relative to the previous window.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "coauthor_window")
    pin_settings(
        spark, folder, job="coauthor_window", years=years, max_authors=max_authors
    )
    window_store = _WindowStore(spark, folder)
    stored_end = window_store.end_year()
    if stored_end not in (None, end_year - 1, end_year):
        raise ValueError(
            f"The stored window ends in {stored_end}; roll it one year at a time"
        )

    end_years = [end_year - 1, end_year] if stored_end is None else [end_year]
    paper_years = papers.paper_years(
        papers.exclude_retracted(corpus.flagged_papers("year"))
    )
    with scratch_scope():
        paper_years = materialize(
            filter_years(paper_years, end_years[0] - years + 1, end_year)
        )
        author_teams = teams.materialize_teams(
            teams.build_teams_for_papers(corpus.authorships(), paper_years, max_authors)
        )
        for end in end_years:
            window_store.move_to(end, filter_years(author_teams, end - years + 1, end))
    previous_links = window_store.links.read(end_year * _VERSIONS_PER_YEAR - 1)
    return coauthors.compare_links(previous_links, window_store.links.read())


class _WindowStore:
    """Team and link tables for a rolling window, versioned by end year and revision number."""

    def __init__(self, spark: SparkSession, folder: str):
        self.teams = KeyedTable(spark, f"{folder}/teams", ["paperid"], _TEAMS)
        self.links = KeyedTable(spark, f"{folder}/links", ["source", "target"], _LINKS)

    def end_year(self) -> int | None:
        version = self.teams.latest_version()
        return version and version // _VERSIONS_PER_YEAR

    def move_to(self, end_year: int, current_teams: DataFrame) -> None:
        """Update the window, committing teams first so links can be recovered after a failure."""
        teams_version = self.teams.latest_version() or 0
        links_version = self.links.latest_version() or 0
        if links_version < teams_version:
            self._relink(
                teams_version,
                _find_changed_teams(self.teams.read(links_version), self.teams.read()),
            )
        changed_teams = _find_changed_teams(self.teams.read(), current_teams)
        if end_year != self.end_year() or not changed_teams.isEmpty():
            version = max(teams_version + 1, end_year * _VERSIONS_PER_YEAR)
            self.teams.commit(
                version, changed_teams.drop("before"), delete_if=isnull("members")
            )
            self._relink(version, changed_teams)

    def _relink(self, version: int, changed_teams: DataFrame) -> None:
        previous_teams = changed_teams.select("paperid", col("before").alias("members"))
        changed_links = coauthors.rolled_links(
            self.links.read(), previous_teams, changed_teams.drop("before")
        )
        self.links.commit(version, changed_links, delete_if=col("weight") == 0)


def _find_changed_teams(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return papers whose old (`before`) and new (`members`) teams differ. Either may be null."""
    joined = old.toDF("paperid", "before").join(
        new.select("paperid", "members"), "paperid", "full"
    )
    return materialize(joined.filter(~col("before").eqNullSafe(col("members"))))
