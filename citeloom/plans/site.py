"""End-to-end pipelines that build website data from a ROR ID and a research field."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from citeloom import defaults, storage
from citeloom.operators import citations, coauthors, cohorts, histograms, papers, teams
from citeloom.operators.coauthors import NetworkRules
from citeloom.operators.graph import DEGREES, Graph, attach_degrees
from citeloom.operators.rows import compact_partitions, filter_recent_years, union_all
from citeloom.plans import citation_networks, coauthor_networks, publishing
from citeloom.scratch import frees_scratch, materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources import documents
from citeloom.sources.corpus import Corpus
from citeloom.sources.stages import StageRunner
from citeloom.sources.writers import sink_csv

# Source tables and required columns for a site build. An empty tuple means all declared columns.
_SITE_SOURCES = {
    "affiliations": ("institution_id", "ror"),
    "paper_author_affiliation": ("paperid", "institutionid"),
    "paperfields": (),
    "papers": (),
    "author_papers": (),
    "paperrefs": (),
}


@frees_scratch
def ror_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    ror_pattern: str = defaults.ROR_PATTERN,
    field_id: str = defaults.FIELD_ID,
    since_year: int = defaults.LONG_EXTRACT_SINCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cohort dashboard for a ROR ID and field, and return its histogram cells.

    Writes `cohort.csv`, `unique_papers.csv`, `timeline.json`, `patent_distribution.json` and
    `dashboard.json`.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "dashboard")
    papers_df = corpus.read("papers", *cohorts.EXTRACT_INPUT_COLUMNS)
    cohort = materialize(_build_cohort(corpus, ror_pattern, field_id))
    extract = cohorts.cohort_papers(papers_df, cohort, since_year)
    unique_papers = materialize(papers.unique_papers(extract))
    cells, *_ = run_in_parallel(
        spark,
        partial(_write_charts, unique_papers, folder),
        partial(sink_csv, cohort, f"{folder}/cohort.csv"),
        partial(sink_csv, unique_papers, f"{folder}/unique_papers.csv"),
    )
    return histograms.with_totals(cells)


@frees_scratch
def ror_to_citation_network(
    spark: SparkSession,
    data_dir: str,
    *,
    ror_pattern: str = defaults.ROR_PATTERN,
    field_id: str = defaults.FIELD_ID,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cohort citation network for a ROR ID and field, and return its nodes.

    Writes `cohort.csv`, plus the nodes and links as both CSV and JSON records.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "citation_network")
    cohort = materialize(_build_cohort(corpus, ror_pattern, field_id))
    node_details = citations.FULL_NODE_DETAILS
    network, _ = run_in_parallel(
        spark,
        partial(
            citation_networks.read_network,
            corpus,
            cohort,
            start_year,
            end_year,
            node_details,
        ),
        partial(sink_csv, cohort, f"{folder}/cohort.csv"),
    )
    nodes = citation_networks.export_network(network, folder, keep_isolated=True)
    return nodes.select("id", "year", *DEGREES)


@frees_scratch
def ror_to_coauthor_network(
    spark: SparkSession,
    data_dir: str,
    *,
    ror_pattern: str = defaults.ROR_PATTERN,
    field_id: str = defaults.FIELD_ID,
    max_authors: int = defaults.MAX_AUTHORS,
    min_shared: int = 1,
    min_papers: int = 1,
    since_year: int = defaults.LONG_EXTRACT_SINCE,
    years: int = defaults.RECENT_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the co-authorship network for a ROR ID and field over the most recent years.

    Writes `recent_papers.csv`, `authorships.csv`, `metadata.json`, `nodes.jsonl` and `links.jsonl`,
    and returns the weighted links.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "coauthor_network")
    papers_df = corpus.read("papers", *cohorts.EXTRACT_INPUT_COLUMNS)
    author_papers = corpus.authorships()
    extract = cohorts.cohort_papers(
        papers_df, _build_cohort(corpus, ror_pattern, field_id), since_year
    )
    recent_papers = filter_recent_years(
        materialize(papers.unique_papers(extract)), years
    )
    authorships = materialize(
        cohorts.authorships_of_papers(author_papers, recent_papers)
    )
    rules = NetworkRules(max_authors, min_shared, min_papers)
    authorships_path = f"{folder}/authorships.csv"
    network, *_ = run_in_parallel(
        spark,
        partial(coauthors.coauthor_network, authorships, rules),
        partial(
            sink_csv,
            recent_papers.orderBy("year", "paperid"),
            f"{folder}/recent_papers.csv",
        ),
        partial(sink_csv, authorships, authorships_path),
    )
    coauthor_networks.export_network(network, authorships_path, folder)
    return network.links.select("source", "target", "weight")


@frees_scratch
def site_build_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    ror_pattern: str = defaults.ROR_PATTERN,
    field_id: str = defaults.FIELD_ID,
    since_year: int = defaults.LONG_EXTRACT_SINCE,
    years: int = defaults.RECENT_YEARS,
    max_authors: int = defaults.MAX_AUTHORS,
    min_shared: int = 1,
    min_papers: int = 1,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Build all website data from the source tables and return the row count of each stage.

    Stage outputs are written to `stages/`, and the charts and both published networks to `site/`.
    Rerunning with the same `output_dir` skips completed stages unless an argument or a source
    table has changed. All sources are validated before any stage runs.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "site")
    schema_checks = (
        partial(corpus.read, table, *columns)
        for table, columns in _SITE_SOURCES.items()
    )
    run_in_parallel(spark, *schema_checks)
    settings = {
        "cohort": [ror_pattern, field_id, since_year],
        "coauthors": [years, max_authors, min_shared, min_papers],
        "citations": [start_year, end_year],
        "sources": storage.fingerprint(spark, *map(corpus.path, _SITE_SOURCES)),
    }
    stages = StageRunner(spark, f"{folder}/stages", settings)
    site = f"{folder}/site"
    rules = NetworkRules(max_authors, min_shared, min_papers)

    institution_papers = stages.table(
        "institution_papers", _read_institution_papers(corpus, ror_pattern)
    )
    field_papers = cohorts.papers_in_field(
        corpus.read("paperfields"), institution_papers, field_id
    )
    cohort = stages.table("cohort", field_papers)

    def run_paper_stages() -> None:
        extract = compact_partitions(
            cohorts.cohort_papers(corpus.read("papers"), cohort, since_year)
        )
        unique_papers = stages.table(
            "unique_papers", papers.unique_papers(stages.table("extract", extract))
        )
        run_in_parallel(
            spark,
            partial(stages.run, "charts", partial(_write_charts, unique_papers, site)),
            partial(
                _run_coauthor_stages, corpus, stages, unique_papers, years, rules, site
            ),
        )

    run_citation_stages = partial(
        _run_citation_stages, corpus, stages, cohort, start_year, end_year, site
    )
    run_in_parallel(spark, run_paper_stages, run_citation_stages)
    return union_all(
        table.select(lit(name).alias("stage"), count("*").alias("row_count"))
        for name, table in stages.tables.items()
    )


def _read_institution_papers(corpus: Corpus, ror_pattern: str) -> DataFrame:
    affiliations = corpus.read("affiliations", "institution_id", "ror")
    institutions = cohorts.matching_institutions(affiliations, ror_pattern)
    return cohorts.papers_of_institutions(corpus.paper_institutions(), institutions)


def _build_cohort(corpus: Corpus, ror_pattern: str, field_id: str) -> DataFrame:
    institution_papers = _read_institution_papers(corpus, ror_pattern)
    return cohorts.papers_in_field(
        corpus.read("paperfields"), institution_papers, field_id
    )


def _write_charts(unique: DataFrame, folder: str) -> DataFrame:
    cells = documents.materialize_cells(histograms.histogram_cells(unique))
    writers = (
        documents.write_timeline,
        documents.write_distribution,
        documents.write_dashboard,
    )
    run_in_parallel(
        cells.sparkSession, *(partial(write, cells, folder) for write in writers)
    )
    return cells


def _run_coauthor_stages(
    corpus: Corpus,
    stages: StageRunner,
    unique: DataFrame,
    years: int,
    rules: NetworkRules,
    site: str,
) -> None:
    recent_papers = stages.table("recent_papers", filter_recent_years(unique, years))
    authorships = stages.table(
        "authorships",
        cohorts.authorships_of_papers(corpus.authorships(), recent_papers),
    )
    author_teams = teams.materialize_teams(
        teams.build_author_teams(authorships, rules.max_authors)
    )
    links = stages.table(
        "coauthor_links", coauthors.coauthor_links(author_teams, rules.min_shared)
    )

    def publish() -> None:
        nodes = materialize(
            coauthors.coauthor_nodes(authorships, author_teams, links, rules.min_papers)
        )
        paths = f"{site}/coauthors", stages.path("coauthor_links")
        publishing.publish_coauthors(
            Graph(nodes, links), *paths, min_papers=rules.min_papers
        )

    stages.run("publish_coauthors", publish)


def _run_citation_stages(
    corpus: Corpus,
    stages: StageRunner,
    cohort: DataFrame,
    start: int,
    end: int,
    site: str,
) -> None:
    papers_df = corpus.read("papers")
    references = corpus.read("paperrefs")
    cohort_nodes = citations.cohort_nodes(
        papers_df, cohort, start, end, citations.FULL_NODE_DETAILS
    )
    nodes = stages.table("citation_nodes", cohort_nodes)
    cohort_links = citations.cohort_links(references, nodes, start, end)
    links = stages.table("citation_links", compact_partitions(cohort_links))

    def publish() -> None:
        network = Graph(materialize(attach_degrees(Graph(nodes, links)).nodes), links)
        publishing.publish_citations(
            network, f"{site}/citations", stages.path("citation_links")
        )

    stages.run("publish_citations", publish)
