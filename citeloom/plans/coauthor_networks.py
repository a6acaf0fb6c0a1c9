"""Jobs that build and report on the co-authorship network.

Authorships are read from `authorships_path`, or from the `author_papers` table by default. Rows
with nulls are dropped first, then papers with one author or more than `max_authors`.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from citeloom import defaults
from citeloom.operators import coauthors, graph, teams
from citeloom.operators.coauthors import CoauthorNetwork, NetworkRules
from citeloom.operators.graph import Graph
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.papers import paper_years
from citeloom.operators.ranking import with_sort_position
from citeloom.scratch import frees_scratch, materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.writers import (
    collect_as_document,
    sink_document,
    sink_graph,
    sink_graph_document,
    sink_jsonl,
)


def read_teams(corpus: Corpus, max_authors: int, path: str | None = None) -> DataFrame:
    """Load the capped author teams, materializing them because a network build reuses them."""
    return teams.materialize_teams(
        teams.build_author_teams(corpus.authorships(path), max_authors)
    )


def export_network(
    network: CoauthorNetwork,
    source_file: str,
    folder: str,
    title: str = defaults.COAUTHOR_NETWORK_TITLE,
    document_path: str | None = None,
) -> None:
    """Write `metadata.json`, and `nodes.jsonl` and `links.jsonl` in ranked order."""
    ranked_graph = Graph(
        network.nodes.orderBy(*coauthors.author_order()),
        coauthors.ranked_links(network.links),
    )
    metadata, _ = run_in_parallel(
        network.nodes.sparkSession,
        partial(_write_metadata, network.summary, source_file, folder, title),
        partial(sink_graph, ranked_graph, folder),
    )
    if document_path:
        sink_graph_document(ranked_graph, document_path, metadata=metadata)


@frees_scratch
def coauthor_network_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    min_shared: int = 1,
    min_papers: int = 1,
    authorships_path: str | None = None,
    document_path: str | None = None,
    title: str = defaults.COAUTHOR_NETWORK_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the co-authorship network, and return authors ranked by paper and collaborator count.

    Writes `metadata.json`, `nodes.jsonl` and `links.jsonl`, plus a combined document if
    `document_path` is set.
    """
    corpus = Corpus(spark, data_dir)
    rules = NetworkRules(max_authors, min_shared, min_papers)
    network = coauthors.coauthor_network(corpus.authorships(authorships_path), rules)
    source_file = authorships_path or corpus.path("author_papers")
    folder = resolve_output_folder(spark, output_dir, "coauthor_network")
    ranked_nodes, _ = run_in_parallel(
        spark,
        partial(with_sort_position, network.nodes, coauthors.author_order()),
        partial(export_network, network, source_file, folder, title, document_path),
    )
    return ranked_nodes


@frees_scratch
def coauthor_network_links(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    min_shared: int = 1,
    authorships_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build only the weighted co-authorship links, each with its shared papers.

    Writes `links.jsonl`, sorted by descending weight.
    """
    author_teams = read_teams(Corpus(spark, data_dir), max_authors, authorships_path)
    links = materialize(coauthors.coauthor_links(author_teams, min_shared))
    folder = resolve_output_folder(spark, output_dir, "coauthor_links")
    sink_jsonl(coauthors.ranked_links(links), f"{folder}/links.jsonl")
    return links


@frees_scratch
def coauthor_network_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    min_shared: int = 1,
    min_papers: int = 1,
    authorships_path: str | None = None,
    title: str = defaults.COAUTHOR_NETWORK_TITLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize the network's size and what its filters keep and exclude.

    Writes `metadata.json`. Skips author names and shared paper lists, which are not needed here.
    """
    corpus = Corpus(spark, data_dir)
    rules = NetworkRules(max_authors, min_shared, min_papers)
    authorships = corpus.authorships(authorships_path)
    all_teams = teams.materialize_teams(teams.collect_authors(authorships, max_authors))
    filtered_teams = teams.filter_team_size(all_teams, max_authors)
    links = teams.compute_pair_weights(filtered_teams).filter(
        col("weight") >= min_shared
    )
    nodes = coauthors.author_stats(filtered_teams, links).filter(
        col("paper_count") >= min_papers
    )
    summary = materialize(
        coauthors.network_summary(all_teams, Graph(nodes, links), rules)
    )
    source_file = authorships_path or corpus.path("author_papers")
    folder = resolve_output_folder(spark, output_dir, "coauthor_metadata")
    _write_metadata(summary, source_file, folder, title)
    return summary


def team_size_cap_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    caps: tuple[int, ...] = defaults.SUGGESTED_TEAM_CAPS,
    authorships_path: str | None = None,
) -> DataFrame:
    """Count the papers and author pairs that each team-size cap keeps and excludes."""
    authorships = Corpus(spark, data_dir).authorships(authorships_path)
    return teams.audit_team_size_caps(teams.count_authors_per_paper(authorships), caps)


def coauthor_network_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = 20,
    min_shared: int = 2,
    min_papers: int = 3,
    authorships_path: str | None = None,
) -> DataFrame:
    """List the authors of a sparse network of small teams and repeated collaborations.

    `dangling_link_count` counts an author's links to collaborators excluded by `min_papers`.
    """
    author_teams = read_teams(Corpus(spark, data_dir), max_authors, authorships_path)
    links = teams.compute_pair_weights(author_teams).filter(col("weight") >= min_shared)
    nodes = teams.count_papers_per_member(author_teams).filter(
        col("paper_count") >= min_papers
    )
    collaborators = left_or_inner_lookup_join(
        graph.symmetrize_links(links),
        nodes.toDF("target", "target_papers"),
        "target",
        "left",
    )
    link_counts = collaborators.groupBy(col("source").alias("id")).agg(
        count("*").alias("collaborator_count"),
        count_if(col("target_papers").isNull()).alias("dangling_link_count"),
    )
    return nodes.join(link_counts, "id")


@frees_scratch
def coauthor_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.COAUTHOR_OVERVIEW_SIZE,
    max_authors: int = defaults.MAX_AUTHORS,
    authorships_path: str | None = None,
) -> DataFrame:
    """Return the top `size` authors by paper count, with their collaborators in that overview."""
    author_teams = read_teams(Corpus(spark, data_dir), max_authors, authorships_path)
    overview = coauthors.author_overview(author_teams, size)
    return graph.with_target_lists(overview, "overview_collaborators").select(
        "id",
        "sort_position",
        "paper_count",
        "collaborator_count",
        "overview_collaborators",
    )


def new_collaborations_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    max_authors: int = defaults.MAX_AUTHORS,
    authorships_path: str | None = None,
) -> DataFrame:
    """Count active, new, returning and cumulative author pairs per year."""
    corpus = Corpus(spark, data_dir)
    author_teams = read_teams(corpus, max_authors, authorships_path)
    teams_with_year = author_teams.join(
        paper_years(corpus.read("papers", "paperid", "year")), "paperid"
    )
    first_year = F.min("year").over(Window.partitionBy("source", "target"))
    yearly_pairs = (
        teams.explode_pairs(teams_with_year, "year")
        .distinct()
        .withColumn("first_year", first_year)
    )
    yearly_counts = yearly_pairs.groupBy("year").agg(
        count("*").alias("active_links"),
        count_if(col("year") == col("first_year")).alias("new_links"),
        count_if(col("year") > col("first_year")).alias("returning_links"),
    )
    return yearly_counts.withColumn(
        "cumulative_links", F.sum("new_links").over(Window.orderBy("year"))
    )


def _write_metadata(
    summary: DataFrame, source_file: str, folder: str, title: str
) -> dict[str, Any]:
    metadata = {
        "title": title,
        "description": "Authors, linked by their joint papers. Very large teams are left out.",
        "source_file": source_file,
        **collect_as_document(summary),
    }
    sink_document(summary.sparkSession, metadata, f"{folder}/metadata.json")
    return metadata
