"""Jobs that build a cohort's citation network and the views of it used by the website.

Cohort ids are read from `ids_path`, or from the `selected_papers` table by default. The *connected*
network spans ten years and excludes isolated papers; the *full* network spans fewer years and
includes them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom import defaults
from citeloom.functions.numbers import zero_if_null
from citeloom.operators import citations, graph
from citeloom.operators.graph import Graph
from citeloom.operators.rows import compact_partitions, filter_years
from citeloom.scratch import frees_scratch, materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.writers import (
    sink_csv,
    sink_graph,
    sink_graph_document,
    sink_jsonl,
)


def read_network(
    corpus: Corpus,
    ids: DataFrame,
    start: int,
    end: int,
    details: Sequence[str] = (),
    *,
    save_links: bool = True,
) -> Graph:
    """Load the citation network for `ids`. Disable `save_links` if the links are read only once."""
    papers = corpus.read("papers", "paperid", "year", *details)
    network = citations.citation_network(
        papers, corpus.read("paperrefs"), ids, start, end, details
    )
    return (
        Graph(network.nodes, materialize(compact_partitions(network.links)))
        if save_links
        else network
    )


def export_network(
    network: Graph,
    folder: str,
    document_path: str | None = None,
    *,
    keep_isolated: bool,
) -> DataFrame:
    """Add node degrees, write the network as CSV and JSONL, and return its nodes."""
    nodes = materialize(
        graph.attach_degrees(network, keep_isolated=keep_isolated).nodes
    )
    sink_graph(Graph(nodes, network.links), folder, ("csv", "jsonl"))
    if document_path:
        sink_graph_document(Graph(nodes, network.links), document_path)
    return nodes


@frees_scratch
def citation_network_connected_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
    document_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the citation network of linked papers, and return them with details and degrees.

    Writes nodes and links as CSV and JSONL, and as a single document if `document_path` is set.
    """
    corpus = Corpus(spark, data_dir)
    details = citations.CONNECTED_NODE_DETAILS
    network = read_network(
        corpus, corpus.cohort_ids(ids_path), start_year, end_year, details
    )
    folder = resolve_output_folder(spark, output_dir, "citation_network")
    return export_network(network, folder, document_path, keep_isolated=False)


@frees_scratch
def citation_network_connected_links(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build only the links of the ten-year network, and write them as CSV and JSONL."""
    return _export_links(
        Corpus(spark, data_dir), ids_path, start_year, end_year, output_dir
    )


@frees_scratch
def citation_network_full_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    ids_path: str | None = None,
    document_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the full citation network, and return all its papers with details and degrees.

    Writes nodes and links as CSV and JSONL, and as a single document if `document_path` is set.
    """
    corpus = Corpus(spark, data_dir)
    details = citations.FULL_NODE_DETAILS
    network = read_network(
        corpus, corpus.cohort_ids(ids_path), start_year, end_year, details
    )
    folder = resolve_output_folder(spark, output_dir, "citation_network")
    return export_network(network, folder, document_path, keep_isolated=True)


@frees_scratch
def citation_network_full_links(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    ids_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build only the links of the full network, and write them as CSV and JSONL."""
    return _export_links(
        Corpus(spark, data_dir), ids_path, start_year, end_year, output_dir
    )


def citation_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.CITATION_OVERVIEW_SIZE,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    ids_path: str | None = None,
) -> DataFrame:
    """Return the top `size` papers by degree, each with the papers it cites in that overview."""
    corpus = Corpus(spark, data_dir)
    network = read_network(corpus, corpus.cohort_ids(ids_path), start_year, end_year)
    overview = graph.top_k_overview(
        graph.attach_degrees(network), citations.paper_order(), size
    )
    return graph.with_target_lists(overview, "overview_targets").select(
        "id", "sort_position", "total_degree", "overview_targets"
    )


def citation_isolated_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    ids_path: str | None = None,
) -> DataFrame:
    """List the papers that neither cite nor are cited inside the network."""
    corpus = Corpus(spark, data_dir)
    details = ("year", "citation_count", "patent_count")
    ids = corpus.cohort_ids(ids_path)
    network = read_network(corpus, ids, start_year, end_year, details, save_links=False)
    return graph.isolated_nodes(network)


def citation_network_boundary(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    ids_path: str | None = None,
) -> DataFrame:
    """Count each paper's citations and references that cross the network boundary.

    This distinguishes uncited papers from those cited only outside the network. `visible_share` is
    the in-network fraction of the paper's degree, or null if the paper has no links.
    """
    corpus = Corpus(spark, data_dir)
    papers = corpus.read("papers", "paperid", "year")
    ids = corpus.cohort_ids(ids_path)
    nodes = materialize(citations.cohort_nodes(papers, ids, start_year, end_year))
    references = citations.references_to_links(
        filter_years(corpus.read("paperrefs"), start_year, end_year)
    )
    return citations.boundary_counts(nodes, references)


def citation_neighborhood(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
) -> DataFrame:
    """Return the links of the subgraph induced by clicked papers and their one-hop neighbors."""
    corpus = Corpus(spark, data_dir)
    network = read_network(corpus, corpus.cohort_ids(ids_path), start_year, end_year)
    seeds = graph.clicked_nodes(corpus.read("graph_requests"), "paper")
    return graph.neighborhood_links(
        network.links.select("source", "target", "year"), seeds
    )


def citation_year_subgraph(
    spark: SparkSession,
    data_dir: str,
    *,
    first_selected: int = 2021,
    last_selected: int = 2023,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return papers from the selected years, with their degree overall and within that subgraph.

    Writes the subgraph's links to `links.jsonl`.
    """
    corpus = Corpus(spark, data_dir)
    network = read_network(
        corpus, corpus.cohort_ids(ids_path), start_year, end_year, ["year"]
    )
    subgraph = graph.year_subgraph(network, first_selected, last_selected)
    sink_jsonl(
        subgraph.links,
        f"{resolve_output_folder(spark, output_dir, 'year_subgraph')}/links.jsonl",
    )
    nodes = subgraph.nodes
    for degree_col, links in (
        ("total_degree", network.links),
        ("visible_degree", subgraph.links),
    ):
        nodes = nodes.join(graph.count_link_ends(links, degree_col), "id", "left")
        nodes = nodes.withColumn(degree_col, zero_if_null(degree_col))
    return nodes


def citation_year_request_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_animated_nodes: int = defaults.MAX_ANIMATED_NODES,
    start_year: int = defaults.TEN_YEAR_START,
    end_year: int = defaults.TEN_YEAR_END,
    ids_path: str | None = None,
) -> DataFrame:
    """Count nodes and links per year-range request, and flag subgraphs too large to animate."""
    corpus = Corpus(spark, data_dir)
    ids = corpus.cohort_ids(ids_path)
    network = read_network(
        corpus, ids, start_year, end_year, ["year"], save_links=False
    )
    year_requests = corpus.read("graph_requests").filter(col("kind") == "years")
    is_static = col("node_count") > max_animated_nodes
    return citations.year_selection_sizes(network, year_requests).select(
        "request_id", "node_count", "link_count", is_static.alias("is_static")
    )


def _export_links(
    corpus: Corpus, ids_path: str | None, start: int, end: int, output_dir: str | None
) -> DataFrame:
    links = read_network(corpus, corpus.cohort_ids(ids_path), start, end).links
    folder = resolve_output_folder(corpus.spark, output_dir, "citation_links")
    run_in_parallel(
        corpus.spark,
        partial(sink_csv, links, f"{folder}/links.csv"),
        partial(sink_jsonl, links, f"{folder}/links.jsonl"),
    )
    return links
