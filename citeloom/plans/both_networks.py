"""Jobs that run on both the citation network and the co-authorship network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from citeloom import defaults
from citeloom.algorithms.cliques import Cliques, build_team_cliques
from citeloom.algorithms.layout import layout
from citeloom.operators import teams
from citeloom.operators.citations import references_to_links, paper_nodes
from citeloom.operators.graph import (
    Graph,
    attach_degrees,
    count_link_ends,
    induced_links,
)
from citeloom.operators.rows import union_all
from citeloom.plans.citation_networks import read_network
from citeloom.plans.coauthor_networks import read_teams
from citeloom.scratch import frees_scratch, materialize, resolve_output_folder
from citeloom.session import run_in_parallel
from citeloom.sources.corpus import Corpus
from citeloom.sources.writers import sink_jsonl


def degree_distributions(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Build the degree histograms of the whole citation and co-authorship networks."""
    corpus = Corpus(spark, data_dir)
    papers = materialize(paper_nodes(corpus.read("papers", "paperid")))
    citation_graph = attach_degrees(
        Graph(
            papers, induced_links(references_to_links(corpus.citation_ends()), papers)
        )
    )
    author_pairs = teams.explode_pairs(read_teams(corpus, max_authors)).distinct()
    node_dfs = (
        citation_graph.nodes.drop("total_degree"),
        count_link_ends(author_pairs, "collaborator_count"),
    )
    degrees = union_all(
        nodes.unpivot("id", None, "measure", "degree") for nodes in node_dfs
    )
    return degrees.groupBy("measure", "degree").agg(count("*").alias("node_count"))


@frees_scratch
def network_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = defaults.PUBLISHED_START,
    end_year: int = defaults.PUBLISHED_END,
    max_authors: int = defaults.MAX_AUTHORS,
    max_animated_nodes: int = defaults.MAX_ANIMATED_NODES,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute a position in the unit square for every node of both published networks.

    `is_static` flags a network that is too large to animate, so the site must render it at these
    positions; a smaller one can use them as initial positions. Writes `positions.jsonl`.
    """
    corpus = Corpus(spark, data_dir)

    def compute_layout(name: str, graph: Graph | Cliques) -> DataFrame:
        is_static = lit(graph.nodes.count() > max_animated_nodes).alias("is_static")
        return materialize(
            layout(graph).select(lit(name).alias("network"), "*", is_static)
        )

    def compute_citation_layout() -> DataFrame:
        return compute_layout(
            "citation", read_network(corpus, corpus.cohort_ids(), start_year, end_year)
        )

    def compute_coauthor_layout() -> DataFrame:
        return compute_layout(
            "coauthor", build_team_cliques(read_teams(corpus, max_authors))
        )

    positions = union_all(
        run_in_parallel(spark, compute_citation_layout, compute_coauthor_layout)
    )
    sink_jsonl(
        positions,
        f"{resolve_output_folder(spark, output_dir, 'layout')}/positions.jsonl",
    )
    return positions
