"""Jobs that analyze the structure of the whole citation graph, without a cohort filter."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.algorithms import overlap
from citeloom.algorithms.components import connected_components
from citeloom.algorithms.disruption import disruption_index
from citeloom.algorithms.pagerank import pagerank
from citeloom.algorithms.traversal import hops_from_seeds
from citeloom.operators.citations import (
    references_to_links,
    distinct_citations,
    paper_nodes,
)
from citeloom.operators.graph import Graph, clicked_nodes
from citeloom.operators.papers import paper_years
from citeloom.scratch import frees_scratch, materialize
from citeloom.sources.corpus import Corpus


@frees_scratch
def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the citation graph."""
    return connected_components(_build_full_graph(Corpus(spark, data_dir)))


@frees_scratch
def citation_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each paper's PageRank as an alternative ranking for the overview."""
    return pagerank(_build_full_graph(Corpus(spark, data_dir)), iterations, damping)


def citation_expansion_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance to every paper reachable by references from the clicked papers."""
    corpus = Corpus(spark, data_dir)
    seeds = clicked_nodes(corpus.read("graph_requests"), "paper")
    return hops_from_seeds(_build_full_graph(corpus), seeds)


def co_citation_links(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Link pairs of papers that are co-cited at least `min_shared` times."""
    citations = materialize(distinct_citations(Corpus(spark, data_dir).citation_ends()))
    return overlap.co_cited_pairs(citations, min_shared)


def similar_papers_by_references(
    spark: SparkSession,
    data_dir: str,
    *,
    min_references: int = 5,
    min_similarity: float = 0.6
) -> DataFrame:
    """Find similar papers, such as two versions of a work, by Jaccard similarity of references."""
    citations = materialize(distinct_citations(Corpus(spark, data_dir).citation_ends()))
    return overlap.similar_reference_lists(citations, min_references, min_similarity)


def paper_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's disruption (CD) index.

    `disruption` ranges from -1 to 1. It is the number of later papers that cite the paper but none
    of its references, minus the number that cite both, divided by the number that cite either.
    """
    corpus = Corpus(spark, data_dir)
    years = paper_years(corpus.read("papers", "paperid", "year")).toDF("id", "year")
    return disruption_index(distinct_citations(corpus.citation_ends()), years)


def _build_full_graph(corpus: Corpus) -> Graph:
    """Build the graph of all papers and references. The algorithms ignore dangling links."""
    return Graph(
        paper_nodes(corpus.read("papers", "paperid")),
        references_to_links(corpus.citation_ends()),
    )
