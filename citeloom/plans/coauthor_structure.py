"""Co-authorship graph analysis: ego networks, clustering, components, k-cores and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, get, shiftright, size

from citeloom import defaults
from citeloom.algorithms import triangles
from citeloom.algorithms.cliques import build_team_cliques
from citeloom.algorithms.communities import (
    aggregate_community_links,
    modularity_communities,
)
from citeloom.algorithms.components import connected_components
from citeloom.algorithms.cores import k_core
from citeloom.operators import teams
from citeloom.operators.graph import (
    Graph,
    clicked_nodes,
    count_link_ends,
    induced_links,
)
from citeloom.plans.coauthor_networks import read_teams
from citeloom.scratch import frees_scratch, materialize, materialize_all
from citeloom.sources.corpus import Corpus


@frees_scratch
def coauthor_ego_networks(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """For each clicked author, return the links among that author and their collaborators."""
    corpus = Corpus(spark, data_dir)
    seeds = clicked_nodes(corpus.read("graph_requests"), "author")
    return triangles.ego_networks(_build_weighted_links(corpus, max_authors), seeds)


@frees_scratch
def coauthor_clustering(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Compute each author's local clustering coefficient."""
    links = _build_weighted_links(Corpus(spark, data_dir), max_authors)
    return triangles.local_clustering(links).withColumnRenamed(
        "degree", "collaborator_count"
    )


@frees_scratch
def coauthor_components(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Find the connected components of the co-authorship network and their sizes."""
    paper_teams = read_teams(Corpus(spark, data_dir), max_authors)
    authors = count_link_ends(teams.explode_pairs(paper_teams).distinct(), "degree")
    # Linking each member to the team's first member gives the same connectivity as a full clique.
    star_links = paper_teams.select(
        get("members", 0).alias("source"), explode("members").alias("target")
    )
    link_count = shiftright(F.sum("degree"), 1).alias("component_links")
    return connected_components(Graph(authors, star_links), link_count).drop("degree")


@frees_scratch
def coauthor_dense_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_collaborators: int = 10,
    max_authors: int = defaults.MAX_AUTHORS,
) -> DataFrame:
    """Return the authors in the network's k-core, where k is `min_collaborators`."""
    graph = build_team_cliques(read_teams(Corpus(spark, data_dir), max_authors))
    # Every member of a team with more than k authors is guaranteed to be in the k-core.
    large_team_members = teams.explode_members(
        graph.teams.filter(size("members") > min_collaborators)
    )
    links, known_core_nodes = materialize_all(
        graph.links(), large_team_members.distinct()
    )
    core_links = induced_links(
        links, k_core(links, min_collaborators, known_core_nodes)
    )
    degrees = count_link_ends(links, "collaborator_count").join(
        count_link_ends(core_links, "core_collaborator_count"), "id"
    )
    core_authors = graph.nodes.select("node", "id").join(
        degrees.withColumnRenamed("id", "node"), "node"
    )
    return core_authors.drop("node")


@frees_scratch
def coauthor_communities(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Detect research communities by modularity, for drill-down views of the network."""
    return modularity_communities(
        build_team_cliques(read_teams(Corpus(spark, data_dir), max_authors))
    )


@frees_scratch
def coauthor_community_bundles(
    spark: SparkSession, data_dir: str, *, max_authors: int = defaults.MAX_AUTHORS
) -> DataFrame:
    """Aggregate links into one per community pair, for an overview of the network.

    Links within a community become a self-loop. Community ids match those from
    `coauthor_communities`.
    """
    return aggregate_community_links(
        build_team_cliques(read_teams(Corpus(spark, data_dir), max_authors))
    )


def _build_weighted_links(corpus: Corpus, max_authors: int) -> DataFrame:
    grouped_pairs = teams.explode_salted_pairs(read_teams(corpus, max_authors)).groupBy(
        "source", "slice", "target"
    )
    return materialize(grouped_pairs.agg(count("*").alias("weight")).drop("slice"))
