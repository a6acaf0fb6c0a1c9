"""Citation networks: papers are nodes, and a link runs from the citing paper to the cited one."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
)

from citeloom.operators.graph import Graph, induced_links
from citeloom.operators.joins import join_link_endpoints, filter_by_ids
from citeloom.operators.papers import max_per_paper
from citeloom.operators.rows import drop_null_rows, filter_years, union_all
from citeloom.scratch import materialize

# Node attributes for the network of linked papers and the network of all papers, respectively.
CONNECTED_NODE_DETAILS = (
    "year",
    "citation_count",
    "reference_count",
    "patent_count",
    "doctype",
    "is_retracted",
    "team_size",
    "institution_count",
)
FULL_NODE_DETAILS = tuple(
    name for name in CONNECTED_NODE_DETAILS if name != "is_retracted"
)


def paper_order() -> list[Column]:
    """Return the sort order for papers: total degree descending, then id ascending."""
    return [desc("total_degree"), asc("id")]


def references_to_links(references: DataFrame) -> DataFrame:
    """Rename the citing and cited paper id columns to `source` and `target`."""
    return references.withColumnsRenamed(
        {"citing_paperid": "source", "cited_paperid": "target"}
    )


def distinct_citations(references: DataFrame) -> DataFrame:
    """Return distinct `(source, target)` citation pairs, excluding self-citations."""
    links = references_to_links(references).select("source", "target")
    return links.filter(col("source") != col("target")).distinct()


def paper_nodes(papers: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Build one node per paper, taking the maximum of each detail column."""
    return max_per_paper(papers, *detail_cols).withColumnRenamed("paperid", "id")


def cohort_nodes(
    papers: DataFrame,
    paper_ids: DataFrame,
    start: int,
    end: int,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Build nodes for the given papers from rows in the year range, including retracted ones."""
    return paper_nodes(
        filter_by_ids(filter_years(papers, start, end), paper_ids), detail_cols
    )


def cohort_links(
    references: DataFrame, nodes: DataFrame, start: int, end: int
) -> DataFrame:
    """Return links between the nodes, filtered by reference year. Keep duplicates and self-loops."""
    links = induced_links(
        references_to_links(filter_years(references, start, end)), nodes
    )
    return links.withColumn("type", lit("citation"))


def citation_network(
    papers: DataFrame,
    references: DataFrame,
    paper_ids: DataFrame,
    start: int,
    end: int,
    detail_cols: Sequence[str] = (),
) -> Graph:
    """Build a cohort's citation network for a year range, materializing the nodes."""
    nodes = materialize(cohort_nodes(papers, paper_ids, start, end, detail_cols))
    return Graph(nodes, cohort_links(references, nodes, start, end))


def boundary_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's internal `total_degree`, external link counts and internal link share."""
    non_null = drop_null_rows(links.select("source", "target"))
    flagged = join_link_endpoints(
        non_null, nodes.select("id", lit(True).alias("inside")), "left"
    )
    endpoints = flagged.filter("source_inside OR target_inside").select(
        (isnull("source_inside") | isnull("target_inside")).alias("crosses"),
        posexplode(array("source", "target")).alias("is_target", "id"),
    )
    is_external = col("crosses")
    is_cited = col("is_target") == 1
    count_exprs = {
        "total_degree": count_if(~is_external),
        "outside_citations": count_if(is_external & is_cited),
        "outside_references": count_if(is_external & ~is_cited),
    }
    link_counts = endpoints.groupBy("id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        (count_exprs["total_degree"] / count("*")).alias("visible_share"),
    )
    return nodes.join(link_counts, "id", "left").fillna(0, list(count_exprs))


def year_selection_sizes(graph: Graph, selections: DataFrame) -> DataFrame:
    """Add the subgraph's `node_count` and `link_count` for each `start_year` to `end_year` range.

    Nodes and links are pre-aggregated by the span of years they cover, and each selection sums the
    spans it contains. Ten years produce at most 55 spans, regardless of graph size.
    A null bound leaves that side of the range unbounded.
    """
    dated_links = join_link_endpoints(graph.links, graph.nodes.select("id", "year"))
    year_cols = ("source_year", "target_year")
    span_dfs = [
        graph.nodes.select("year", "year", lit(True)),
        dated_links.select(least(*year_cols), greatest(*year_cols), lit(False)),
    ]
    span_counts = (
        union_all(df.toDF("first", "last", "is_node") for df in span_dfs)
        .groupBy("first", "last")
        .agg(
            count_if("is_node").alias("nodes"), count_if(~col("is_node")).alias("links")
        )
        .agg(collect_list(struct("first", "last", "nodes", "links")))
    )
    spans_in_range = F.filter(
        "spans",
        lambda span: (span["first"] >= coalesce("start_year", span["first"]))
        & (span["last"] <= coalesce("end_year", span["last"])),
    )
    zero = lit(0).cast("bigint")
    return (
        selections.withColumn("spans", span_counts.scalar())
        .withColumn("spans", spans_in_range)
        .select(
            *selections.columns,
            aggregate("spans.nodes", zero, add).alias("node_count"),
            aggregate("spans.links", zero, add).alias("link_count"),
        )
    )
