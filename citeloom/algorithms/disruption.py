"""The disruption index (Funk and Owen-Smith, 2017; Wu, Wang and Evans, 2019), computed exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from citeloom.algorithms.steps import rank_nodes
from citeloom.functions.numbers import pair_count
from citeloom.functions.records import to_records
from citeloom.operators.joins import left_or_inner_lookup_join, salted_join
from citeloom.operators.rows import (
    repartition_by_row_count,
    sum_of,
    explode_adjacency_lists,
    union_all,
)
from citeloom.scratch import materialize, materialize_all, scratch_scope

_COUNTS = ("citing", "cites_both", "coupled")


def disruption_index(
    citations: DataFrame, years: DataFrame, hub_threshold: int = 200
) -> DataFrame:
    """Compute the disruption index and its counts for each paper with a year and a reference.

    `citations` must be distinct and free of self-loops; `years` maps each `id` to its `year`. Two
    papers are *coupled* if they share a reference. A *hub* is a reference with more than
    `hub_threshold` citers, which are aggregated by hub set and year rather than exploded into
    pairs. The threshold affects only the execution plan, not the result.
    """
    with scratch_scope() as keep:
        dated_citations = materialize(
            left_or_inner_lookup_join(citations, years.toDF("source", "year"), "source")
        )
        citation_counts = materialize(dated_citations.groupBy("target").count())
        is_hub = col("count") > hub_threshold
        hub_counts = citation_counts.filter(is_hub).withColumn("rarity", -col("count"))
        hubs = rank_nodes(hub_counts, "rarity", "target").select(
            "target", col("node").alias("hub")
        )
        papers = rank_nodes(
            dated_citations.join(hubs, "target", "left")
            .groupBy(col("source").alias("id"), "year")
            .agg(
                sort_array(collect_list("hub")).alias("hubs"), count("*").alias("load")
            )
            .join(citation_counts.toDF("id", "citers"), "id", "left")
            .withColumn("load", col("load") * hub_threshold + zeroifnull("citers"))
            .drop("citers"),
            "year",
            "id",
        )
        citer = struct("node", "year", "hubs", "load").alias("citer")
        enriched_citations = left_or_inner_lookup_join(
            dated_citations, papers.select(col("id").alias("source"), citer), "source"
        )
        references = materialize(enriched_citations.select("target", "citer"))
        citer_pair_count = when(is_hub, 0).otherwise(pair_count(col("count")))
        total_pairs = sum_of(citation_counts, col("count") + citer_pair_count)
        partial_counts = materialize_all(
            _count_hub_coupled(papers),
            _count_citing_and_coupled(references, hubs, papers, total_pairs),
        )
        count_aggs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)
        by_node = union_all(
            [papers.select("node", "id", "year"), *partial_counts]
        ).groupBy("node")
        attribute_aggs = (F.max(name).alias(name) for name in ("id", "year"))
        totals = keep(materialize(by_node.agg(*attribute_aggs, *count_aggs)))
    citing, cites_both, coupled = map(col, _COUNTS)
    return totals.select(
        col("id").alias("paperid"),
        "year",
        (citing - cites_both).alias("cites_paper_only"),
        "cites_both",
        (coupled - cites_both).alias("cites_references_only"),
        try_divide(citing - 2 * cites_both, citing + coupled - cites_both).alias(
            "disruption"
        ),
    )


def _count_citing_and_coupled(
    references: DataFrame, hubs: DataFrame, papers: DataFrame, total_pairs: int
) -> DataFrame:
    """Count each paper's `citing`, `cites_both` and later papers `coupled` only through non-hubs.

    Later papers are shuffled as adjacency lists, so the exploded pairs are never shuffled.
    """
    non_hub_references = references.join(hubs, "target", "left_anti")
    adjacency_lists = union_all(
        [
            _later_citers(references, papers),
            _find_non_hub_coupled(non_hub_references, references.count()),
        ]
    )
    flag_cols = ("cites", "shares_hub", "shares_other")
    cites, shares_hub, shares_other = map(col, flag_cols)
    return (
        explode_adjacency_lists(adjacency_lists, total_pairs, col("load"))
        .groupBy("source", "slice", "target")
        .agg(*(F.max(name).alias(name) for name in flag_cols))
        .groupBy(col("source").alias("node"), "slice")
        .agg(
            count_if(cites).alias("citing"),
            count_if(cites & (shares_hub | shares_other)).alias("cites_both"),
            count_if(shares_other).alias("coupled"),
        )
        .drop("slice")
    )


def _later_citers(references: DataFrame, papers: DataFrame) -> DataFrame:
    """Return one row per cited paper (`source`) and later citer (single-element `targets`)."""
    cited = left_or_inner_lookup_join(
        references, papers.withColumnRenamed("id", "target"), "target"
    )
    return cited.filter(col("citer.year") > col("year")).select(
        col("node").alias("source"),
        "load",
        array("citer.node").alias("targets"),
        lit(True).alias("cites"),
        arrays_overlap("hubs", "citer.hubs").alias("shares_hub"),
    )


def _find_non_hub_coupled(references: DataFrame, row_count: int) -> DataFrame:
    """For each of a paper's references, list the later citers that share no hub with the paper."""

    def is_later_without_shared_hub(citer: Column) -> Column:
        return (citer["year"] > col("year")) & ~arrays_overlap(citer["hubs"], "hubs")

    by_reference = repartition_by_row_count(references, row_count, "target").groupBy(
        "target"
    )
    return (
        by_reference.agg(to_records("citer.*").alias("citers"))
        .select("citers", inline("citers"))
        .select(
            col("node").alias("source"),
            "load",
            F.filter("citers", is_later_without_shared_hub)["node"].alias("targets"),
            lit(True).alias("shares_other"),
        )
    )


def _count_hub_coupled(papers: DataFrame) -> DataFrame:
    """Count the later papers that share a hub with each paper.

    Papers are grouped by the set of hubs they cite. To avoid double counting, another paper is
    counted only at the most cited shared hub. For a set's most cited hub, that covers every citer.
    """
    hub_sets = materialize(
        papers.filter(size("hubs") > 0).groupBy("hubs", "year").count()
    )
    citers = hub_sets.select(col("hubs").alias("others"), "year", "count")
    citers = citers.withColumn("hub", explode("others"))
    exploded_hubs = (
        hub_sets.select("hubs")
        .distinct()
        .select("*", posexplode("hubs").alias("place", "hub"))
    )
    citer_counts = citers.groupBy("hub", "year").agg(F.sum("count").alias("count"))
    top_hub_matches = left_or_inner_lookup_join(
        exploded_hubs.filter(col("place") == 0), citer_counts, "hub"
    )
    other_hub_matches = salted_join(
        exploded_hubs.filter(col("place") > 0), citers, "hub"
    ).filter(get(array_intersect("hubs", "others"), 0) == col("hub"))
    counts_by_year = (
        union_all([top_hub_matches, other_hub_matches])
        .groupBy("hubs", col("year").alias("other_year"))
        .agg(F.sum("count").alias("count"))
    )
    coupled_counts = (
        hub_sets.drop("count")
        .join(counts_by_year, "hubs")
        .filter("other_year > year")
        .groupBy("hubs", "year")
        .agg(F.sum("count").alias("coupled"))
    )
    return papers.join(materialize(coupled_counts), ["hubs", "year"]).select(
        "node", "coupled"
    )
