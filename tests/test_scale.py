"""Tests for the query plan properties that jobs need to scale on a large cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sha1, spark_partition_id, when

from citeloom import Corpus, Graph
from citeloom.algorithms.communities import modularity_communities
from citeloom.algorithms.pagerank import pagerank
from citeloom.jobs import JOBS
from citeloom.operators import cohorts, teams
from citeloom.operators.joins import (
    left_or_inner_lookup_join,
    salted_join,
    tiled_self_join,
)
from citeloom.operators.ranking import with_sort_position
from citeloom.scratch import (
    frees_scratch,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from citeloom.session import (
    apply_defaults,
    tune_shuffle_partitions,
    get_shuffle_partitions,
)
from tests.helpers import to_multiset, get_executed_plan, rows, settings

# Make Spark treat a few thousand rows as too large to broadcast or to process in a single task.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.mark.parametrize("key_type", ["string", "bigint"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_key_against_unmaterialized_aggregate(
    spark, key_type, how
):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0).cast(key_type)
    facts_df = spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("key"), sha1(F.hex("id"))
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = left_or_inner_lookup_join(
            facts_df, facts_df.groupBy("key").count(), "key", how
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_oversized_team_is_truncated_before_aggregation(spark, odd_dir):
    plan = get_executed_plan(
        teams.build_author_teams(Corpus(spark, odd_dir).authorships(), 60)
    )
    assert "row_number(), 61, Partial" in plan


def test_tiled_self_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(200).select(lit("hot").alias("key"), "id")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = tiled_self_join(skewed_df, "key", 20)
        actual = joined_df.select("left.id", "right.id", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (a, b) for a in range(200) for b in range(200)
    )
    assert max(to_multiset(row[2] for row in actual).values()) < len(actual) / 8


def test_sort_positions_are_contiguous_across_partitions(spark):
    scores_df = spark.range(5000).withColumn("score", col("id") % 3)
    with settings(spark, LARGE_SCALE_SETTINGS):
        ranked = rows(
            with_sort_position(scores_df, [desc("score"), "id"]), "sort_position", "id"
        )
    assert ranked == to_multiset(
        enumerate(sorted(range(5000), key=lambda n: (-(n % 3), n)), start=1)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    corpus = Corpus(spark, odd_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        paper_ids_df = cohorts.papers_of_institution(
            corpus.read("paper_author_affiliation"), "I1"
        )
        plan = get_executed_plan(
            cohorts.cohort_papers(corpus.read("papers"), paper_ids_df, 2014)
        )
    for predicate in (
        "EqualTo(institutionid,I1)",
        "GreaterThanOrEqual(year,2014)",
        "(is_retracted,",
    ):
        assert predicate in plan
    assert "raw_affiliation" not in plan and "doctype" not in plan


def test_intermediate_tables_persist_in_shared_folder_until_released(spark, odd_dir):
    source_df = Corpus(spark, odd_dir).read("paperfields")
    materialized_df = materialize(source_df)
    path = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert (
        path.is_relative_to(urlparse(get_shared_folder(spark)).path) and path.exists()
    )
    release(materialized_df, source_df)
    assert not path.exists() and source_df.count()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_apply_defaults_preserves_explicit_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        apply_defaults(spark)
        assert spark.conf.get(key) == "false"


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


def test_shuffle_partitions_are_tuned_per_job_unless_set_by_user(plain_session):
    session = plain_session
    apply_defaults(session)
    for size_bytes in (2**30, 2**40, 2**20):
        tune_shuffle_partitions(session, size_bytes)
    assert get_shuffle_partitions(session) == 8192
    Corpus(session, "next job")
    assert get_shuffle_partitions(session) == session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", "50")
    tune_shuffle_partitions(session, 2**41)
    assert get_shuffle_partitions(session) == 50


def test_jobs_preserve_plain_session_settings(plain_session, odd_dir):
    original_conf = plain_session.conf.getAll
    assert JOBS["coauthor_network_links"](plain_session, odd_dir).count()
    assert plain_session.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_pair_count(plain_session):
    apply_defaults(plain_session)
    teams.materialize_teams(
        plain_session.range(100).selectExpr("sequence(1, 2000) AS members")
    )
    assert (
        get_shuffle_partitions(plain_session) == 100 * (2000 * 1999 // 2) * 96 // 2**27
    )


def test_salted_join_distributes_many_to_many_key_across_partitions(spark):
    papers_df = spark.range(2000).selectExpr("if(id = 0, 'rare', 'hub') AS key", "id")
    fields_df = spark.range(30).selectExpr(
        "if(id = 0, 'rare', 'hub') AS key", "id AS field"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = salted_join(papers_df, fields_df, "key", 20)
        actual = joined_df.select("id", "field", spark_partition_id()).collect()
    expected = [
        (0, 0),
        *((paper, field) for paper in range(1, 2000) for field in range(1, 30)),
    ]
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert max(to_multiset(row[2] for row in actual).values()) < len(actual) / 8


def test_pagerank_uses_skew_join_for_dangling_nodes(spark):
    nodes_df = spark.range(30_000, numPartitions=8)
    links_df = nodes_df.filter("id % 2 = 0").selectExpr(
        "id AS source", "id + 1 AS target"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_executed_plan(
            pagerank(Graph(nodes_df, links_df), 1, 0.85)
        )


@pytest.fixture
def tables(spark):
    """Return a function that lists the existing scratch tables."""
    scratch_root = Path(
        urlparse(materialize(spark.range(1)).inputFiles()[0]).path
    ).parents[1]
    return lambda: set(scratch_root.iterdir())


def test_job_retains_only_scratch_tables_referenced_by_result(spark, tables):
    @frees_scratch
    def job():
        ids_df = materialize(materialize(spark.range(9)).filter("id > 5"))
        min_id = materialize(spark.range(7, 9)).agg(F.min("id")).scalar()
        return ids_df.filter(col("id") > min_id).union(spark.range(1))

    initial_tables, result_df = tables(), job()
    assert len(tables() - initial_tables) == 2
    assert rows(result_df) == to_multiset([(0,), (8,)])


def test_scratch_tables_are_released_on_failure_and_retained_for_rdd_backed_result(
    spark, tables
):
    initial_tables = tables()
    with pytest.raises(AnalysisException):
        frees_scratch(lambda: materialize(spark.range(3)).select("missing"))()
    assert tables() == initial_tables
    rdd_backed_df = frees_scratch(
        lambda: materialize(spark.range(3)).rdd.toDF("id bigint")
    )()
    assert rdd_backed_df.count() == 3


def test_superseded_tables_are_released(spark, tables):
    initial_tables = tables()
    ring_df = spark.range(40).selectExpr(
        "id AS source", "(id + 1) % 40 AS target", "1L AS weight"
    )
    with scratch_scope():
        assert modularity_communities(ring_df).count() == 40
        assert len(tables() - initial_tables) == 2
    assert tables() == initial_tables
