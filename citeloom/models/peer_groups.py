"""K-means clustering of institutions by their distribution of research fields."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, row_number

from citeloom.functions.records import to_records
from citeloom.functions.vectors import sparse_vector
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.ranking import with_sort_position
from citeloom.scratch import materialize
from citeloom.session import run_in_parallel

_PROFILES_PER_TASK = 10_000


def cluster_by_field_profile(
    field_counts: DataFrame, groups: int, restarts: int
) -> DataFrame:
    """Return each institution's `peer_group` and squared `distance` from the group's centroid.

    The input is `(institutionid, fieldid, count)`. A profile holds each field's share of the
    institution's total count. Groups are numbered in order of their smallest institution id.
    """
    totals = field_counts.groupBy("institutionid").agg(F.sum("count").alias("total"))
    profiles = materialize(
        left_or_inner_lookup_join(field_counts, totals, "institutionid")
    )
    clusters = materialize(
        _fit_best_clustering(
            materialize(_vectorize_profiles(profiles)), groups, restarts
        )
    )
    peer_groups = clusters.groupBy("cluster").agg(
        count("*").alias("size"),
        row_number().over(Window.orderBy(F.min("institutionid"))).alias("peer_group"),
    )
    members = profiles.join(
        clusters.join(broadcast(peer_groups), "cluster"), "institutionid"
    )

    share = col("count") / col("total")
    mean = col("mean")
    centroids = (
        members.groupBy("peer_group", "fieldid")
        .agg(F.sum(share / col("size")).alias("mean"))
        .withColumn("norm", F.sum(mean**2).over(Window.partitionBy("peer_group")))
    )
    # Each field absent from a profile contributes its squared mean. Together these make up the
    # remainder of the centroid's squared norm.
    absent_fields_term = greatest(F.max("norm") - F.sum(mean**2), lit(0.0))
    return (
        members.join(centroids, ["peer_group", "fieldid"])
        .groupBy("institutionid", "peer_group")
        .agg((F.sum((share - mean) ** 2) + absent_fields_term).alias("distance"))
    )


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Convert profiles to sparse vectors with one dimension per field."""
    fields = with_sort_position(profiles.select("fieldid").distinct(), ["fieldid"])
    field_index = col("sort_position") - 1
    share = col("count") / col("total")
    features = sparse_vector(fields.count(), col("shares.axis"), col("shares.share"))
    return (
        left_or_inner_lookup_join(profiles, fields, "fieldid")
        .groupBy("institutionid")
        .agg(
            to_records(field_index.alias("axis"), share.alias("share")).alias("shares")
        )
        .select("institutionid", features.alias("features"))
    )


def _fit_best_clustering(points: DataFrame, groups: int, restarts: int) -> DataFrame:
    """Return cluster assignments from the lowest-cost of several seeded k-means runs.

    Rows are partitioned and sorted by id alone so that results are reproducible.
    """
    n_points = points.count()
    if not n_points:
        return points.select("institutionid", lit(0).alias("cluster"))
    partitioned = points.repartition(
        1 + n_points // _PROFILES_PER_TASK, "institutionid"
    )
    partitioned = partitioned.sortWithinPartitions("institutionid").persist()
    try:
        # The block solver fails when there are fewer distinct profiles than clusters.
        estimators = (
            KMeans(k=groups, seed=seed, solver="row") for seed in range(restarts)
        )
        models = run_in_parallel(
            points.sparkSession,
            *(partial(kmeans.fit, partitioned) for kmeans in estimators),
        )
    finally:
        partitioned.unpersist()
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(points).select(
        "institutionid", col("prediction").alias("cluster")
    )
