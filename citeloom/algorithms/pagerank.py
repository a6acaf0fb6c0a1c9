"""PageRank by power iteration, with the dangling nodes lumped (Ipsen and Selee, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from citeloom.algorithms.steps import number_links, number_nodes, propagate_state
from citeloom.operators.graph import Graph
from citeloom.operators.joins import join_link_endpoints
from citeloom.scratch import materialize, release

_CHECKPOINT_INTERVAL = 10
_DANGLING_POOL_NODE = -1


def pagerank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Return each node's PageRank `score` after a fixed number of iterations. Scores sum to 1.

    Links are deduplicated and self-loops dropped. A dangling node (no outgoing links) distributes
    its score across all nodes. A virtual pool node holds the total dangling score and links to
    every node, so an iteration is one join and one aggregation, with no global sum.
    """
    node_index = number_nodes(graph.nodes.select("id"))
    links = number_links(graph.links.select("source", "target"), node_index)
    links = materialize(links.filter(col("source") != col("target")).distinct())
    out_degrees = materialize(links.groupBy("source").count().toDF("id", "fan"))
    node_count = max(node_index.count(), 1)

    is_from_pool = col("source") == _DANGLING_POOL_NODE
    links_with_pool = links.union(node_index.select(lit(_DANGLING_POOL_NODE), "node"))
    # Contributions to a dangling node are also added to the pool.
    dangling_targets = when(
        isnull("target_fan"), array("target", lit(_DANGLING_POOL_NODE))
    )
    transitions = materialize(
        join_link_endpoints(links_with_pool, out_degrees, "left").select(
            "source",
            explode(dangling_targets.otherwise(array("target"))).alias("target"),
            (
                damping / when(is_from_pool, node_count).otherwise(col("source_fan"))
            ).alias("share"),
            when(is_from_pool, (1 - damping) / node_count).otherwise(0.0).alias("jump"),
        )
    )

    pool = node_index.sparkSession.range(
        _DANGLING_POOL_NODE, _DANGLING_POOL_NODE + 1, numPartitions=1
    )
    scores = node_index.select("node", lit(1 / node_count).alias("score")).union(
        pool.withColumn("score", lit(1 - out_degrees.count() / node_count))
    )
    release(links, out_degrees)
    new_score = F.sum(col("score") * col("share") + col("jump"))
    last_checkpoint = scores
    for iteration in range(1, iterations + 1):
        scores = propagate_state(transitions, scores).agg(new_score.alias("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return node_index.join(scores, "node").select("id", "score")
