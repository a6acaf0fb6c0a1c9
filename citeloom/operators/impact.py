"""The h-index: the largest h such that h papers in a group have at least h citations each."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, least, lit


def with_h_support(citation_histogram: DataFrame, group_col: str) -> DataFrame:
    """Add `h_support`, whose maximum within a group is that group's h-index.

    The input counts each group's `papers` per `citation_count`, so the window runs over distinct
    citation counts, which are few even for a group with millions of papers.
    """
    citation_window = Window.partitionBy(group_col).orderBy(desc("citation_count"))
    h_support = least("citation_count", F.sum("papers").over(citation_window))
    return citation_histogram.withColumn("h_support", greatest(h_support, lit(0)))
