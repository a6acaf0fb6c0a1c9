"""Aggregates maintained incrementally by applying each micro-batch's deltas.

Streaming aggregations cannot be chained or retract counted rows, and their upstream joins do not
split skewed keys. These classes therefore store state in keyed tables and use batch operators.
Each batch reads only its own keys, as of the previous batch, and is idempotent, so its tables can
be committed in parallel.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from citeloom.functions.numbers import zero_if_null
from citeloom.operators import teams
from citeloom.operators.citations import cohort_links
from citeloom.operators.graph import degree_counts
from citeloom.operators.papers import first_dated_rows
from citeloom.operators.rows import drop_null_rows, union_all
from citeloom.scratch import materialize, release
from citeloom.session import run_in_parallel
from citeloom.sources import documents
from citeloom.sources.keyed_table import KeyedTable

_PAPERS_SCHEMA = "row_order bigint, paperid string, year int, patent_count bigint"
_CELLS_SCHEMA = "year int, patent_count bigint, paper_count bigint"
_DEGREES_SCHEMA = "id string, in_degree bigint, out_degree bigint, total_degree bigint"
_TEAMS_SCHEMA = "paperid string, members array<string>"
_LINKS_SCHEMA = "source string, target string, weight bigint"


class IncrementalDashboard:
    """Each paper's first dated row, the histogram cells of those rows, and `dashboard.json`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.papers = KeyedTable(spark, f"{folder}/papers", ["paperid"], _PAPERS_SCHEMA)
        self.cells = KeyedTable(
            spark,
            f"{folder}/cells",
            ["year", "patent_count"],
            _CELLS_SCHEMA,
            max_changes=0,
            buckets=1,
        )

    def add(self, extract_df: DataFrame, batch: int) -> None:
        """Apply a batch of extract rows. An earlier row moves a known paper to that row's cell."""
        incoming_df = materialize(first_dated_rows(extract_df))
        new_df = incoming_df.alias("new")
        old_df = self.papers.read(batch - 1, incoming_df).alias("old")
        upserts_df = materialize(
            new_df.join(
                old_df, col("new.paperid").eqNullSafe(col("old.paperid")), "left"
            )
            .filter(
                isnull("old.row_order") | (col("new.row_order") < col("old.row_order"))
            )
            .select("new.*", struct("old.year", "old.patent_count").alias("left_cell"))
        )
        additions_df = upserts_df.select(
            "year", "patent_count", lit(1).alias("paper_count")
        )
        retractions_df = drop_null_rows(
            upserts_df.select("left_cell.*", lit(-1).alias("paper_count"))
        )
        run_in_parallel(
            extract_df.sparkSession,
            partial(self.papers.commit, batch, upserts_df.drop("left_cell")),
            partial(
                _apply_count_deltas,
                self.cells,
                batch,
                union_all([additions_df, retractions_df]),
            ),
        )
        documents.write_dashboard(self.cells.read(batch).coalesce(1), self.folder)
        release(incoming_df, upserts_df)


class IncrementalDegrees:
    """Maintains the degrees of linked papers in a citation network with fixed nodes and years."""

    def __init__(self, nodes: DataFrame, start: int, end: int, folder: str):
        self.nodes = nodes
        self.start = start
        self.end = end
        self.degrees = KeyedTable(
            nodes.sparkSession, f"{folder}/degrees", ["id"], _DEGREES_SCHEMA
        )

    def add(self, references_df: DataFrame, batch: int) -> None:
        """Apply a batch of reference rows."""
        links_df = cohort_links(references_df, self.nodes, self.start, self.end)
        _apply_count_deltas(self.degrees, batch, degree_counts(links_df))


class IncrementalCoauthorLinks:
    """Maintains each paper's author team and the weighted links of teams within `max_authors`."""

    def __init__(self, spark: SparkSession, folder: str, max_authors: int):
        self.max_authors = max_authors
        self.teams = KeyedTable(spark, f"{folder}/teams", ["paperid"], _TEAMS_SCHEMA)
        self.links = KeyedTable(
            spark, f"{folder}/links", ["source", "target"], _LINKS_SCHEMA
        )

    def add(self, authorships_df: DataFrame, batch: int) -> None:
        """Apply a batch of authorships, retracting the contributions of teams over the limit."""
        incoming_df = materialize(
            teams.collect_authors(authorships_df, self.max_authors)
        )
        existing_df = self.teams.read(batch - 1, incoming_df).toDF("paperid", "before")
        merged_members = sort_array(array_union(coalesce("before", array()), "members"))
        upserts_df = materialize(
            incoming_df.join(existing_df, "paperid", "left")
            .withColumn("members", F.slice(merged_members, 1, self.max_authors + 1))
            .filter(isnull("before") | (size("members") > size("before")))
        )
        deltas_df = union_all(
            upserts_df.select(col(column).alias("members"), lit(weight).alias("weight"))
            for column, weight in (("members", 1), ("before", -1))
        )
        changes = teams.explode_pairs(
            teams.filter_team_size(deltas_df, self.max_authors), "weight"
        )
        run_in_parallel(
            authorships_df.sparkSession,
            partial(self.teams.commit, batch, upserts_df.drop("before")),
            partial(_apply_count_deltas, self.links, batch, changes),
        )
        release(incoming_df, upserts_df)


def _apply_count_deltas(table: KeyedTable, batch: int, changes: DataFrame) -> None:
    """Add each key's net deltas to its stored counts, deleting keys whose counts are all zero."""
    count_cols = [name for name in changes.columns if name not in table.key]
    all_zero = reduce(and_, (col(name) == 0 for name in count_cols))
    deltas_df = changes.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    deltas_df = materialize(deltas_df.filter(~all_zero))
    new_df = deltas_df.alias("new")
    old_df = table.read(batch - 1, deltas_df).alias("old")
    totals = (
        (zero_if_null(f"old.{name}") + col(f"new.{name}")).alias(name)
        for name in count_cols
    )
    table.commit(
        batch,
        new_df.join(old_df, table.key, "left").select(*table.key, *totals),
        all_zero,
    )
    release(deltas_df)
