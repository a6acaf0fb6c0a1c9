"""Writers that turn histogram cells into JSON documents for the website's charts."""

from typing import Any

from pyspark.sql import DataFrame

from citeloom import defaults
from citeloom.functions.records import to_records
from citeloom.operators.histograms import nest_dashboard, nest_distribution, roll_up
from citeloom.scratch import materialize
from citeloom.sources.writers import collect_as_document, sink_document


def materialize_cells(cells: DataFrame) -> DataFrame:
    """Materialize a chart's small cell table and coalesce to one partition to avoid shuffles."""
    return materialize(cells).coalesce(1)


def write_timeline(cells: DataFrame, folder: str) -> None:
    """`timeline.json`: an array of year and paper_count, ascending by year."""
    timeline = roll_up(cells, "year").agg(
        to_records("year", "paper_count").alias("timeline")
    )
    sink_document(
        cells.sparkSession,
        collect_as_document(timeline)["timeline"],
        f"{folder}/timeline.json",
    )


def write_distribution(
    cells: DataFrame, folder: str, title: str = defaults.DISTRIBUTION_TITLE
) -> None:
    """`patent_distribution.json`: the total and the histogram over all years."""
    distribution = collect_as_document(
        nest_distribution(roll_up(cells, "patent_count"))
    )
    document = {"title": title, **distribution}
    sink_document(cells.sparkSession, document, f"{folder}/patent_distribution.json")


def write_dashboard(
    cells: DataFrame, folder: str, title: str = defaults.DASHBOARD_TITLE, **stored: Any
) -> dict[str, Any]:
    """`dashboard.json`: the timeline and one histogram for each year. Returns the document.

    `stored` members are embedded as they are, in place of computed ones of the same name.
    """
    document = {
        "title": title,
        "description": "Papers per year, and for each year its papers by patent citations.",
        **collect_as_document(nest_dashboard(cells)),
        **stored,
    }
    sink_document(cells.sparkSession, document, f"{folder}/dashboard.json")
    return document


def write_yearly_histograms(
    cells: DataFrame, folder: str, title: str, source_file: str
) -> None:
    """`patent_histogram_by_year.json`: one histogram for each year, with total and year range."""
    dashboard = collect_as_document(nest_dashboard(cells))
    years = [entry["year"] for entry in dashboard["timeline"]]
    document = {
        "metadata": {
            "title": title,
            "description": "The number of papers of each year at each patent count.",
            "source_file": source_file,
            "total_unique_papers": sum(
                entry["paper_count"] for entry in dashboard["timeline"]
            ),
            "year_range": {
                "start": min(years, default=None),
                "end": max(years, default=None),
            },
        },
        "patentHistogramByYear": dashboard["patentHistogramByYear"],
    }
    sink_document(
        cells.sparkSession, document, f"{folder}/patent_histogram_by_year.json"
    )


def available_years(dashboard: dict[str, Any]) -> str:
    """Return the dashboard's selectable years as a comma-separated string."""
    return ", ".join(dashboard["patentHistogramByYear"])
