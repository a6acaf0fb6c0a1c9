"""DuckDB SQL reference queries for the final results of the streaming jobs."""

from citeloom import defaults
from citeloom.plans.shared_sql import (
    COAUTHORS,
    DASHBOARD_CELLS,
    MERGED_EXTRACT,
    TEN_YEAR_NETWORK,
    finite_number_sql,
)

STREAM_UNIQUE_PAPERS = f"""
WITH {MERGED_EXTRACT}
SELECT * FROM merged
"""

STREAM_DASHBOARD = f"""
WITH {DASHBOARD_CELLS}
SELECT * FROM cells
"""

STREAM_COHORT_MEMBERS = f"""
SELECT paperid FROM paper_author_affiliation
WHERE institutionid = '{defaults.INSTITUTION_ID}' AND paperid IS NOT NULL
INTERSECT
SELECT paperid FROM paperfields WHERE fieldid = '{defaults.FIELD_ID}'
"""

STREAM_CITATION_DEGREES = f"""
WITH {TEN_YEAR_NETWORK}
SELECT id, in_degree, out_degree, total_degree FROM nodes WHERE total_degree > 0
"""

STREAM_COAUTHOR_LINKS = f"""
WITH {COAUTHORS}
SELECT * FROM links
"""

STREAM_EXTRACT_QUALITY = f"""
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS row_count,
       count(*) - count(paperid) AS missing_id_count,
       count(*) - count({finite_number_sql("year")}) AS bad_year_count,
       count(*) - count({finite_number_sql("patent_count")}) AS bad_patent_count
FROM paper_extract GROUP BY export_day
"""
