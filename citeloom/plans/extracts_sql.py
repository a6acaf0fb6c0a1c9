"""DuckDB SQL equivalents of the extract jobs."""

from citeloom.plans.shared_sql import MERGED_EXTRACT, PARSED_EXTRACT, truncate_int_sql

UNIQUE_PAPERS_BY_PATENTS = f"""
WITH {MERGED_EXTRACT}
SELECT * EXCLUDE (row_count),
       row_number() OVER (ORDER BY patent_count DESC, paperid) AS sort_position
FROM merged
"""

PATENT_DISTRIBUTION = f"""
WITH {MERGED_EXTRACT}
SELECT patent_count, count(*) AS paper_count, (SELECT count(*) FROM merged) AS total_unique_papers
FROM merged GROUP BY patent_count
"""

PAPER_TIMELINE = f"""
WITH {PARSED_EXTRACT}
SELECT year, count(*) AS paper_count
FROM (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY paperid ORDER BY row_order) = 1)
WHERE year IS NOT NULL GROUP BY year
"""

RECENT_PAPERS = f"""
WITH dated AS (
    SELECT * EXCLUDE (exported_at) REPLACE ({truncate_int_sql("year", "INTEGER")} AS year)
    FROM paper_extract)
SELECT * FROM dated WHERE year >= (SELECT max(year) - 4 FROM dated)
"""
