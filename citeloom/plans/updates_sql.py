"""DuckDB SQL equivalents of the first run of each incremental update job."""

from citeloom.plans.shared_sql import COAUTHORS, MERGED_EXTRACT

UPSERT_PAPER_COUNTS = f"""
WITH {MERGED_EXTRACT},
before AS (
    SELECT paperid, max(year) AS year, max(date) AS date, max(cited_by_count) AS cited_by_count,
           max(reference_count) AS reference_count, max(citation_count) AS citation_count,
           max(patent_count) AS patent_count
    FROM papers WHERE paperid IS NOT NULL GROUP BY paperid),
after AS (
    SELECT paperid, coalesce(b.year, m.year) AS year, coalesce(b.date, m.date) AS date,
           greatest(b.cited_by_count, m.cited_by_count) AS cited_by_count,
           greatest(b.reference_count, m.reference_count) AS reference_count,
           greatest(b.citation_count, m.citation_count) AS citation_count,
           greatest(b.patent_count, m.patent_count) AS patent_count
    FROM before b FULL JOIN merged m USING (paperid))
SELECT *, CASE WHEN paperid NOT IN (SELECT paperid FROM before) THEN 'inserted'
               WHEN paperid IN (SELECT paperid FROM (FROM after EXCEPT FROM before)) THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM after
"""

COAUTHOR_WINDOW_ROLL = f"""
WITH {COAUTHORS},
dated AS (SELECT paperid, max(year) AS year FROM papers WHERE NOT is_retracted GROUP BY paperid)
SELECT source, target, count(*) FILTER (year <= 2024) AS old_weight,
       count(*) FILTER (year >= 2021) AS new_weight,
       CASE WHEN old_weight = 0 THEN 'inserted' WHEN new_weight = 0 THEN 'deleted'
            WHEN bool_or(year IN (2020, 2025)) THEN 'updated' ELSE 'unchanged' END AS change_type
FROM pairs JOIN dated USING (paperid) WHERE year BETWEEN 2020 AND 2025 GROUP BY source, target
"""
