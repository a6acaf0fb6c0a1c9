"""DuckDB SQL equivalents of the impact reports."""

from citeloom.plans.shared_sql import CITATIONS

AUTHOR_IMPACT = """
WITH unretracted AS (
    SELECT paperid, max(year) AS year, coalesce(max(citation_count), 0) AS citations,
           max(patent_count) AS patents
    FROM papers WHERE NOT is_retracted GROUP BY paperid),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY authorid ORDER BY citations DESC) AS nth
    FROM (SELECT DISTINCT authorid, paperid FROM author_papers WHERE authorid IS NOT NULL)
    JOIN unretracted USING (paperid))
SELECT authorid, count(*) AS paper_count, min(year) AS first_year, max(year) AS last_year,
       sum(citations)::BIGINT AS total_citations,
       count(*) FILTER (patents >= 1) AS patent_cited_papers,
       count(*) FILTER (citations >= nth) AS h_index
FROM ranked GROUP BY authorid
"""

PAPER_SELF_CITATIONS = f"""
WITH {CITATIONS},
teams AS (SELECT paperid, list_distinct(list(authorid)) AS team FROM author_papers GROUP BY ALL)
SELECT cited AS paperid, count(*) AS citation_count,
       count(*) FILTER (list_has_any(a.team, b.team)) AS self_citation_count,
       citation_count - self_citation_count AS independent_count
FROM citations LEFT JOIN teams a ON a.paperid = citing LEFT JOIN teams b ON b.paperid = cited
GROUP BY cited
"""

CITATION_AGE_HISTOGRAM = """
SELECT year, year_diff, count(*) AS link_count, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY year ORDER BY year_diff) AS share
      FROM paperrefs WHERE year IS NOT NULL AND year_diff IS NOT NULL)
GROUP BY ALL
"""
