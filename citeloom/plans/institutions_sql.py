"""DuckDB SQL equivalents of the institution reports."""

from citeloom.plans.shared_sql import (
    COAUTHORS,
    PAPER_INSTITUTIONS,
    PAPER_YEARS,
    RECENT_UNRETRACTED,
)

INSTITUTION_CITATION_NETWORKS = f"""
WITH {PAPER_INSTITUTIONS},
nodes AS (
    SELECT * FROM paper_institutions
    WHERE paperid IN (SELECT paperid FROM papers WHERE year BETWEEN 2019 AND 2024)),
inside AS (
    SELECT a.institutionid, citing_paperid, cited_paperid
    FROM paperrefs JOIN nodes a ON a.paperid = citing_paperid
    JOIN nodes b ON b.paperid = cited_paperid AND b.institutionid = a.institutionid
    WHERE year BETWEEN 2019 AND 2024),
linked AS (
    SELECT DISTINCT institutionid, unnest([citing_paperid, cited_paperid]) AS paperid, 1 AS found
    FROM inside)
SELECT n.institutionid, count(*) AS node_count,
       (SELECT count(*) FROM inside WHERE inside.institutionid = n.institutionid) AS link_count,
       count(*) - count(found) AS isolated_count
FROM nodes n LEFT JOIN linked USING (institutionid, paperid) GROUP BY n.institutionid
"""

INSTITUTION_COAUTHOR_NETWORKS = f"""
WITH {COAUTHORS}, {PAPER_INSTITUTIONS},
sizes AS (
    SELECT institutionid, count(DISTINCT paperid) AS total_papers,
           count(DISTINCT paperid) FILTER (team_size > 60) AS excluded_papers,
           count(DISTINCT authorid) FILTER (team_size BETWEEN 2 AND 60) AS total_nodes
    FROM all_seats JOIN paper_institutions USING (paperid) GROUP BY ALL),
link_counts AS (
    SELECT institutionid, count(DISTINCT (source, target)) AS link_count
    FROM pairs JOIN paper_institutions USING (paperid) GROUP BY ALL)
SELECT sizes.*, coalesce(link_count, 0) AS total_links
FROM sizes LEFT JOIN link_counts USING (institutionid)
"""

INSTITUTION_TOP_PATENT_PAPERS = f"""
WITH {RECENT_UNRETRACTED}, {PAPER_INSTITUTIONS}
SELECT institutionid,
       (row_number() OVER (PARTITION BY institutionid ORDER BY patent_count DESC, paperid))::INT
           AS sort_position,
       paperid, year, patent_count
FROM unretracted JOIN paper_institutions USING (paperid)
WHERE patent_count >= 1 QUALIFY sort_position <= 10
"""

INSTITUTION_METRICS = f"""
WITH {PAPER_INSTITUTIONS},
received AS (
    SELECT cited_paperid AS paperid, count(DISTINCT citing_paperid) AS citations,
           count(DISTINCT citing_paperid) FILTER (year_diff BETWEEN 0 AND 10) AS c10
    FROM paperrefs WHERE citing_paperid <> cited_paperid GROUP BY ALL),
ranked AS (
    SELECT institutionid, citations, coalesce(c10, 0) AS c10,
           row_number() OVER (PARTITION BY institutionid ORDER BY citations DESC NULLS LAST) AS nth
    FROM paper_institutions LEFT JOIN received USING (paperid))
SELECT institutionid, count(*) AS productivity, count(*) FILTER (citations >= nth) AS h_index,
       avg(c10) AS avg_c10, avg(ln(1 + c10)) AS avg_logc10
FROM ranked GROUP BY institutionid
"""

INSTITUTION_COLLABORATION_LINKS = f"""
WITH {PAPER_INSTITUTIONS},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY institutionid) AS output
    FROM (SELECT * FROM paper_institutions
          QUALIFY count(*) OVER (PARTITION BY paperid) BETWEEN 2 AND 20))
SELECT a.institutionid AS source, b.institutionid AS target, count(*) AS weight,
       count(*) / (max(a.output) + max(b.output) - count(*)) AS overlap
FROM kept a JOIN kept b ON a.paperid = b.paperid AND a.institutionid < b.institutionid
GROUP BY source, target
"""

COUNTRY_COLLABORATION_BY_YEAR = f"""
WITH {PAPER_INSTITUTIONS}, {PAPER_YEARS},
countries AS (
    SELECT institution_id AS institutionid, min(country_code) AS code FROM affiliations
    WHERE country_code IS NOT NULL GROUP BY ALL),
located AS (
    SELECT year, unnest(codes) AS country_code, len(codes) > 1 AS is_international
    FROM (SELECT paperid, list(DISTINCT code) AS codes
          FROM paper_institutions JOIN countries USING (institutionid) GROUP BY ALL)
    JOIN paper_years USING (paperid))
SELECT country_code, year, count(*) AS paper_count,
       count(*) FILTER (is_international) AS international_count,
       avg(is_international::INT) AS international_share
FROM located GROUP BY ALL
"""
