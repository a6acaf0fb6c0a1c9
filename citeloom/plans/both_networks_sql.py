"""DuckDB reference query for the degree histograms of both networks."""

from citeloom.plans.shared_sql import COAUTHORS

DEGREE_DISTRIBUTIONS = f"""
WITH {COAUTHORS},
vertices AS (SELECT DISTINCT paperid AS id FROM papers WHERE paperid IS NOT NULL),
arcs AS (
    SELECT * FROM paperrefs
    WHERE citing_paperid IN (FROM vertices) AND cited_paperid IN (FROM vertices)),
degrees(measure, degree) AS (
    SELECT 'in_degree', (SELECT count(*) FROM arcs WHERE cited_paperid = id) FROM vertices
    UNION ALL
    SELECT 'out_degree', (SELECT count(*) FROM arcs WHERE citing_paperid = id) FROM vertices
    UNION ALL
    SELECT 'collaborator_count', collaborator_count FROM authors)
SELECT measure, degree, count(*) AS node_count FROM degrees GROUP BY ALL
"""
