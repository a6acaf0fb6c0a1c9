"""DuckDB SQL equivalents of the co-authorship structure jobs."""

from citeloom.plans.shared_sql import COAUTHORS, COMPONENTS

COAUTHOR_EGO_NETWORKS = f"""
WITH {COAUTHORS},
circles AS (
    SELECT DISTINCT id AS seed, unnest([id, other]) AS member FROM neighbors
    WHERE id IN (SELECT node_id FROM graph_requests WHERE kind = 'author'))
SELECT a.seed, source, target, weight
FROM links JOIN circles a ON a.member = source
JOIN circles b ON b.member = target AND b.seed = a.seed
"""

COAUTHOR_CLUSTERING = f"""
WITH {COAUTHORS},
corners AS (
    SELECT unnest([a.source, a.target, b.target]) AS corner
    FROM links a JOIN links b ON b.source = a.target
    JOIN links c ON c.source = a.source AND c.target = b.target)
SELECT id, collaborator_count, count(corner) AS triangle_count,
       CASE collaborator_count WHEN 1 THEN 0
           ELSE count(corner) / (collaborator_count * (collaborator_count - 1) / 2)
       END AS clustering
FROM authors LEFT JOIN corners ON corner = id GROUP BY id, collaborator_count
"""

COAUTHOR_COMPONENTS = f"""
WITH RECURSIVE {COAUTHORS},
vertices AS (SELECT id FROM authors),
{COMPONENTS},
sizes AS (
    SELECT component_id, count(DISTINCT id) AS component_size, count(target) AS component_links
    FROM components LEFT JOIN links ON source = id GROUP BY component_id)
SELECT id, component_id, component_size, component_links
FROM components JOIN sizes USING (component_id)
"""

COAUTHOR_DENSE_CORE = f"""
WITH RECURSIVE {COAUTHORS},
peeling(id, remaining) USING KEY (id) AS (
    SELECT id, collaborator_count FROM authors
    UNION ALL
    SELECT standing.id, standing.remaining - count(*)
    FROM peeling fallen JOIN neighbors n ON n.id = fallen.id
    JOIN recurring.peeling standing ON standing.id = n.other
    WHERE fallen.remaining < 10 AND standing.remaining >= 10
    GROUP BY standing.id, standing.remaining)
SELECT id, collaborator_count, remaining AS core_collaborator_count
FROM authors JOIN peeling USING (id) WHERE remaining >= 10
"""
