"""DuckDB reference queries for the citation network jobs."""

from citeloom.plans.shared_sql import PUBLISHED_NETWORK, TEN_YEAR_NETWORK

CITATION_NETWORK_CONNECTED_NODES = f"""
WITH {TEN_YEAR_NETWORK}
SELECT * FROM nodes WHERE total_degree > 0
"""

CITATION_NETWORK_CONNECTED_LINKS = f"""
WITH {TEN_YEAR_NETWORK}
SELECT *, 'citation' AS type FROM cites
"""

CITATION_NETWORK_FULL_NODES = f"""
WITH {PUBLISHED_NETWORK}
SELECT * EXCLUDE (is_retracted) FROM nodes
"""

CITATION_NETWORK_FULL_LINKS = f"""
WITH {PUBLISHED_NETWORK}
SELECT *, 'citation' AS type FROM cites
"""

CITATION_OVERVIEW = f"""
WITH {PUBLISHED_NETWORK},
best AS (
    SELECT id, (row_number() OVER (ORDER BY total_degree DESC, id))::INT AS sort_position,
           total_degree
    FROM nodes QUALIFY sort_position <= 500)
SELECT *, list_sort(ARRAY(
    SELECT target FROM cites WHERE source = b.id AND target IN (SELECT id FROM best)
)) AS overview_targets
FROM best b
"""

CITATION_ISOLATED_NODES = f"""
WITH {PUBLISHED_NETWORK}
SELECT id, year, citation_count, patent_count FROM nodes WHERE total_degree = 0
"""

CITATION_NETWORK_BOUNDARY = f"""
WITH {PUBLISHED_NETWORK},
in_range AS (
    SELECT citing_paperid AS citing, cited_paperid AS cited FROM paperrefs
    WHERE year BETWEEN 2019 AND 2024 AND citing IS NOT NULL AND cited IS NOT NULL),
counts AS (
    SELECT id, total_degree,
           (SELECT count(*) FROM in_range WHERE cited = id) - in_degree AS outside_citations,
           (SELECT count(*) FROM in_range WHERE citing = id) - out_degree AS outside_references
    FROM nodes)
SELECT *, total_degree / nullif(total_degree + outside_citations + outside_references, 0)
              AS visible_share
FROM counts
"""

CITATION_NEIGHBORHOOD = f"""
WITH {TEN_YEAR_NETWORK},
seeds AS (SELECT node_id FROM graph_requests WHERE kind = 'paper' AND node_id IS NOT NULL),
marked AS (
    SELECT source, target, year, source IN (FROM seeds) OR target IN (FROM seeds) AS touches_seed
    FROM cites),
near AS (SELECT unnest([source, target]) FROM marked WHERE touches_seed)
SELECT * FROM marked WHERE source IN (FROM near) AND target IN (FROM near)
"""

CITATION_YEAR_SUBGRAPH = f"""
WITH {TEN_YEAR_NETWORK},
chosen AS (SELECT id FROM nodes WHERE year BETWEEN 2021 AND 2023),
ends AS (
    SELECT unnest([source, target]) AS link_end FROM cites
    WHERE source IN (FROM chosen) AND target IN (FROM chosen))
SELECT id, year, total_degree, (SELECT count(*) FROM ends WHERE link_end = id) AS visible_degree
FROM nodes JOIN chosen USING (id)
"""

CITATION_YEAR_REQUEST_SIZES = f"""
WITH {TEN_YEAR_NETWORK},
requests AS (
    SELECT request_id, coalesce(start_year, 2016) AS low, coalesce(end_year, 2025) AS high
    FROM graph_requests WHERE kind = 'years'),
dated AS (
    SELECT s.year AS source_year, t.year AS target_year
    FROM cites JOIN nodes s ON s.id = source JOIN nodes t ON t.id = target),
sizes AS (
    SELECT request_id,
           (SELECT count(*) FROM nodes WHERE year BETWEEN low AND high) AS node_count,
           (SELECT count(*) FROM dated WHERE source_year BETWEEN low AND high
                                         AND target_year BETWEEN low AND high) AS link_count
    FROM requests)
SELECT *, node_count > 2000 AS is_static FROM sizes
"""
