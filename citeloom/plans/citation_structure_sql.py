"""DuckDB reference queries for the whole-graph citation jobs."""

from citeloom.plans.shared_sql import CITATIONS, COMPONENTS

_FULL_GRAPH = f"""{CITATIONS},
vertices AS (SELECT DISTINCT paperid AS id FROM papers WHERE paperid IS NOT NULL),
arcs AS (SELECT * FROM citations WHERE citing IN (FROM vertices) AND cited IN (FROM vertices))"""

CITATION_COMPONENTS = f"""
WITH RECURSIVE {_FULL_GRAPH},
neighbors(id, other) AS (FROM (FROM arcs UNION ALL SELECT cited, citing FROM arcs)),
{COMPONENTS}
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM components
"""

CITATION_PAGERANK = f"""
WITH RECURSIVE {_FULL_GRAPH},
fanned AS (
    SELECT id, count(cited) AS fan, count(*) OVER () AS n
    FROM vertices LEFT JOIN arcs ON citing = id GROUP BY id),
scores AS (
    SELECT 0 AS iteration, id, fan, n, 1 / n AS score FROM fanned
    UNION ALL
    SELECT iteration + 1, id, fan, n, 0.15 / n + 0.85 * (
        coalesce(flow, 0) + sum(CASE fan WHEN 0 THEN score ELSE 0 END) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT cited AS id, sum(score / fan) AS flow FROM scores JOIN arcs ON citing = scores.id
        GROUP BY cited) USING (id)
    WHERE iteration < 20)
SELECT id, score FROM scores WHERE iteration = 20
"""

CITATION_EXPANSION_HOPS = f"""
WITH RECURSIVE {_FULL_GRAPH},
reached(id, hops, nearest_seed) USING KEY (id) AS (
    SELECT id, 0, id FROM vertices
    WHERE id IN (SELECT node_id FROM graph_requests WHERE kind = 'paper')
    UNION ALL
    SELECT cited, min(frontier.hops) + 1, min(frontier.nearest_seed)
    FROM reached frontier JOIN arcs ON citing = frontier.id
    ANTI JOIN recurring.reached known ON known.id = cited GROUP BY cited)
SELECT * FROM reached
"""

CO_CITATION_LINKS = f"""
WITH {CITATIONS},
counted AS (SELECT *, count(*) OVER (PARTITION BY cited) AS citers FROM citations)
SELECT a.cited AS source, b.cited AS target, count(*) AS weight,
       count(*) / sqrt(max(a.citers) * max(b.citers)) AS strength
FROM counted a JOIN counted b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY source, target HAVING weight >= 3
"""

SIMILAR_PAPERS_BY_REFERENCES = f"""
WITH {CITATIONS},
counted AS (SELECT *, count(*) OVER (PARTITION BY citing) AS size FROM citations QUALIFY size >= 5)
SELECT a.citing AS source, b.citing AS target, count(*) AS shared_references,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM counted a JOIN counted b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY source, target HAVING similarity >= 0.6
"""

PAPER_DISRUPTION = """
    WITH dated AS (
        SELECT DISTINCT citing_paperid AS paperid, years.year, cited_paperid AS cited
        FROM paperrefs
        JOIN (SELECT paperid, max(year) AS year FROM papers GROUP BY ALL) years
            ON paperid = citing_paperid
        WHERE citing_paperid <> cited_paperid AND years.year IS NOT NULL),
    focal AS (SELECT DISTINCT paperid, year FROM dated),
    watched AS (FROM dated UNION ALL SELECT *, paperid FROM focal),
    later AS (
        SELECT own.paperid, bool_or(cited = own.paperid) AS paper,
            bool_or(cited <> own.paperid) AS refs
        FROM watched own JOIN dated other USING (cited)
        WHERE other.year > own.year GROUP BY own.paperid, other.paperid)
    SELECT paperid, year, count(*) FILTER (paper AND NOT refs) AS cites_paper_only,
        count(*) FILTER (paper AND refs) AS cites_both,
        count(*) FILTER (refs AND NOT paper) AS cites_references_only,
        (cites_paper_only - cites_both) / nullif(count(paper), 0) AS disruption
    FROM focal LEFT JOIN later USING (paperid) GROUP BY paperid, year"""
