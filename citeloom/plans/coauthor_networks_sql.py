"""DuckDB SQL equivalents of the co-authorship network jobs."""

from citeloom.plans.shared_sql import COAUTHORS, PAPER_YEARS, coauthor_ctes

_AUTHOR_RANK = (
    "row_number() OVER (ORDER BY paper_count DESC, collaborator_count DESC, id)"
)

COAUTHOR_NETWORK_NODES = f"""
WITH {COAUTHORS},
author_names AS (
    SELECT authorid AS id, min(display_name) AS name
    FROM author_papers JOIN seats USING (authorid, paperid) GROUP BY ALL)
SELECT id, name, paper_count, collaborator_count, 'author' AS type,
       {_AUTHOR_RANK} AS sort_position
FROM authors JOIN author_names USING (id)
"""

COAUTHOR_NETWORK_LINKS = f"""
WITH {COAUTHORS}
SELECT source, target, count(*) AS weight, count(*) AS shared_paper_count,
       list(paperid ORDER BY paperid) AS shared_papers, 'collaboration' AS type
FROM pairs GROUP BY source, target
"""

COAUTHOR_NETWORK_METADATA = f"""
WITH {COAUTHORS}
SELECT count(DISTINCT paperid) AS total_papers_before_filter,
       count(DISTINCT paperid) FILTER (team_size <= 60) AS kept_papers,
       count(DISTINCT paperid) FILTER (team_size > 60) AS excluded_huge_author_papers,
       60 AS max_authors_per_paper,
       (SELECT count(*) FROM authors) AS total_nodes, (SELECT count(*) FROM links) AS total_links,
       1 AS min_shared_papers, 1 AS min_author_papers
FROM all_seats
"""

TEAM_SIZE_CAP_AUDIT = f"""
WITH {COAUTHORS},
sizes AS (SELECT DISTINCT paperid, team_size AS k FROM all_seats)
SELECT max_authors, count(k) AS total_papers,
       count(k) FILTER (k > max_authors) AS excluded_papers,
       count(k) FILTER (k <= max_authors) AS kept_papers,
       count(k) FILTER (k = 1) AS solo_papers,
       coalesce(sum(k * (k - 1) // 2) FILTER (k <= max_authors), 0)::BIGINT AS kept_pairs,
       coalesce(sum(k * (k - 1) // 2) FILTER (k > max_authors), 0)::BIGINT AS excluded_pairs
FROM (VALUES (20), (50), (60), (100)) AS caps(max_authors) LEFT JOIN sizes ON true
GROUP BY max_authors
"""

COAUTHOR_NETWORK_THRESHOLDS = f"""
WITH {coauthor_ctes(max_authors=20)}
SELECT a.id, a.paper_count, count(*) AS collaborator_count,
       count(*) FILTER (b.paper_count < 3) AS dangling_link_count
FROM neighbors n JOIN authors a ON a.id = n.id JOIN authors b ON b.id = n.other
WHERE weight >= 2 AND a.paper_count >= 3
GROUP BY a.id, a.paper_count
"""

COAUTHOR_OVERVIEW = f"""
WITH {COAUTHORS},
best AS (
    SELECT id, ({_AUTHOR_RANK})::INT AS sort_position, paper_count, collaborator_count
    FROM authors QUALIFY sort_position <= 1000)
SELECT *, list_sort(ARRAY(
    SELECT other FROM neighbors n WHERE n.id = b.id AND other IN (SELECT id FROM best)
)) AS overview_collaborators
FROM best b
"""

NEW_COLLABORATIONS_BY_YEAR = f"""
WITH {COAUTHORS}, {PAPER_YEARS},
active AS (SELECT DISTINCT source, target, year FROM pairs JOIN paper_years USING (paperid)),
debuts AS (SELECT source, target, min(year) AS debut FROM active GROUP BY ALL)
SELECT year, count(*) AS active_links, count(*) FILTER (debut = year) AS new_links,
       count(*) FILTER (debut < year) AS returning_links,
       (SELECT count(*) FROM debuts d WHERE d.debut <= year) AS cumulative_links
FROM active JOIN debuts USING (source, target) GROUP BY year
"""
