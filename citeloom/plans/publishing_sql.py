"""DuckDB SQL equivalents of the publishing jobs, for results independent of packing into parts."""

from citeloom.plans.shared_sql import COAUTHORS

PUBLISH_SAVED_GRAPH = f"""
    WITH {COAUTHORS},
    saved_ends AS (
        SELECT unnest([source, target]) AS id, unnest([target, source]) AS other, weight
        FROM links WHERE weight >= 2),
    saved_nodes AS (
        SELECT id, row_number() OVER (ORDER BY n_papers DESC, n_links DESC, id) AS place
        FROM (SELECT id, count(*) AS n_links FROM saved_ends GROUP BY id)
        JOIN (SELECT id, count(DISTINCT paperid) AS n_papers
              FROM (SELECT unnest([source, target]) AS id, paperid FROM pairs) GROUP BY id)
            USING (id)
        WHERE n_papers >= 3),
    placed AS (
        SELECT e.id, weight, a.place + b.place IS NULL AS dangles,
            a.place <= 1000 AND b.place <= 1000 AS is_first
        FROM saved_ends e
        LEFT JOIN saved_nodes a ON a.id = e.id LEFT JOIN saved_nodes b ON b.id = e.other),
    held AS (
        SELECT if(dangles, 'dangling', 'parts') AS kind, id, weight FROM placed
        UNION ALL SELECT 'overview', id, weight FROM placed WHERE is_first
        UNION ALL SELECT 'overview', id, NULL FROM saved_nodes WHERE place <= 1000
        UNION ALL SELECT 'isolated', id, NULL FROM saved_nodes
            WHERE id NOT IN (SELECT id FROM placed WHERE NOT dangles))
    SELECT kind, id, count(weight) AS link_count, coalesce(sum(weight), 0)::BIGINT AS total_weight
    FROM held GROUP BY kind, id"""
