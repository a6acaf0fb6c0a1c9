"""DuckDB SQL equivalents of the dashboard jobs."""

from citeloom.plans.shared_sql import (
    DASHBOARD_CELLS,
    MERGED_EXTRACT,
    PAPER_FIELDS,
    PAPER_INSTITUTIONS,
    RECENT_UNRETRACTED,
    truncate_int_sql,
)

_USABLE_ENTRIES = f"""
documents AS (
    SELECT aggregate_id, try_cast(timeline_json AS JSON) AS timeline,
           json_extract(try_cast(distribution_json AS JSON), '$.histogram') AS bins,
           json_extract(try_cast(distribution_json AS JSON), '$.total_unique_papers') AS total
    FROM stored_aggregates),
shaped AS (
    SELECT * FROM documents WHERE json_type(timeline) = 'ARRAY' AND json_type(bins) = 'ARRAY'),
sections AS (
    SELECT aggregate_id, total, 'timeline' AS section, '$.year' AS path,
           json_extract(timeline, '$[*]') AS items FROM shaped
    UNION ALL
    SELECT aggregate_id, total, 'histogram', '$.patent_count', json_extract(bins, '$[*]')
    FROM shaped),
texts AS (
    SELECT *, json_extract_string(item, path) AS bin_text,
           json_extract_string(item, '$.paper_count') AS count_text
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM sections)),
entries AS (
    SELECT * FROM (
        SELECT aggregate_id, section, place, {truncate_int_sql("bin_text")} AS bin_value,
               {truncate_int_sql("count_text")} AS paper_count,
               CASE WHEN json_type(total) LIKE '%BIGINT' THEN try_cast(total AS BIGINT) END AS total
        FROM texts)
    QUALIFY bool_and(bin_value IS NOT NULL AND paper_count IS NOT NULL)
            OVER (PARTITION BY aggregate_id))"""

DASHBOARD_FROM_PAPERS = f"""
WITH {DASHBOARD_CELLS}
SELECT *, (sum(paper_count) OVER (PARTITION BY year))::BIGINT AS year_paper_count FROM cells
"""

DASHBOARD_WITH_STORED_AGGREGATES = f"""
WITH {DASHBOARD_CELLS}, {_USABLE_ENTRIES},
chosen AS (
    SELECT * FROM entries WHERE aggregate_id = (
        SELECT aggregate_id FROM entries GROUP BY ALL HAVING count(DISTINCT section) = 2
        ORDER BY aggregate_id LIMIT 1))
SELECT 'by_year' AS section, (row_number() OVER (ORDER BY year, patent_count))::INT AS entry_no,
       year, patent_count, paper_count
FROM cells WHERE year BETWEEN 2019 AND 2024
UNION ALL
SELECT section, place::INT, try_cast(bin_value AS INT), NULL, paper_count
FROM chosen WHERE section = 'timeline'
UNION ALL
SELECT 'global', place::INT, NULL, bin_value, paper_count FROM chosen WHERE section = 'histogram'
"""

DASHBOARD_FROM_AGGREGATES = f"""
WITH {_USABLE_ENTRIES}
SELECT aggregate_id, section,
       (row_number() OVER (PARTITION BY aggregate_id, section
            ORDER BY CASE section WHEN 'timeline' THEN bin_value END, place))::INT AS entry_no,
       bin_value, paper_count, total AS total_unique_papers
FROM entries
"""

YEARLY_HISTOGRAM_DOCUMENT = f"""
WITH {MERGED_EXTRACT}
SELECT year, patent_count, count(*) AS paper_count,
       (sum(count(*)) OVER ())::BIGINT AS total_unique_papers,
       min(year) OVER () AS start_year, max(year) OVER () AS end_year
FROM merged WHERE year IS NOT NULL GROUP BY year, patent_count
"""

ALL_COHORT_TIMELINES = f"""
WITH {RECENT_UNRETRACTED}, {PAPER_INSTITUTIONS}, {PAPER_FIELDS}
SELECT institutionid, fieldid, year, count(*) AS paper_count
FROM unretracted JOIN paper_institutions USING (paperid) JOIN paper_fields USING (paperid)
GROUP BY ALL
"""

ALL_INSTITUTION_DASHBOARDS = f"""
WITH {RECENT_UNRETRACTED}, {PAPER_INSTITUTIONS}
SELECT institutionid, year, patent_count, count(*) AS paper_count,
       (sum(count(*)) OVER (PARTITION BY institutionid, year))::BIGINT AS year_paper_count,
       (sum(count(*)) OVER (PARTITION BY institutionid))::BIGINT AS total_unique_papers
FROM unretracted JOIN paper_institutions USING (paperid)
GROUP BY institutionid, year, patent_count
"""
