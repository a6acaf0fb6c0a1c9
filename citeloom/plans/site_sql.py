"""DuckDB SQL equivalents of the end-to-end pipelines."""

from citeloom import defaults
from citeloom.plans.shared_sql import RECENT_UNRETRACTED, citation_ctes, coauthor_ctes

_STAGES = f"""{RECENT_UNRETRACTED},
listed AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE paperid IS NOT NULL AND institutionid IN (
        SELECT institution_id FROM affiliations WHERE ror ILIKE '%{defaults.ROR_PATTERN}%')),
cohort AS (
    SELECT paperid FROM listed
    WHERE paperid IN (SELECT paperid FROM paperfields WHERE fieldid = '{defaults.FIELD_ID}')),
unique_papers AS (SELECT * FROM unretracted JOIN cohort USING (paperid)),
recent AS (SELECT * FROM unique_papers QUALIFY year >= max(year) OVER () - 4),
authorships AS (
    SELECT DISTINCT authorid, display_name, paperid FROM author_papers JOIN recent USING (paperid)
    WHERE authorid IS NOT NULL AND display_name IS NOT NULL),
{coauthor_ctes(rows="authorships")},
{citation_ctes(defaults.PUBLISHED_START, defaults.PUBLISHED_END, ids="cohort")}"""

ROR_TO_DASHBOARD = f"""
WITH {_STAGES}
SELECT year, patent_count, count(*) AS paper_count,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_paper_count,
       (sum(count(*)) OVER ())::BIGINT AS total_unique_papers
FROM unique_papers GROUP BY year, patent_count
"""

ROR_TO_CITATION_NETWORK = f"""
WITH {_STAGES}
SELECT id, year, in_degree, out_degree, total_degree FROM nodes
"""

ROR_TO_COAUTHOR_NETWORK = f"""
WITH {_STAGES}
SELECT source, target, weight FROM links
"""

SITE_BUILD_WITH_RESTART = f"""
WITH {_STAGES}
SELECT 'institution_papers' AS stage, count(*) AS row_count FROM listed
UNION ALL SELECT 'cohort', count(*) FROM cohort
UNION ALL SELECT 'extract', count(*) FROM papers JOIN cohort USING (paperid)
          WHERE year >= 2014 AND NOT is_retracted
UNION ALL SELECT 'unique_papers', count(*) FROM unique_papers
UNION ALL SELECT 'recent_papers', count(*) FROM recent
UNION ALL SELECT 'authorships', count(*) FROM authorships
UNION ALL SELECT 'coauthor_links', count(*) FROM links
UNION ALL SELECT 'citation_nodes', count(*) FROM nodes
UNION ALL SELECT 'citation_links', count(*) FROM cites
"""
