"""DuckDB SQL equivalents of the field reports."""

from citeloom.plans.shared_sql import CITATIONS, PAPER_FIELDS, RECENT_UNRETRACTED

FIELD_GROWTH_AND_PATENT_REACH = f"""
WITH {RECENT_UNRETRACTED}, {PAPER_FIELDS},
yearly AS (
    SELECT fieldid, year, count(*) AS papers, avg((patent_count >= 1)::INT) AS cited_share
    FROM unretracted JOIN paper_fields USING (paperid) GROUP BY ALL)
SELECT y.fieldid, y.year, y.papers AS paper_count,
       (sum(y.papers) OVER (PARTITION BY y.fieldid ORDER BY y.year))::BIGINT AS cumulative_count,
       y.papers / earlier.papers AS growth_ratio, y.cited_share AS patent_cited_share
FROM yearly y LEFT JOIN yearly earlier ON earlier.fieldid = y.fieldid AND earlier.year = y.year - 1
"""

FIELD_CITATION_FLOWS = f"""
WITH {CITATIONS}, {PAPER_FIELDS},
counted AS (SELECT *, count(*) OVER (PARTITION BY paperid) AS fields FROM paper_fields)
SELECT a.fieldid AS source_field, b.fieldid AS target_field, count(*) AS link_count,
       sum(1 / (a.fields * b.fields)) AS fractional_weight
FROM citations JOIN counted a ON a.paperid = citing JOIN counted b ON b.paperid = cited
GROUP BY ALL
"""

FIELD_NORMALIZED_CITATIONS = f"""
WITH {PAPER_FIELDS},
cited AS (
    SELECT paperid, max(year) AS year, max(citation_count) AS citation_count FROM papers
    WHERE NOT is_retracted AND year IS NOT NULL AND citation_count IS NOT NULL GROUP BY paperid)
SELECT paperid, fieldid, year, citation_count,
       citation_count / nullif(avg(citation_count) OVER peers, 0) AS relative_citations,
       (rank() OVER (peers ORDER BY citation_count) - 1) / count(*) OVER peers AS share_below
FROM cited JOIN paper_fields USING (paperid)
WINDOW peers AS (PARTITION BY fieldid, year)
"""
