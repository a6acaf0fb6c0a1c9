"""DuckDB SQL equivalents of the data quality reports."""

from citeloom.plans.shared_sql import PARSED_EXTRACT, truncate_int_sql


def _summary_sql(table: str, columns: str = "*", year_expr: str = "year") -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})) AS distinct_row_count,
       count(*) - count(y) AS missing_year_count, min(y) AS first_year, max(y) AS latest_year
FROM (SELECT {year_expr} AS y FROM {table})"""


def _audit_sql(
    table: str, column: str, parent_query: str = "SELECT DISTINCT paperid FROM papers"
) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_rows,
       count({column}) FILTER (known IS NULL) AS unknown_rows,
       count(DISTINCT {column}) FILTER (known IS NULL) AS unknown_ids
FROM {table} LEFT JOIN ({parent_query}) AS parent(known) ON known = {column}"""


SOURCE_TABLE_SUMMARY = f"""
{_summary_sql("papers")}
UNION ALL {_summary_sql("paperrefs")}
UNION ALL
{_summary_sql("paper_extract", "* EXCLUDE (row_order, exported_at)", truncate_int_sql("year", "INTEGER"))}
"""

SOURCE_INTEGRITY_AUDIT = f"""
WITH registry AS (SELECT DISTINCT institution_id FROM affiliations)
{_audit_sql("paperrefs", "citing_paperid")}
UNION ALL {_audit_sql("paperrefs", "cited_paperid")}
UNION ALL {_audit_sql("paperfields", "paperid")}
UNION ALL {_audit_sql("author_papers", "paperid")}
UNION ALL {_audit_sql("paper_author_affiliation", "paperid")}
UNION ALL {_audit_sql("selected_papers", "paperid")}
UNION ALL {_audit_sql("paper_author_affiliation", "institutionid", "FROM registry")}
"""

VALIDATE_REFERENCES = """
WITH known AS (SELECT paperid, max(year) AS year FROM papers GROUP BY paperid),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY citing_paperid, cited_paperid, year, ref_year, year_diff) AS copy_no
    FROM paperrefs)
SELECT CASE
        WHEN citing_paperid IS NULL OR cited_paperid IS NULL THEN 'missing_id'
        WHEN a.paperid IS NULL OR b.paperid IS NULL THEN 'unknown_paper'
        WHEN citing_paperid = cited_paperid THEN 'self_citation'
        WHEN r.year IS NULL OR ref_year IS NULL OR year_diff IS NULL THEN 'missing_year'
        WHEN year_diff <> r.year::BIGINT - ref_year THEN 'wrong_difference'
        WHEN r.year <> a.year OR ref_year <> b.year THEN 'year_mismatch'
        WHEN copy_no > 1 THEN 'duplicate'
        ELSE 'ok' END AS status,
       count(*) AS row_count
FROM numbered r
LEFT JOIN known a ON a.paperid = citing_paperid LEFT JOIN known b ON b.paperid = cited_paperid
GROUP BY status
"""

DUPLICATE_PAPER_CONFLICTS = f"""
WITH {PARSED_EXTRACT}
SELECT paperid, count(*) AS row_count, first(year ORDER BY row_order) AS first_row_year,
       first(year ORDER BY row_order) FILTER (year IS NOT NULL) AS merged_year,
       first(patent_count ORDER BY row_order) FILTER (year IS NOT NULL) AS dashboard_patent_count,
       max(patent_count) AS merged_patent_count
FROM parsed WHERE paperid IS NOT NULL GROUP BY paperid
HAVING merged_year IS NOT NULL
   AND (first_row_year IS NULL OR dashboard_patent_count <> merged_patent_count)
"""

AUTHOR_NAME_VARIANTS = """
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY authorid, display_name) AS uses
    FROM (SELECT DISTINCT * FROM author_papers WHERE COLUMNS(*) IS NOT NULL))
SELECT authorid, count(DISTINCT display_name) AS name_count, count(DISTINCT paperid) AS paper_count,
       first(display_name ORDER BY uses DESC, display_name) AS preferred_name,
       max(uses) AS preferred_paper_count
FROM named GROUP BY authorid HAVING name_count > 1
"""
