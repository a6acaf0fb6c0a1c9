"""DuckDB SQL equivalents of the cohort jobs."""

from citeloom import defaults

RESOLVE_INSTITUTION = f"""
SELECT * FROM affiliations WHERE regexp_matches(ror, '{defaults.ROR_PATTERN}', 'i')
"""

INSTITUTION_PAPERS = f"""
SELECT DISTINCT paperid FROM paper_author_affiliation
WHERE institutionid = '{defaults.INSTITUTION_ID}'
"""

FIELD_COHORT = f"""
SELECT DISTINCT paperid FROM paperfields
WHERE fieldid = '{defaults.FIELD_ID}' AND paperid IN ({INSTITUTION_PAPERS})
"""

COHORT_PAPER_EXTRACTS = """
SELECT since_year, paperid, year, date, cited_by_count, reference_count, citation_count,
       patent_count
FROM papers JOIN (VALUES (2014), (2019)) AS extracts(since_year) ON year >= since_year
WHERE NOT is_retracted AND paperid IN (SELECT paperid FROM selected_papers)
"""

COHORT_AUTHORSHIPS = """
SELECT DISTINCT authorid, display_name, paperid FROM author_papers
WHERE authorid IS NOT NULL AND display_name IS NOT NULL
  AND paperid IN (SELECT paperid FROM selected_papers)
"""

PAPER_DETAIL_RECORDS = """
WITH listed AS (
    SELECT paperid, max(year) AS year, max(citation_count) AS citation_count,
           max(patent_count) AS patent_count
    FROM papers WHERE paperid IN (SELECT paperid FROM selected_papers) GROUP BY paperid)
SELECT *,
    list_sort(list_distinct(ARRAY(
        SELECT authorid FROM author_papers a WHERE a.paperid = listed.paperid))) AS author_ids,
    list_sort(list_distinct(ARRAY(
        SELECT institutionid FROM paper_author_affiliation i
        WHERE i.paperid = listed.paperid))) AS institution_ids,
    list_sort(list_distinct(ARRAY(
        SELECT fieldid FROM paperfields f WHERE f.paperid = listed.paperid))) AS field_ids
FROM listed
"""
