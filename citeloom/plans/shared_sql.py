"""Common table expressions (CTEs) and SQL fragments shared by the jobs' DuckDB queries."""

from citeloom import defaults


def finite_number_sql(text: str) -> str:
    """Build a SQL expression that parses `text` as a finite decimal number, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def truncate_int_sql(text: str, integer_type: str = "BIGINT") -> str:
    """Build SQL that parses `text` and truncates toward zero; null if invalid or out of range."""
    return f"try_cast(trunc({finite_number_sql(text)}) AS {integer_type})"


def coauthor_ctes(
    max_authors: int = defaults.MAX_AUTHORS, rows: str = "author_papers"
) -> str:
    """Build the co-authorship network CTEs.

    Defines `all_seats` (authorships with team sizes), `seats` (authorships filtered by team size),
    `pairs`, `links`, `neighbors` and `authors`.
    """
    return f"""
all_seats AS (
    SELECT *, count(*) OVER (PARTITION BY paperid) AS team_size
    FROM (SELECT DISTINCT authorid, paperid FROM {rows}
          WHERE authorid IS NOT NULL AND display_name IS NOT NULL AND paperid IS NOT NULL)),
seats AS (SELECT authorid, paperid FROM all_seats WHERE team_size BETWEEN 2 AND {max_authors}),
pairs AS (
    SELECT a.authorid AS source, b.authorid AS target, a.paperid
    FROM seats a JOIN seats b ON a.paperid = b.paperid AND a.authorid < b.authorid),
links AS (SELECT source, target, count(*) AS weight FROM pairs GROUP BY ALL),
neighbors AS (
    SELECT source AS id, target AS other, weight FROM links
    UNION ALL SELECT target, source, weight FROM links),
authors AS (
    SELECT id, paper_count, collaborator_count
    FROM (SELECT authorid AS id, count(*) AS paper_count FROM seats GROUP BY ALL)
    JOIN (SELECT id, count(*) AS collaborator_count FROM neighbors GROUP BY ALL) USING (id))"""


def citation_ctes(start_year: int, end_year: int, ids: str = "selected_papers") -> str:
    """Build the citation network CTEs.

    Defines `paper_nodes` (paper attributes), `cites` (citations between those papers) and `nodes`
    (paper attributes plus degrees).
    """
    return f"""
paper_nodes AS (
    SELECT paperid AS id, max(year) AS year, max(citation_count) AS citation_count,
           max(reference_count) AS reference_count, max(patent_count) AS patent_count,
           max(doctype) AS doctype, max(is_retracted) AS is_retracted,
           max(team_size) AS team_size, max(institution_count) AS institution_count
    FROM papers
    WHERE year BETWEEN {start_year} AND {end_year} AND paperid IN (SELECT paperid FROM {ids})
    GROUP BY paperid),
cites AS (
    SELECT citing_paperid AS source, cited_paperid AS target, year, ref_year, year_diff
    FROM paperrefs
    WHERE year BETWEEN {start_year} AND {end_year}
      AND citing_paperid IN (SELECT id FROM paper_nodes)
      AND cited_paperid IN (SELECT id FROM paper_nodes)),
nodes AS (
    SELECT *, in_degree + out_degree AS total_degree
    FROM (SELECT *, (SELECT count(*) FROM cites WHERE target = id) AS in_degree,
                 (SELECT count(*) FROM cites WHERE source = id) AS out_degree
          FROM paper_nodes))"""


COAUTHORS = coauthor_ctes()
TEN_YEAR_NETWORK = citation_ctes(defaults.TEN_YEAR_START, defaults.TEN_YEAR_END)
PUBLISHED_NETWORK = citation_ctes(defaults.PUBLISHED_START, defaults.PUBLISHED_END)

PARSED_EXTRACT = f"""
parsed AS (
    SELECT * REPLACE ({truncate_int_sql("year", "INTEGER")} AS year,
                      coalesce({truncate_int_sql("patent_count")}, 0) AS patent_count)
    FROM paper_extract)"""

MERGED_EXTRACT = f"""{PARSED_EXTRACT},
merged AS (
    SELECT paperid,
           first(year ORDER BY row_order) FILTER (year IS NOT NULL) AS year,
           first(date ORDER BY row_order) FILTER (date IS NOT NULL) AS date,
           max(cited_by_count) AS cited_by_count, max(reference_count) AS reference_count,
           max(citation_count) AS citation_count, max(patent_count) AS patent_count,
           count(*) AS row_count
    FROM parsed WHERE paperid IS NOT NULL GROUP BY paperid)"""

DASHBOARD_CELLS = f"""{PARSED_EXTRACT},
cells AS (
    SELECT year, patent_count, count(*) AS paper_count
    FROM (SELECT * FROM parsed WHERE year IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY paperid ORDER BY row_order) = 1)
    GROUP BY ALL)"""

RECENT_UNRETRACTED = f"""
unretracted AS (
    SELECT paperid, max(year) AS year, coalesce(max(patent_count), 0) AS patent_count
    FROM papers WHERE year >= {defaults.LONG_EXTRACT_SINCE} AND NOT is_retracted
    GROUP BY paperid)"""

PAPER_YEARS = """
paper_years AS (
    SELECT paperid, max(year) AS year FROM papers WHERE year IS NOT NULL GROUP BY paperid)"""

PAPER_INSTITUTIONS = """
paper_institutions AS (
    SELECT DISTINCT paperid, institutionid FROM paper_author_affiliation
    WHERE paperid IS NOT NULL AND institutionid IS NOT NULL)"""

PAPER_FIELDS = """
paper_fields AS (
    SELECT DISTINCT paperid, fieldid FROM paperfields
    WHERE paperid IS NOT NULL AND fieldid IS NOT NULL)"""

CITATIONS = """
citations AS (
    SELECT DISTINCT citing_paperid AS citing, cited_paperid AS cited FROM paperrefs
    WHERE citing_paperid <> cited_paperid)"""

# Requires `vertices(id)` and `neighbors(id, other)`, with each link present in both directions.
COMPONENTS = """
components(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT n.other, min(changed.component_id)
    FROM components changed JOIN neighbors n ON n.id = changed.id
    JOIN recurring.components known ON known.id = n.other
    WHERE changed.component_id < known.component_id GROUP BY n.other)"""
