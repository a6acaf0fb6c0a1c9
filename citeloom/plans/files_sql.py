"""DuckDB SQL equivalents of the conversion jobs."""

CONVERT_TABLE_FORMATS = """
SELECT nullif(authorid, '') AS authorid, nullif(display_name, '') AS display_name,
       nullif(paperid, '') AS paperid
FROM author_papers
"""

PARTITION_PAPERS_BY_YEAR = """
SELECT DISTINCT * FROM papers
"""
