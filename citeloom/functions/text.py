"""Helpers for splitting string columns into lines, CSV records and CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A quoted cell escapes quotes by doubling and may span lines. If unterminated, it runs to the end.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?)?+[^,\r\n]*+'


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character. False for null."""
    return text.isNotNull() & text.rlike(r"\S")


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a column name."""
    return lower(btrim(name, lit(" \t\r\n")))


def strip_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that spreadsheet programs add to files."""
    return ltrim(text, lit("\N{BYTE ORDER MARK}"))


def lines(text: Column) -> Column:
    """Split text into non-blank lines."""
    return F.filter(split(text, r"[\r\n]+"), has_content)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into unparsed, non-blank records, including the header."""
    return F.filter(
        regexp_extract_all(text, lit(f"{_CELL}(?:,{_CELL})*+"), 0), has_content
    )


def csv_cells(record: Column) -> Column:
    """Parse one CSV record into an array of unquoted values."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    content = regexp_replace(cell, f'^"({_QUOTED_CONTENT})"?', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )
