"""Dropping the lines that a site repeats on many of its pages, with built-in functions only."""

import string
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    broadcast,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    decode,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from citeloom.llm.frames import let, save, sanitize_text
from citeloom.operators.joins import left_or_inner_lookup_join
from citeloom.operators.rows import sum_of

# The HTML elements that begin or end a line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul"
)
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:\s.])"


def host_of(url: Column) -> Column:
    """A URL's host in lower case, without user, port or final dot. Null if it names none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def visible_text(html: Column) -> Column:
    """The text of a page, with a line break at each block element and entities resolved."""
    shown = regexp_replace(html, _HIDDEN_HTML_PATTERN, "")
    broken = regexp_replace(shown, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*>", "\n")
    pieces = split(regexp_replace(broken, r"<[A-Za-z/!?][^<>]*>", ""), "&")
    return array_join(
        transform(
            pieces,
            lambda piece, at: when(at > 0, _decode_entity(piece)).otherwise(piece),
        ),
        "",
    )


def drop_boilerplate(
    pages: DataFrame,
    *,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    broadcast_bytes: int = 2**25,
) -> DataFrame:
    """Drop from pages (`page_id`, `url`, `text`) the lines that are common on their host.

    A line is boilerplate if it is on more than `max_ratio` of the host's pages, and on at least
    `min_pages`; a page counts once however often it has the line. The default ratio is low
    because sites rotate their menus and adverts. Lines are trimmed, blank ones are left out, and
    the rest are compared by a 64-bit hash within their host. Each row gets its `page_id`, `url`,
    `host`, `n_lines`, `n_dropped_lines` and the remaining lines as `text`.

    If the hosts' lists of boilerplate measure up to `broadcast_bytes`, no text is shuffled. Beyond
    that the pages are joined to them by host, and adaptive execution splits a hot one.

    A null text is empty, and still a page of its host. A page without a host belongs to no site
    and loses nothing. Every row is a page, also if it repeats or has no id. Pages of any length
    are read whole. Other columns are ignored, and an empty table gives no rows.
    """
    spaces = lit(string.whitespace)
    trimmed = transform(split(sanitize_text(), "\n"), lambda line: btrim(line, spaces))
    host = host_of(col("url")).alias("host")
    lines = array_remove(trimmed, "").alias("lines")
    lined = save(pages.select("page_id", "url", host, lines))
    common = save(
        _find_common_lines(lined.filter(isnotnull("host")), max_ratio, min_pages)
    )
    if (
        sum_of(common, 8 * size("common") + octet_length("host") + 64)
        <= broadcast_bytes
    ):
        common = broadcast(common)

    def cleaned(kept: Column) -> Column:
        return struct(
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size(kept)).cast("bigint").alias("n_dropped_lines"),
            array_join(kept, "\n").alias("text"),
        )

    kept = F.filter(
        "lines", lambda line: ~_sorted_array_contains(xxhash64(line), col("common"))
    )
    outcome = inline(array(let(kept, cleaned)))
    return lined.join(common, "host", "left").select("page_id", "url", "host", outcome)


def _find_common_lines(
    hosted: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Each host's `common` lines, as sorted hashes.

    Counts are summed before the shuffle, so a large site sends one row for a line and task. However
    many pages it has, its list is at most the lines of its mean page divided by `max_ratio`.
    """
    hashes = array_distinct(transform("lines", lambda line: xxhash64(line)))
    frequencies = (
        hosted.select("host", explode(hashes).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("with_line"))
        .filter(col("with_line") >= min_pages)
    )
    totals = hosted.groupBy("host").agg(count("*").alias("host_pages"))
    return (
        left_or_inner_lookup_join(frequencies, totals, "host")
        .filter(col("with_line") / col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("common"))
    )


def _sorted_array_contains(value: Column, ascending: Column) -> Column:
    """Binary search, lest a page of very many lines take their square. Null is empty."""

    def search(wanted: Column) -> Column:
        def advance(place: Column, bit: Column) -> Column:
            further = place + call_function("shiftleft", lit(1), bit)
            return when(get(ascending, further) <= wanted, further).otherwise(place)

        bits = sequence(ceil(log2(array_size(ascending))).cast("int"), lit(0))
        return get(ascending, aggregate(bits, lit(0), advance)).eqNullSafe(wanted)

    return let(value, search)


def _decode_entity(piece: Column) -> Column:
    """The text that follows an ampersand, with the entity at its start resolved if it has one."""
    table = ",".join(f"{name}:{point}" for name, point in name2codepoint.items())

    def resolved(name: Column) -> Column:
        point = (
            when(~name.startswith("#"), try_element_at(str_to_map(lit(table)), name))
            .when(name.rlike(r"^#[0-9]{1,7}\z"), substring(name, 2, 7))
            .when(
                name.rlike(r"^#[xX]\p{XDigit}{1,6}\z"),
                conv(substring(name, 3, 6), 16, 10),
            )
        )
        rest = when(piece != name, substr(piece, length(name) + 2))
        return concat(let(point.cast("int"), _decode_code_point), rest)

    return coalesce(
        let(substring_index(piece, ";", 1), resolved), concat(lit("&"), piece)
    )


def _decode_code_point(point: Column) -> Column:
    is_character = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    return when(is_character, decode(unhex(lpad(F.hex(point), 8, "0")), "UTF-32"))
