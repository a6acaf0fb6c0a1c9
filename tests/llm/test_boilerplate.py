"""Tests that boilerplate lines are removed only from the hosts where they are frequent."""

import os
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from citeloom.llm import jobs
from citeloom.llm.boilerplate import drop_boilerplate, host_of, visible_text
from tests.helpers import to_multiset, make_df, rows
from tests.llm.texts import with_colliding_columns


def pages(spark, data):
    return with_colliding_columns(
        make_df(spark, "page_id bigint, url string, text string", data)
    )


def apply_to_cases(spark, column_fn, cases):
    df = make_df(spark, "given string", [(value,) for value in cases])
    return dict(df.select("given", column_fn(col("given"))).collect())


def test_extracts_normalized_host_from_url(spark):
    cases = {
        # These are dummy credentials.
        "HTTPS://user:pass@WWW.Example.org.:8080/a?b#c": "www.example.org",
        "//example.org?mail=a@b.example": "example.org",
        "http://[::1]:80/": "[::1]",
        "/relative/path": None,
        "": None,
        None: None,
    }
    assert apply_to_cases(spark, host_of, cases) == cases


def test_extracts_visible_text_from_html(spark):
    cases = {
        '<title>T</title><script>x="</p>"</script><!-- <p> --><P id=1>a <b>b</b><br/>c': "\na b\nc",
        "&lt;p&gt; &amp;lt; &copy; &#233; &#x1F642;": "<p> &lt; © é 🙂",
        "AT&T &amp &nosuch; &#xD800; &#99999999; &; 1 < 2 &": None,
        "seen<style>never closed": "seen",
        None: None,
    }
    expected = {html: text or html for html, text in cases.items()}
    assert apply_to_cases(spark, visible_text, cases) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_ratio_uses_page_frequency_per_host(spark, broadcast_bytes):
    def make_lines(n):
        return (
            [f"own {n}"]
            + ["menu"] * (n < 4)
            + ["quote"] * (n < 3)
            + ["echo"] * (9 * (n == 0))
        )

    large_site = [
        (n, f"http://big.example/{n}", "\n".join(make_lines(n))) for n in range(10)
    ]
    small_site = [
        (10, "http://small.example", "quote\nmenu"),
        (11, "//SMALL.example/", " quote\r\n\nx"),
    ]
    expected = [
        (n, n < 4, "\n".join(x for x in make_lines(n) if x != "menu"))
        for n in range(10)
    ]
    options = {"max_ratio": 0.3, "min_pages": 2, "broadcast_bytes": broadcast_bytes}
    result = drop_boilerplate(pages(spark, large_site + small_site), **options)
    assert rows(result, "page_id", "n_dropped_lines", "text") == to_multiset(
        [*expected, (10, 1, "menu"), (11, 1, "x")]
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        ((1, None, "same"), (1, 0, "same")),
        ((2, "no host", "same"), (1, 0, "same")),
        ((None, "http://alone.example", "same\nsame"), (2, 0, "same\nsame")),
        ((3, "http://a.example", None), (0, 0, "")),
        ((3, "http://a.example", ""), (0, 0, "")),
        *[((4, "http://a.example", "twice"), (1, 1, ""))] * 2,
        ((5, "http://b.example", f"{long_text}\nend"), (50_001, 50_000, "end")),
        ((6, "http://b.example", long_text), (50_000, 50_000, "")),
    ]
    result = drop_boilerplate(pages(spark, [page for page, _ in cases]), min_pages=2)
    assert rows(result.drop("url", "host")) == to_multiset(
        (page[0], *expected) for page, expected in cases
    )
    assert drop_boilerplate(pages(spark, [])).collect() == []


def test_sample_pages_match_reference(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = spark.read.parquet(f"{data_dir}/pages.parquet")
    parsed_pages = [
        (
            page_id,
            urlsplit(url).hostname,
            [x.strip() for x in text.split("\n") if x.strip()],
        )
        for page_id, url, text in df.select(
            "page_id", "url", visible_text(df.html)
        ).collect()
    ]
    host_totals = Counter(host for _, host, _ in parsed_pages)
    page_freq = Counter(
        (host, line) for _, host, lines in parsed_pages for line in set(lines)
    )
    boilerplate = {
        key for key, n in page_freq.items() if n > max(2, host_totals[key[0]] / 100)
    }
    expected = [
        (page_id, "\n".join(line for line in lines if (host, line) not in boilerplate))
        for page_id, host, lines in parsed_pages
    ]
    result = jobs.pages_without_boilerplate(spark, data_dir)
    assert rows(result, "page_id", "text") == to_multiset(expected)
    assert any("©" in line for _, line in boilerplate)
