"""Builders for small test corpora. All rows, names and malformed strings are synthetic."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citeloom import defaults
from citeloom.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

EDGE_CASE_NAMES = [
    "Lee",
    "lee ",
    " Lee",
    "",
    "NA",
    "null",
    'Bo "Doc" Ek',
    '"',
    '""',
    "Ek, Bo",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "two\rlines",
    "\ttab",
    "#hash",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "Zoe\N{COMBINING DIAERESIS}",
    "\N{GRINNING FACE}",
    "long " * 700,
]


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows to Parquet with the table's schema. Accepts dicts or tuples of leading columns."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_corpus(folder: Path, **tables: list) -> str:
    """Write all source tables to a directory. Omitted tables are written with no rows."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables() -> dict[str, list]:
    """Generate tables with random nulls and a hot key in about a third of each id column."""
    rng = random.Random(7)
    edge_case_ids = ["", " W1", "w1", "W\N{GRINNING FACE}", "W\N{FULLWIDTH TILDE}"]
    papers = [f"W{i}" for i in range(90)] + edge_case_ids
    authors = [f"A{i}" for i in range(260)] + [""]
    institutions = [defaults.INSTITUTION_ID, "", *(f"I{i}" for i in range(30))]
    fields = [defaults.FIELD_ID, "", *(f"C{i}" for i in range(8))]
    years = range(2012, 2027)
    counts = [0, 0, 0, 1, 2, 3, 9, 40, -1]
    dates = [dt.date(2020, 1, day) for day in range(1, 9)]
    raw_years = [
        "2019",
        " 2020 ",
        "2021.9",
        "2.022e3",
        "+2023",
        "2015",
        "",
        "n.d.",
        "1e12",
        "20d",
    ]
    raw_counts = [
        "0",
        "1",
        "3.7",
        "-0.5",
        "-2",
        "1e1",
        ".5",
        "1,024",
        "inf",
        "NaN",
        "1e400",
        "",
    ]

    def make_rows(count: int, *pools) -> list[tuple]:
        def sample_value(pool):
            rand = rng.random()
            return None if rand < 0.05 else pool[0] if rand < 0.38 else rng.choice(pool)

        rows = [tuple(sample_value(pool) for pool in pools) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def add_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (key, *row) for key, row in zip(rng.sample(range(9999), len(rows)), rows)
        ]

    paper_years = [2020, *years]
    ror_ids = [
        "other",
        defaults.ROR_PATTERN,
        f"https://ror.example/{defaults.ROR_PATTERN}",
    ]
    team_size_boundary_rows = [
        (author, "Member", paper)
        for paper, team in (("W200", authors[1:61]), ("W201", authors[100:161]))
        for author in team
    ]
    valid_references = [
        (citing, f"W30{cited}", 2021, 2020, 1)
        for citing in ("W200", "W201")
        for cited in range(6)
    ]
    base_time = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    extract = make_rows(
        300, papers + ["W900"], raw_years, dates, *[counts] * 3, raw_counts
    )
    return {
        "affiliations": [
            (defaults.INSTITUTION_ID, "Home", f" {defaults.ROR_PATTERN.upper()} "),
            *make_rows(
                40,
                institutions[::-1],
                EDGE_CASE_NAMES,
                ror_ids,
                ["url"],
                ["XA", "XB", "xa"],
            ),
        ],
        "papers": [
            *make_rows(
                260,
                papers,
                paper_years,
                dates,
                *[counts] * 4,
                ["a", "B"],
                [False] * 5 + [True],
            ),
            *(
                {"paperid": f"W20{n}", "year": 2021, "is_retracted": False}
                for n in range(2)
            ),
            *({"paperid": f"W30{n}", "year": 2020, "team_size": n} for n in range(8)),
        ],
        "paper_author_affiliation": make_rows(
            500, papers + ["W201"], institutions, authors, EDGE_CASE_NAMES
        ),
        "paperfields": make_rows(300, papers, fields),
        "paperrefs": make_rows(
            700, papers + ["W901"], papers[::-1], paper_years, years, range(-2, 14)
        )
        + valid_references * 2,
        "author_papers": make_rows(700, authors, EDGE_CASE_NAMES, papers)
        + team_size_boundary_rows,
        "selected_papers": make_rows(220, papers + ["W902"]) + [("W307",), ("",)],
        "paper_extract": [
            (*row, base_time + dt.timedelta(hours=rng.randrange(90)))
            for row in add_ids(extract)
        ],
        "paper_files": add_ids(
            [("a.csv", "year,patent_count\n2020,1"), ("b.json", None)]
        ),
        "stored_aggregates": add_ids(_make_stored_aggregates()),
        "graph_requests": add_ids(
            make_rows(10, ["paper"], papers[40:])
            + make_rows(15, ["author"], authors)
            + make_rows(40, ["years"], [None], [None, *years], paper_years)
        ),
    }


def _make_stored_aggregates() -> list[tuple]:
    def make_entries(key: str, *pairs: tuple) -> list[dict]:
        return [{key: value, "paper_count": count} for value, count in pairs]

    timeline = json.dumps(
        make_entries("year", (2021, 9), ("2019", "4"), (2021.7, 1.9), (2020, 3))
    )
    bins = make_entries("patent_count", (5, 1), ("0", 16.0))
    distribution = json.dumps(
        {"title": "t", "total_unique_papers": 99, "histogram": bins}
    )
    timelines = [timeline, "[]", None, timeline[:-9], timeline + " x", "[null]", "[1]"]
    timelines += [
        json.dumps(make_entries("year", (bad_year, 1)))
        for bad_year in ("unknown", None, 1e30, True)
    ]
    timelines.append(json.dumps({"year": 2020, "paper_count": 1}))
    distributions = [
        None,
        distribution[:-1],
        f"[{distribution}]",
        '{"histogram": 5}',
        "{}",
    ]
    for total in ("9", None):
        distributions.append(
            json.dumps({"histogram": bins, "total_unique_papers": total})
        )
    distributions.append('{"histogram": []}')
    timeline_cases = [(text, distribution) for text in timelines]
    return timeline_cases + [(timeline, text) for text in distributions]
