"""Tests for column expressions, checked against plain Python."""

import csv
import io
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from citeloom.functions import text
from citeloom.functions.hilbert import hilbert_index_to_cell
from citeloom.functions.numbers import coerce_number, truncate_int
from citeloom.functions.records import parse_json
from tests.corpora import EDGE_CASE_NAMES
from tests.helpers import make_df


def evaluate(spark, column_fn, inputs) -> dict:
    input_df = make_df(spark, "text string", [(value,) for value in inputs])
    return dict(input_df.select("text", column_fn(F.col("text"))).collect())


def test_numbers_are_truncated_toward_zero(spark):
    expected = {
        "3.7": 3,
        "-0.5": 0,
        "-3.7": -3,
        " 12\t": 12,
        "+4": 4,
        "5.": 5,
        ".9": 0,
        "1E2": 100,
    }
    expected |= {"2.021e3": 2021, "1e-999999": 0, "9007199254740993": 9007199254740993}
    expected |= {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    assert evaluate(spark, truncate_int, expected) == expected


def test_invalid_or_out_of_range_numbers_become_null(spark):
    inputs = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1,024",
        "1d",
        "0x1p3",
        "1 2",
        ".",
        "1e400",
    ]
    assert set(evaluate(spark, coerce_number, inputs).values()) == {None}
    assert set(
        evaluate(spark, truncate_int, [*inputs, str(2**63), "1e19"]).values()
    ) == {None}
    as_int = evaluate(
        spark, lambda value: truncate_int(value, "int"), ["2147483647.9", "3e9"]
    )
    assert as_int == {"2147483647.9": 2147483647, "3e9": None}


def test_parse_json_rejects_malformed_input_and_schema_mismatches(spark):
    # Synthetic inputs that are intentionally invalid.
    invalid = [
        None,
        "",
        '{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]]',
        '[{"a": 1}],[]',
        '[{"a": 1},]',
    ]
    invalid += ["[{'a': 1}]", '[{"a": NaN}]', '[{"a": 1}, {"a"', "[1]"]
    invalid += [
        '[{"a": 1}],null] junk',
        '[{"a": 1}],null]',
        '[{"a": 1}],null,null] junk',
    ]
    valid = {' [{"a": 1, "b": null}]\n': [{"a": "1", "b": None}], "[]": []}
    schema = "array<map<string, string>>"
    parsed = evaluate(
        spark, lambda value: parse_json(value, schema), [*invalid, *valid]
    )
    assert parsed == dict.fromkeys(invalid) | valid


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(3)
    inputs = ['a"b,c\n"x"y,z', 'a,"' + 'long ""cell"" ' * 5000 + '"']
    for _ in range(150):
        buffer = io.StringIO()
        records = [
            rng.choices(EDGE_CASE_NAMES[:-1], k=rng.randint(2, 4)) for _ in range(4)
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
            records
        )
        inputs.append(buffer.getvalue()[: rng.choice([None, -1, -7])])

    parsed = evaluate(
        spark,
        lambda col: transform(text.split_csv_records(col), text.csv_cells),
        inputs,
    )
    for csv_text in inputs:
        expected = [row for row in csv.reader(io.StringIO(csv_text, newline="")) if row]
        assert parsed[csv_text] == expected


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = spark.range(256).select(
        "id", hilbert_index_to_cell(F.col("id"), 4).alias("cell")
    )
    path = sorted(cells.select("id", "cell.x", "cell.y").collect())
    assert {(cell.x, cell.y) for cell in path} == {
        (x, y) for x in range(16) for y in range(16)
    }
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(path, path[1:]))
