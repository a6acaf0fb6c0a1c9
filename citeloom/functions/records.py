"""Helpers for collecting rows into arrays of structs and converting to and from JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    from_json,
    json_array_length,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

EXPLICIT_NULLS = {"ignoreNullFields": "false"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_records(*columns: Column | str) -> Column:
    """Collect a bounded group into an array of structs, sorted ascending by each field in turn."""
    return sort_array(collect_list(struct(*columns)))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, keeping null fields."""
    return to_json(value, EXPLICIT_NULLS)


def parse_json(text: Column, schema: str) -> Column:
    """Parse a single JSON value; return null if it is malformed or does not match the schema.

    At the top level, `from_json` ignores trailing text and accepts a single object as an array.
    It does neither inside an array, so the value is wrapped in one, followed by a null sentinel.
    A length check with two sentinels rejects input that closes the wrapper array itself.
    """
    wrapped, probe = (concat(lit("["), text, lit(",null" * n + "]")) for n in (1, 2))
    parsed = from_json(wrapped, f"array<{schema}>", _STRICT_JSON)
    value = transform(array(parsed), lambda pair: when(size(pair) == 2, pair[0]))[0]
    return when(json_array_length(probe) == 3, value)
