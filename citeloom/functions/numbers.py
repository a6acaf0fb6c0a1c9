"""Lenient number parsing for loosely typed exports, and small arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, substring_index, when

_PLAIN_NUMBER = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def coerce_number(value: Column) -> Column:
    """Parse a finite decimal number as a double, or return null.

    Surrounding whitespace, signs and exponents are allowed. A plain cast would also accept `NaN`,
    `inf`, `1d` and hexadecimal strings.
    """
    text = value.cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def truncate_int(value: Column, integer_type: str = "bigint") -> Column:
    """Truncate a decimal number toward zero; return null if it is invalid or overflows the type.

    Numbers without an exponent are never cast to double, so they keep full 64-bit precision.
    """
    text = value.cast("string")
    integer_part = substring_index(text, ".", 1).try_cast(integer_type)
    return when(text.rlike(_PLAIN_NUMBER), integer_part).otherwise(
        coerce_number(text).try_cast(integer_type)
    )


def zero_if_null(count: Column | str) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return coalesce(count, lit(0)).cast("bigint")


def pair_count(size: Column) -> Column:
    """Return the number of unordered pairs in a group of the given size."""
    return shiftright(size.cast("bigint") * (size - 1), 1)
