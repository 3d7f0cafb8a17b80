"""Number and boolean parsing, plus percentage helpers. Invalid input never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def read_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def read_integer(text: Column) -> Column:
    """Parse an integer string as a bigint, or return null. Accepts JSON forms such as 12.0 and 1.2E1."""
    number = read_number(text)
    return F.coalesce(
        text.try_cast("bigint"), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def read_flag(text: Column) -> Column:
    """Return true for "true" (case-insensitive) and false for anything else, including null."""
    return F.lower(text).eqNullSafe("true")


def cast_text(text: Column, sql_type: str) -> Column:
    """Convert ``text`` to ``sql_type``: 'string', 'boolean', 'double' or 'bigint'."""
    parsers = {"boolean": read_flag, "double": read_number, "bigint": read_integer}
    return text if sql_type == "string" else parsers[sql_type](text)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def percentage_where(condition: Column | str) -> Column:
    """Return an aggregate for the percentage of rows matching ``condition``. Null counts as false."""
    return percentage(F.count_if(condition), F.count("*"))
