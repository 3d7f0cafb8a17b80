"""Parse JSON that may be malformed or contain unexpected types. These helpers never raise.

Parsing with an explicit schema is about three times as fast as building a variant, so it is the
default. The variant parser is a fallback for the few inputs where schema-based parsing is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Match the start of an array or object read as a string, and a raw JSON string literal with a similar prefix.
_NESTED_START = r'\A[\[{][-\d"\[\]{}tfn]'
_JSON_LIKE_STRING_START = r'"(?:[\[{][-\d\\\[\]{}tfn]|\\u00[57][bB])'
# Match numbers with a fraction or exponent that may not fit in a double. A Unicode noncharacter marks them.
_LONG_DIGITS = r"\d(?:[\d.]{16}|[\d.]*+[eE][+-]?\d{3})"
_LONG_NUMBER = rf"(?<![\w.+-])-?(?={_LONG_DIGITS})\d++[.eE][\d.eE+-]++"
_NUMBER_MARKER = "\ufdd0"
# JSON types, keyed by the first two letters of the corresponding Spark SQL type.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "AR": "array",
    "OB": "object",
    "VO": "null",
}


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so the optimizer does not inline it at each use."""
    return F.explode(F.array(expr))


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct whose ``value`` has the schema given by ``fields_ddl``.

    The struct is null unless the text is exactly one JSON value, and ``value`` is null unless that
    is an object. Fields with mismatched types are null, except string fields, which accept any value as text.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, and is valid only if that hash is the second element.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"parts":['),
        text,
        F.lit(',{"seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    parts_type = f"array<struct<{fields_ddl}, seal bigint>>"
    schema_parsed = F.from_json(
        wrapped_json, f"parts {parts_type}, misfit string", _STRICT_JSON_OPTIONS
    )
    variant_parsed = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$.parts", parts_type
    )
    parsed = F.transform(
        F.array(schema_parsed),
        lambda row: F.when(row.misfit.isNull(), row.parts).otherwise(variant_parsed),
    )
    validated = F.transform(
        parsed,
        lambda parts: F.when(
            F.get(parts, 1).seal == checksum, F.struct(parts[0].alias("value"))
        ),
    )
    return once(validated[0])


def has_long_numbers(text: Column | str) -> Column:
    """Check whether parsing might round a number in ``text``. Fast, but may return false positives."""
    return F.rlike(text, F.lit(_LONG_DIGITS))


def quote_long_numbers(text: Column | str) -> Column:
    """Wrap numbers that may not fit in a double in marked strings to preserve precision. Expects valid JSON."""
    skip_pattern = rf'(?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[^"])*+'
    return F.regexp_replace(
        text,
        rf"\G({skip_pattern})({_LONG_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )


def unquote_long_numbers(text: Column) -> Column:
    """Undo ``quote_long_numbers`` in a value that was read as text."""
    return F.regexp_replace(
        text, rf'"?{_NUMBER_MARKER}([\d.eE+-]++){_NUMBER_MARKER}"?', "$1"
    )


def parse_ambiguous_fields(text: Column | str, path: str) -> Column:
    """Return the object at ``path`` as a map of variants if any string in ``text`` looks like JSON, else null."""
    variant_fields = F.try_variant_get(
        F.try_parse_json(text), path, "map<string,variant>"
    )
    return F.when(F.rlike(text, F.lit(_JSON_LIKE_STRING_START)), variant_fields)


def is_nested(value: Column, variant: Column) -> Column:
    """Check whether a field read as text is an array or object, given its variant from ``parse_ambiguous_fields``."""
    looks_nested = (value.startswith("[") | value.startswith("{")) & value.rlike(
        _NESTED_START
    )
    return F.when(
        looks_nested, ~F.schema_of_variant(variant).eqNullSafe("STRING")
    ).otherwise(False)


def get_json_type(variant: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null'. The variant must not be SQL NULL."""
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    return F.coalesce(
        type_map[F.substring(F.schema_of_variant(variant), 1, 2)], F.lit("number")
    )


def variant_to_text(variant: Column, *json_types: str) -> Column:
    """Cast a variant to a string if its type is in ``json_types`` (default: any scalar), else return null."""
    return F.when(
        get_json_type(variant).isin(*json_types or ("string", "number", "boolean")),
        variant.try_cast("string"),
    )
