"""Strict JSON parsing that accepts only standard JSON and never coerces types.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array, followed by its own checksum. The checksum is parsed as the second element
only if the input was exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.expressions import let, quoted

# By default, Spark treats 20-million-character strings and 1,000-digit numbers as malformed JSON.
MAX_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    **MAX_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_json(text: Column) -> Column:
    """Return whether a string is exactly one JSON value; false for null."""
    return F.get(_parse_with_checksum(text), 1).eqNullSafe(_checksum(text))


def unquote_json(text: Column) -> Column:
    """Decode a single JSON string literal, unescaping once. Return null for any other input."""
    content = let(
        _parse_with_checksum(text),
        lambda pair: F.when(F.get(pair, 1) == _checksum(text), F.get(pair, 0)),
    )
    return F.when(F.btrim(text, F.lit(" \t\r\n")).startswith('"'), content)


def parse_json_field(text: Column, name: str, data_type: str) -> Column:
    """Parse a JSON object field; return null if it is missing or any part has the wrong type.

    Intended for nested maps of numbers, since any JSON value is accepted as a ``string``.
    """
    parsed = F.from_json(
        text,
        f"{quoted(name)} {data_type}, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda record: F.when(record[_CORRUPT_RECORD_COLUMN].isNull(), record[name]),
    )


def is_string_or_null(value: Column) -> Column:
    """Return whether a variant is a JSON string, a JSON null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_checksum(text: Column) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _checksum(text), F.lit('"]'))
    return F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
