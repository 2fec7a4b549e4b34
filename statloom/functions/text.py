"""Trimming, matching and combining strings."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import leading_number

# The code points with the Unicode property White_Space.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_WILDCARDS = {"%": ".*", "_": "."}


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit("".join(map(chr, _WHITE_SPACE))))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def like_ascii(text: Column, pattern: str) -> Column:
    """Match the whole string against a LIKE pattern, ignoring case for ASCII letters only.

    ``%`` matches zero or more characters and ``_`` one code point. There is no escape character and
    brackets are literal. Spark's ``like`` is case-sensitive, and ``ilike`` folds all of Unicode.
    """
    regex_parts = [
        _WILDCARDS.get(char) or (char if char.isalnum() else rf"\x{{{ord(char):x}}}")
        for char in pattern
    ]
    # Without the Unicode flag, a case-insensitive Java regex only case-folds ASCII letters.
    return text.rlike(rf"(?is)\A{''.join(regex_parts)}\z")


def combine_text(
    parts: Sequence[Column], mode: Literal["concat", "numeric"] = "concat"
) -> Column:
    """Concatenate strings or sum their numeric prefixes. Return null if any part is null.

    Numeric mode emulates ``a + b`` on strings in a loosely typed database.
    """
    if mode == "concat":
        return F.concat(*parts)
    if mode == "numeric":
        return reduce(operator.add, map(leading_number, parts))
    raise ValueError(f"mode must be 'concat' or 'numeric', not {mode!r}")


def expand_missing(cells: Column, marker: str, width: int) -> Column:
    """Remove empty strings from an array and replace each ``marker`` with ``width`` nulls."""
    null_cells = F.array_repeat(F.lit(None).cast("string"), width)
    return F.flatten(
        F.transform(
            F.array_remove(cells, ""),
            lambda cell: F.when(cell == marker, null_cells).otherwise(F.array(cell)),
        )
    )
