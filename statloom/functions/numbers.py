"""Parsing, rounding and formatting of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_LEADING_NUMBER = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null.

    Spark orders NaN above every number, so it must be removed before comparing or aggregating.
    """
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def scale_round(value: Column, divisor: float = 1, decimals: int = 2) -> Column:
    """Divide, then round half to even in binary floating point, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ on ties:
    575 / 1000 rounds to 0.57 here and to 0.58 with those functions.
    """
    factor = float(10**decimals)
    return F.rint(value / float(divisor) * factor) / factor


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional comma thousands separators. Invalid input fails the job."""
    cleaned = F.replace(text, F.lit(","))
    error = F.raise_error(F.concat(F.lit("not a number: "), text))
    return F.when(~cleaned.rlike(rf"\A{PLAIN_DECIMAL}\z"), error).otherwise(
        cleaned.cast("double")
    )


def nullable_int(value: Column) -> Column:
    """Cast an integer-valued double to bigint, converting NaN to null."""
    return F.nanvl(value, F.lit(None)).cast("bigint")


def leading_number(text: Column) -> Column:
    """Parse a string's numeric prefix, returning 0 if there is none and null for null input.

    This matches how loosely typed databases coerce strings in arithmetic.
    """
    prefix = F.regexp_extract(text, _LEADING_NUMBER, 1)
    return F.when(text.isNotNull(), F.coalesce(prefix.try_cast("double"), F.lit(0.0)))


def format_amount(value: Column, use_grouping: bool = False) -> Column:
    """Format with a decimal point and two decimals, regardless of locale. Nulls are preserved."""
    text = F.format_number(value, 2)
    return text if use_grouping else F.replace(text, F.lit(","))
