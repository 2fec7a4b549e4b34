"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ARRAY_LENGTH = 2**31 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_drop_first(array: Column, n: int) -> Column:
    """Drop the first ``n`` elements of an array."""
    return F.slice(array, n + 1, _MAX_ARRAY_LENGTH - n)


def quoted(name: str) -> str:
    """Quote a column name so that dots, hyphens and spaces in it have no special meaning."""
    return "`" + name.replace("`", "``") + "`"
