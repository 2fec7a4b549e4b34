"""Quarantine rejected input for inspection without blocking valid records."""

from pyspark.sql import DataFrame

from statloom.sources.warehouse import Warehouse


class RejectedInputError(ValueError):
    """Raised when an all-or-nothing load rejects any of its input."""


def quarantine(
    warehouse: Warehouse, name: str, rejected_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with rejected rows, each with a ``reason``, and return it.

    With ``strict``, raise :class:`RejectedInputError` after the write if any rows were rejected.
    """
    quarantined_df = warehouse.replace(name, rejected_df)
    if strict and (sample_row := quarantined_df.select("reason").first()):
        raise RejectedInputError(
            f"input was rejected ({sample_row.reason}); see the table {name}"
        )
    return quarantined_df
