"""Raw snapshots of fetched data, stored unchanged so that loads can be replayed."""

from pyspark.sql import DataFrame

from statloom.functions.strict_json import MAX_LENGTH_OPTIONS
from statloom.sources.warehouse import FileFormat, Warehouse

JSON_LINES = FileFormat(
    "json",
    {
        **MAX_LENGTH_OPTIONS,
        "compression": "gzip",
        # By default, timestamps lose microsecond precision and malformed lines become null rows.
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    },
)


def save_snapshot(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write rows as JSON Lines, replacing any previous snapshot, and return the stored table.

    The files are read with the schema of ``df``, without schema inference.
    """
    return warehouse.replace(name, df, JSON_LINES)
