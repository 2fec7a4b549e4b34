"""A streaming sink that exposes the latest version of the rows for each key."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import quoted
from statloom.sources.incremental import append
from statloom.sources.warehouse import Warehouse

_DELIVERY_TIME_COLUMN = "delivered_ns"


@dataclass
class LatestRowsSink:
    """Appends micro-batches to ``<name>_versions`` and exposes the latest rows as view ``name``.

    Write cost depends only on the batch size, and rows are visible as soon as they are written.
    Stale and replayed batches do not change the view's results.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    _has_grown: bool = field(default=False, init=False)

    @property
    def versions(self) -> str:
        return f"{self.name}_versions"

    def add(self, df: DataFrame) -> None:
        """Append a micro-batch. All of its rows for a given key must have the same version."""
        append(
            self.warehouse,
            self.versions,
            df.withColumn(_DELIVERY_TIME_COLUMN, F.lit(time.time_ns())),
        )
        self._has_grown = True
        if not self.warehouse.exists(self.name):
            self.warehouse.create_view(self.name, self._newest_query())

    def compact(self) -> None:
        """Drop superseded rows if any batch was appended. This only improves read performance."""
        if self._has_grown:
            latest_df = self.warehouse.read(self.name).withColumn(
                _DELIVERY_TIME_COLUMN, F.lit(0)
            )
            self.warehouse.rewrite(self.versions, latest_df)
            self._has_grown = False

    def _newest_query(self) -> str:
        partition_by = ", ".join(map(quoted, self.keys))
        order_by = ", ".join(
            f"{quoted(name)} DESC" for name in (*self.version, _DELIVERY_TIME_COLUMN)
        )
        return f"""
            SELECT * EXCEPT ({_DELIVERY_TIME_COLUMN}, _rank)
            FROM (SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank
                  FROM {self.warehouse.sql_name(self.versions)})
            WHERE _rank = 1
        """
