"""A warehouse table whose first column is an auto-increment surrogate key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators import changes
from statloom.operators.joins import exclude_keys
from statloom.operators.keys import KeyViolation, check_primary_key
from statloom.sources.warehouse import Warehouse

HIGHEST_ID_PROPERTY = "statloom.highest_id"


class KeyedTable:
    """A table where each update, delete, insert or merge is a separate atomic commit.

    IDs are never reused: the high-water mark is stored as a table property, so deleting the row
    with the highest ID doesn't free it. New IDs are reserved before their rows are written, so an
    insert never scans the table and a failed insert leaves a gap in the sequence. All inserts
    must go through this class.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.key = self.read().columns[0]

    @classmethod
    def load(
        cls, warehouse: Warehouse, name: str, schema_ddl: str, df: DataFrame
    ) -> "KeyedTable":
        """Create and load a table from rows with existing IDs, validating the primary key first.

        An existing table with the same name is dropped only after the new one is fully written.
        """
        highest_id = check_primary_key(df, df.columns[0], name)
        warehouse.reload(
            name, schema_ddl, df, {HIGHEST_ID_PROPERTY: str(highest_id or 0)}
        )
        return cls(warehouse, name)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def highest_id(self) -> int:
        """Return the highest ID ever assigned, or 0. Backfill the table property if missing."""
        high_water_mark = self.warehouse.get_property(self.name, HIGHEST_ID_PROPERTY)
        if high_water_mark is not None:
            return int(high_water_mark)
        (max_id,) = self.read().agg(F.zeroifnull(F.max(self.key))).first()
        self.warehouse.set_property(self.name, HIGHEST_ID_PROPERTY, str(max_id))
        return max_id

    def change(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table as ``transform(df)``. The transform must not introduce new IDs."""
        self.highest_id()
        self.warehouse.rewrite(self.name, transform(self.read()))

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        if self.key.lower() in map(str.lower, assignments):
            raise KeyViolation(
                f"{self.name}.{self.key} is an automatic id and can't be set"
            )
        self.change(lambda df: changes.update_where(df, condition, assignments))

    def delete(self, condition: Column) -> None:
        self.change(lambda df: changes.delete_where(df, condition))

    def insert(self, df: DataFrame, order: str) -> None:
        """Append rows with new IDs, sequenced by ``order``, a unique column that isn't stored."""
        self.warehouse.insert(self.name, self._with_new_ids(df, order))

    def merge(self, df: DataFrame, keys: Sequence[str], order: str) -> None:
        """Upsert in one commit: update all rows that match on ``keys`` and insert unmatched rows.

        ``df`` must be unique on ``keys``; see :meth:`insert` for ``order``.
        """
        target_df = self.read()
        updated_df = changes.update_matching(target_df, df.drop(order), keys)
        unmatched_df = exclude_keys(df, keys, target_df.select(*keys).distinct())
        merged_df = updated_df.unionByName(self._with_new_ids(unmatched_df, order))
        self.warehouse.rewrite(self.name, merged_df)

    def _with_new_ids(self, df: DataFrame, order: str) -> DataFrame:
        keyed_df, highest_id = changes.assign_surrogate_keys(
            df, self.key, [order], self.highest_id()
        )
        self.warehouse.set_property(self.name, HIGHEST_ID_PROPERTY, str(highest_id))
        return keyed_df.drop(order)
