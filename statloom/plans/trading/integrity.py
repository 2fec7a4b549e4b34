"""Integrity checks for unique key violations, orphaned foreign keys and duplicate customers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.text import empty_as_null
from statloom.operators.components import group_linked_rows
from statloom.operators.keys import find_key_violations, find_orphan_rows
from statloom.operators.layout import union_all

# (table, columns that should uniquely identify its rows)
UNIQUE_KEYS = (
    ("customer_orders", ["order_id"]),
    ("order_details", ["order_detail_id"]),
    ("order_details", ["order_id", "product_id"]),
    ("customers", ["customer_name", "city"]),
    ("country_regions", ["name"]),
    ("country_regions", ["alpha_3"]),
    ("api_payloads", ["payload_id"]),
)

# (child table, foreign key column, parent table); the parent's primary key has the same column name.
FOREIGN_KEYS = (
    ("products", "supplier_id", "suppliers"),
    ("customer_orders", "customer_id", "customers"),
    ("customer_orders", "employee_id", "employees"),
    ("customer_orders", "shipper_id", "shippers"),
    ("order_details", "order_id", "customer_orders"),
    ("order_details", "product_id", "products"),
)

# Two customer records belong to the same firm if they match on any of these column sets.
CUSTOMER_MATCH_KEYS = (["customer_name", "city"], ["contact_name", "address", "city"])


def key_faults(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``UNIQUE_KEYS`` values that are duplicated or contain a null, cast to strings."""

    def check_unique_key(table_name: str, key_columns: list[str]) -> DataFrame:
        key_values = F.array(*(F.col(name).cast("string") for name in key_columns))
        return find_key_violations(tables[table_name], key_columns).select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(key_columns)).alias("key_columns"),
            F.get(key_values, 0).alias("key_1"),
            F.get(key_values, 1).alias("key_2"),
            "n_rows",
            "problem",
        )

    return union_all(check_unique_key(*constraint) for constraint in UNIQUE_KEYS)


def orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per orphaned child row for each constraint in ``FOREIGN_KEYS``."""

    def check_foreign_key(
        child_table: str, column: str, parent_table: str
    ) -> DataFrame:
        child = tables[child_table]
        parent = tables[parent_table]
        return find_orphan_rows(child, parent, column).select(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(child.columns[0]).alias("child_id"),
            F.lit(parent_table).alias("parent_table"),
            F.col(column).alias("missing_id"),
        )

    return union_all(check_foreign_key(*constraint) for constraint in FOREIGN_KEYS)


def firms(customers: DataFrame) -> DataFrame:
    """Resolve each customer to a firm, linking records transitively across name and contact changes."""
    normalized_columns = {
        name: empty_as_null(F.col(name))
        for match_key in CUSTOMER_MATCH_KEYS
        for name in match_key
    }
    return group_linked_rows(
        customers.withColumns(normalized_columns), "customer_id", CUSTOMER_MATCH_KEYS
    )
