"""Build the trading database in the warehouse and back up its customer data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import outer_join_children
from statloom.operators.layout import union_all_tagged
from statloom.session import run_concurrently
from statloom.sources.keyed_table import KeyedTable
from statloom.sources.tables import SCHEMAS
from statloom.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "customers": SCHEMAS["customers"],
    "suppliers": SCHEMAS["suppliers"],
    "employees": SCHEMAS["employees"],
    "shippers": SCHEMAS["shippers"],
    "products": (
        "product_id BIGINT, product_name STRING, supplier_id BIGINT, category_id BIGINT, "
        "unit STRING, price DECIMAL(18,2) DEFAULT 0"
    ),
    "customer_orders": SCHEMAS["customer_orders"],
    "order_details": SCHEMAS["order_details"],
}

CATEGORY_SCHEMA = (
    "category_id BIGINT, category_name STRING, description STRING DEFAULT 'none'"
)
CATEGORIES_WITH_DESCRIPTION = [(1, "Drinks", "Hot and cold")]
CATEGORIES_WITHOUT_DESCRIPTION = [
    (2, "Sauces"),
    (3, "Sweets"),
    (4, "Curds"),
    (5, "Grain & Meal"),
    (6, "Butcher's Cuts"),
    (7, "Greens"),
    (8, "Marée"),
]


def load_table(warehouse: Warehouse, name: str, df: DataFrame) -> KeyedTable:
    """Validate the primary key, then drop, recreate and load one table and record its maximum id."""
    return KeyedTable.load(warehouse, name, TABLE_SCHEMAS[name], df)


def build_database(warehouse: Warehouse, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild all tables and return one row of summary statistics per table."""
    tables = run_concurrently(
        warehouse.spark,
        lambda name: load_table(warehouse, name, inputs[name]),
        TABLE_SCHEMAS,
    )
    return union_all_tagged(
        {table.name: _compute_table_stats(table.read()) for table in tables},
        "table_name",
    )


def create_categories(warehouse: Warehouse) -> DataFrame:
    """Recreate the category table from its seed rows and return it."""
    warehouse.drop("categories")
    warehouse.create("categories", CATEGORY_SCHEMA)
    columns = ["category_id", "category_name"]
    warehouse.insert_values(
        "categories", [*columns, "description"], CATEGORIES_WITH_DESCRIPTION
    )
    warehouse.insert_values("categories", columns, CATEGORIES_WITHOUT_DESCRIPTION)
    return warehouse.read("categories")


def back_up_customers(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame, country: str
) -> dict[str, DataFrame]:
    """Write five backup tables named ``customer_backup_<kind>``, overwriting existing ones."""
    with_orders = outer_join_children(customers, orders, "customer_id")
    backups = {
        "full": customers,
        "names": customers.select("customer_name"),
        "country": customers.filter(F.col("country") == country),
        "with_orders": with_orders.select("customer_name", "order_id"),
    }
    run_concurrently(
        warehouse.spark,
        lambda kind: warehouse.replace(f"customer_backup_{kind}", backups[kind]),
        backups,
    )
    warehouse.drop("customer_backup_empty")
    warehouse.create_like("customer_backup_empty", customers)
    return {
        kind: warehouse.read(f"customer_backup_{kind}") for kind in [*backups, "empty"]
    }


def _compute_table_stats(table: DataFrame) -> DataFrame:
    null_counts = [f"count_if({name} IS NULL)" for name in table.columns]
    empty_counts = [
        f"count_if({name} = '')" for name, dtype in table.dtypes if dtype == "string"
    ]
    return table.selectExpr(
        "count(*) AS n_rows",
        f"{len(table.columns)}L AS n_columns",
        f"{' + '.join(null_counts)} AS null_cells",
        f"{' + '.join(empty_counts) or '0L'} AS empty_cells",
        f"coalesce(max({table.columns[0]}), 0) + 1 AS next_id",
    )
