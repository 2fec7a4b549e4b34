"""Update, delete, insert and upsert jobs for the stored trading tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.changes import delete_where
from statloom.operators.joins import exclude_keys
from statloom.operators.ranking import best_per_group
from statloom.sources.keyed_table import KeyedTable

COMPANY_KEY = ("customer_name", "city", "country")


def apply_customer_changes(
    customers: KeyedTable, suppliers: DataFrame, country: str
) -> None:
    """Rename the first customer, delete the last, then insert the suppliers in three batches.

    The batches are all suppliers with name and location only, all suppliers with every customer
    column, and the suppliers in ``country`` with name and location only.
    """
    customer_id = F.col("customer_id")
    min_id, max_id = (
        customers.read().agg(F.min(customer_id), F.max(customer_id)).first()
    )
    name_updates = {
        "customer_name": F.lit("Renamed Trading"),
        "contact_name": F.lit("New Contact"),
    }
    customers.update(customer_id == min_id, name_updates)
    customers.delete(customer_id == max_id)

    full_rows = _to_customer_schema(suppliers)
    partial_rows = full_rows.select("supplier_id", *COMPANY_KEY)
    for batch in (
        partial_rows,
        full_rows,
        partial_rows.filter(F.col("country") == country),
    ):
        customers.insert(batch, order="supplier_id")


def merge_suppliers(customers: KeyedTable, suppliers: DataFrame) -> None:
    """Upsert suppliers into the customers table. The operation is idempotent.

    The merge key is name, city and country. Suppliers with a null in the key are skipped, and
    the rest are deduplicated by keeping the highest ``supplier_id``.
    """
    companies = _to_customer_schema(suppliers).dropna(subset=COMPANY_KEY)
    deduplicated = best_per_group(companies, COMPANY_KEY, [F.desc("supplier_id")])
    customers.merge(deduplicated, COMPANY_KEY, order="supplier_id")


def clean_order_lines(
    lines: KeyedTable, orders: DataFrame, max_quantity: int, keep_from: str
) -> None:
    """Cap quantities at ``max_quantity``, then delete invalid and expired order lines.

    A line is deleted if its quantity is zero or negative, or if its order predates the ISO
    timestamp ``keep_from``.
    """
    quantity = F.col("quantity")
    lines.update(quantity > max_quantity, {"quantity": F.lit(max_quantity)})
    expired_orders = orders.filter(
        F.col("order_date") < F.lit(keep_from).cast("timestamp_ntz")
    )
    lines.change(
        lambda df: exclude_keys(
            delete_where(df, quantity <= 0), ["order_id"], expired_orders
        )
    )


def _to_customer_schema(suppliers: DataFrame) -> DataFrame:
    return suppliers.withColumnRenamed("supplier_name", "customer_name").drop("phone")
