from decimal import Decimal

import pytest

from statloom.plans.trading import database, maintenance, searches
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_read_failure,
    create_df,
    rows,
    table,
)

CUSTOMERS = [
    (3, "Acme", "Ann", "1 Elm", "Oster", "10", "Belmarun"),
    (5, "Acme", "Bo", "2 Elm", "Oster", "", "Belmarun"),
    (8, None, "Cy", None, None, None, "Kethland"),
]
SUPPLIERS = [
    (1, "Acme", "Old", "0 Oak", "Oster", "1", "Belmarun"),
    (2, "Acme", "New", None, "Oster", "2", "Belmarun"),
    (4, "acme", "Di", "4 Oak", "Oster", "4", "Belmarun"),
    (6, None, "Ed", "6 Oak", None, "6", "Kethland"),
]


def test_merge_suppliers_is_atomic_and_idempotent(spark, warehouse):
    customers_table = database.load_table(
        warehouse, "customers", table(spark, "customers", CUSTOMERS)
    )
    suppliers_df = table(spark, "suppliers", SUPPLIERS)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        maintenance.merge_suppliers(
            customers_table, inject_read_failure(suppliers_df, "address")
        )
    assert rows(customers_table.read()) == CUSTOMERS

    for _ in range(2):
        maintenance.merge_suppliers(customers_table, suppliers_df)
        assert rows(customers_table.read()) == [
            (3, *SUPPLIERS[1][1:]),
            (5, *SUPPLIERS[1][1:]),
            CUSTOMERS[2],
            (9, *SUPPLIERS[2][1:]),
        ]


def test_reloading_products_overwrites_rows_and_preserves_price_default(
    spark, warehouse
):
    for _ in range(2):
        products_table = database.load_table(
            warehouse, "products", table(spark, "products", [(4, "a")])
        )
    products_table.insert(
        create_df(spark, "product_name STRING, line INT", [("b", 1)]), order="line"
    )
    assert rows(products_table.read(), "product_id", "price") == [
        (4, None),
        (5, Decimal(0)),
    ]


def test_backups_have_expected_columns_and_overwrite_previous_backups(spark, warehouse):
    customers_df = table(spark, "customers", CUSTOMERS)
    orders_df = table(spark, "customer_orders", [(1, 3), (2, 3), (3, 99), (4, None)])
    for _ in range(2):
        backups = database.back_up_customers(
            warehouse, customers_df, orders_df, "Kethland"
        )
    assert backups["empty"].schema == customers_df.schema
    assert {kind: (len(df.columns), df.count()) for kind, df in backups.items()} == {
        "full": (7, 3),
        "names": (1, 3),
        "country": (7, 1),
        "with_orders": (2, 4),
        "empty": (7, 0),
    }


def test_above_average_price_filter_uses_unrounded_mean(spark):
    # The mean is 0.9999998, which Spark's decimal average would round to 1.
    prices = [Decimal("0.99"), None, *[Decimal(1)] * 49_999]
    products = [{"product_id": n, "price": price} for n, price in enumerate(prices)]
    assert (
        searches.filter_above_average_price(table(spark, "products", products)).count()
        == 49_999
    )
