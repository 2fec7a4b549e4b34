"""Revenue aggregations over order lines, using exact arithmetic.

A line's amount is its quantity times its product's price, or null if either is missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup


def with_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``price`` of each row's product, null if the product is unknown."""
    return lines.join(products.select("product_id", "price"), "product_id", "left")


def compute_total(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of ``n_lines``, ``n_priced_lines`` (non-null amounts) and ``revenue``."""
    product_totals = lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count("quantity").alias("n_quantities"),
        F.sum(F.col("quantity").cast("decimal(20,0)")).alias("quantity"),
    )
    n_priced = F.when(F.col("price").isNotNull(), F.col("n_quantities"))
    return with_price(product_totals, products).agg(
        F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.zeroifnull(F.sum(n_priced)).alias("n_priced_lines"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    )


def aggregate_by_customer(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``n_orders`` and ``revenue`` for each ``customer_id`` that has orders.

    Revenue is null if none of the customer's order lines has an amount.
    """
    order_totals = (
        with_price(lines, products)
        .groupBy("order_id")
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("revenue"))
    )
    return (
        orders.dropna(subset=["customer_id"])
        .join(order_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )


def aggregate_by_day_and_category(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``n_lines`` and ``revenue`` per order day and category; either key may be null."""
    order_days = orders.select(
        "order_id", F.col("order_date").cast("date").alias("day")
    )
    priced_lines = lines.join(
        products.select("product_id", "category_id", "price"), "product_id", "left"
    )
    return (
        join_lookup(priced_lines, order_days, ["order_id"])
        .groupBy("day", "category_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        )
    )
