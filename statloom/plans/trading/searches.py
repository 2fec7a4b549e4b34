"""Range and subquery filters on the trading tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import semi_join, with_membership
from statloom.operators.rules import match_rules


def filter_orders_between(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Return orders between two ISO timestamps, inclusive. A date-only bound means 00:00."""
    bounds = (F.lit(timestamp).cast("timestamp_ntz") for timestamp in (start, end))
    return orders.filter(F.col("order_date").between(*bounds))


def evaluate_order_membership(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and matching ``test``: ``in``, ``no_order`` or ``not_in``.

    The last two differ if any order has a null ``customer_id``, because SQL's ``NOT IN`` then
    matches no rows.
    """
    has_order = F.col("ordered")
    predicates = {
        "in": has_order,
        "no_order": ~has_order.eqNullSafe(True),
        "not_in": ~has_order,
    }
    flagged = with_membership(customers, orders, "customer_id", "ordered")
    return match_rules(flagged, predicates, "test").select(
        "test", "customer_id", "customer_name"
    )


def find_suppliers_below_price(
    suppliers: DataFrame, products: DataFrame, price_limit: int
) -> DataFrame:
    """Return suppliers with at least one product priced below ``price_limit``."""
    cheap_products = products.filter(F.col("price") < price_limit)
    return semi_join(suppliers, cheap_products, "supplier_id").select(
        "supplier_id", "supplier_name"
    )


def evaluate_quantity_predicates(
    products: DataFrame, lines: DataFrame, exactly: int, over: int
) -> DataFrame:
    """Return one row per product and matching ANY or ALL quantity predicate, named in ``test``.

    The ``own`` predicates are evaluated on the product's order lines. The ``global`` predicates
    are evaluated on all order lines, so they match every product or none.
    """
    is_exact = F.col("quantity") == exactly
    is_over = F.col("quantity") > over
    product_flags = lines.groupBy("product_id").agg(
        F.bool_or(is_exact).alias("own_any"), F.bool_and(is_exact).alias("own_all")
    )
    flagged = products.join(product_flags, "product_id", "left").withColumns(
        {
            "global_any": lines.filter(is_exact).exists(),
            "global_over": lines.filter(is_over).exists(),
        }
    )
    predicates = {
        f"own_any_{exactly}": F.col("own_any"),
        f"own_all_{exactly}": F.col("own_all"),
        f"global_any_{exactly}": F.col("global_any"),
        f"global_any_over_{over}": F.col("global_over"),
    }
    return match_rules(flagged, predicates, "test").select(
        "test", "product_id", "product_name"
    )


def filter_above_average_price(products: DataFrame) -> DataFrame:
    """Return products priced strictly above the overall mean."""
    # Spark rounds decimal averages. A price in whole cents exceeds the exact mean if and only if
    # it exceeds the mean floored to whole cents, which integer arithmetic computes exactly.
    total_cents = F.sum((F.col("price") * 100).cast("decimal(20,0)"))
    n_priced = F.nullifzero(F.count("price"))
    mean_in_cents = products.agg(
        ((total_cents - F.pmod(total_cents, n_priced)) / n_priced).alias("cents")
    )
    return products.filter(F.col("price") * 100 > mean_in_cents.scalar())
