"""Summary statistics for the trading tables, overall and per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.ranking import best_per_group
from statloom.operators.sequences import with_ordinal


def summarize_prices(products: DataFrame) -> DataFrame:
    """Compute counts and the min, max, total and mean price, overall and per category.

    ``scope`` is ``all`` for the overall row and ``category`` for the others.
    """
    aggregates = [
        F.count("*").alias("n_products"),
        F.count("price").alias("n_priced"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.col("price").cast("decimal(38,2)")).alias("total_price"),
    ]
    # A rollup would omit the grand total row for an empty table.
    overall = products.agg(*aggregates).selectExpr(
        "'all' AS scope", "NULL AS category_id", "*"
    )
    by_category = products.groupBy(F.lit("category").alias("scope"), "category_id").agg(
        *aggregates
    )
    avg_price = F.try_divide(F.col("total_price").cast("double"), "n_priced")
    return overall.unionByName(by_category).withColumn("avg_price", avg_price)


def get_most_expensive_per_supplier(products: DataFrame) -> DataFrame:
    """Return each supplier's most expensive product and its price, breaking ties by lowest id."""
    top_products = best_per_group(
        products, ["supplier_id"], [F.desc_nulls_last("price"), "product_id"]
    )
    return top_products.selectExpr(
        "supplier_id", "product_id", "product_name", "price AS max_price"
    )


def rank_countries_by_customer_count(customers: DataFrame, more_than: int) -> DataFrame:
    """Rank the countries whose customer count exceeds ``more_than``.

    ``n_countries`` is the number of distinct non-null countries before filtering.
    """
    country_counts = customers.groupBy("country").agg(F.count("*").alias("n_customers"))
    above_threshold = country_counts.filter(F.col("n_customers") > more_than)
    sort_order = [F.desc("n_customers"), F.asc_nulls_first("country")]
    ranked = with_ordinal(above_threshold, sort_order, "position", start=1)
    return ranked.withColumn(
        "n_countries", country_counts.agg(F.count("country")).scalar()
    )


def count_orders_by_label(
    orders: DataFrame,
    lookup: DataFrame,
    join_key: str,
    label_column: str,
    count_unknown: bool = False,
) -> DataFrame:
    """Compute ``n_orders`` per ``label_column`` of a lookup table joined on ``join_key``.

    With ``count_unknown``, unmatched orders are counted under a null label.
    """
    labelled_counts = (
        orders.groupBy(join_key)
        .count()
        .join(lookup, join_key, "left" if count_unknown else "inner")
    )
    return labelled_counts.groupBy(label_column).agg(F.sum("count").alias("n_orders"))
