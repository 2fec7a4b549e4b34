"""Listing queries that join, union, sort and label rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.text import combine_text
from statloom.operators.layout import union_all, union_all_tagged
from statloom.operators.ranking import head
from statloom.operators.sequences import scan_groups, with_ordinal
from statloom.plans.trading.revenue import with_price


def enrich_orders_with_names(
    orders: DataFrame, customers: DataFrame, shippers: DataFrame
) -> DataFrame:
    """Add customer and shipper names to orders, keeping only orders that match both."""
    enriched = orders.join(customers, "customer_id").join(shippers, "shipper_id")
    return enriched.select("order_id", "order_date", "customer_name", "shipper_name")


def find_customers_sharing_city(customers: DataFrame) -> DataFrame:
    """Return the customers that share a city, with their position in it and ``n_partners``.

    ``n_partners`` counts the other customers in the same city. This carries the same information as
    a self-join, in one row per customer instead of a row count that is quadratic in city size.
    """
    ranked = scan_groups(
        customers.dropna(subset=["city"]).select(
            "city", "customer_id", "customer_name"
        ),
        ["city"],
        ["customer_id"],
        totals={"place_in_city": F.lit(1)},
        remaining={"n_later": F.lit(1)},
    )
    with_counts = ranked.withColumn(
        "n_partners", F.col("place_in_city") - 1 + F.col("n_later")
    )
    return with_counts.filter("n_partners > 0").drop("n_later")


def build_city_lists(
    customers: DataFrame, suppliers: DataFrame, country: str
) -> DataFrame:
    """List customer and supplier cities with and without duplicates, overall and for one country."""
    locations = union_all(df.select("city", "country") for df in (customers, suppliers))
    cities = locations.select("city")
    country_locations = locations.filter(F.col("country") == country)
    city_lists = {
        "all": cities,
        "distinct": cities.distinct(),
        "country_all": country_locations,
        "country_distinct": country_locations.distinct(),
    }
    return union_all_tagged(city_lists, "list", fill_missing=True)


def build_contact_directory(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the distinct customer and supplier contacts, tagged with their source in ``type``."""
    contact_columns = ["contact_name", "city", "country"]
    contacts_by_type = {
        "Customer": customers.select(contact_columns),
        "Supplier": suppliers.select(contact_columns),
    }
    return union_all_tagged(contacts_by_type, "type").distinct()


def compute_directory_positions(customers: DataFrame) -> DataFrame:
    """Assign zero-based positions by country and name, and by city with country as the fallback."""
    directory = customers.select("customer_id", "customer_name", "city", "country")
    sort_orders = {
        "country_position": [
            F.asc_nulls_first("country"),
            F.desc_nulls_last("customer_name"),
        ],
        "place_position": [F.coalesce("city", "country").asc_nulls_first()],
    }
    for position_column, order_by in sort_orders.items():
        directory = with_ordinal(directory, [*order_by, "customer_id"], position_column)
    return directory


def get_first_customers(customers: DataFrame, country: str, n: int) -> DataFrame:
    """Return two lists of a country's first ``n`` customers: by id, and by name descending."""
    country_customers = customers.filter(F.col("country") == country)
    projected = country_customers.select("customer_id", "customer_name", "country")
    customer_lists = {
        "first": head(projected, n, ["customer_id"]),
        "name_desc": head(
            projected, n, [F.desc_nulls_last("customer_name"), "customer_id"]
        ),
    }
    return union_all_tagged(customer_lists, "list")


def build_address_labels(customers: DataFrame) -> DataFrame:
    """Concatenate each address into a label, and also sum the same fields coerced to numbers."""
    address, postal_code, city, country = map(
        F.col, ("address", "postal_code", "city", "country")
    )
    comma, space = F.lit(", "), F.lit(" ")
    return customers.select(
        "customer_id",
        "customer_name",
        combine_text([address, comma, postal_code, space, city, comma, country]).alias(
            "label"
        ),
        combine_text([address, postal_code, city, country], "numeric").alias(
            "numeric_sum"
        ),
    )


def label_order_lines(
    order_lines: DataFrame, products: DataFrame, usual_quantity: int
) -> DataFrame:
    """Add a quantity label and an amount to each order line, treating a null quantity as 0."""
    quantity = F.col("quantity")
    label = (
        F.when(
            quantity > usual_quantity, f"The quantity is greater than {usual_quantity}"
        )
        .when(quantity == usual_quantity, f"The quantity is {usual_quantity}")
        .otherwise(f"The quantity is under {usual_quantity}")
    )
    return with_price(order_lines, products).select(
        "order_detail_id",
        "order_id",
        "quantity",
        label.alias("quantity_text"),
        (F.col("price") * F.ifnull(quantity, F.lit(0))).alias("amount"),
    )
