"""Predefined queries on the trading tables.

Queries that write or modify a table work on a copy in a new scratch warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import like_ascii
from statloom.operators.joins import outer_join_children
from statloom.operators.layout import union_all_tagged
from statloom.operators.rules import WildcardSearch, match_rules, match_searches
from statloom.plans.trading import (
    database,
    integrity,
    listings,
    maintenance,
    revenue,
    searches,
    sql_text,
    summaries,
)
from statloom.sources.keyed_table import KeyedTable
from statloom.sources.tables import read_named_tables, read_table, read_tables
from statloom.sources.warehouse import Warehouse

HOME_COUNTRY = "Ostrevia"
PARTNER_COUNTRY = "Belmarun"

CUSTOMER_SEARCHES = (
    WildcardSearch("customer_name", "a%"),
    WildcardSearch("customer_name", "%a"),
    WildcardSearch("customer_name", "b%s"),
    WildcardSearch("customer_name", "%or%"),
    WildcardSearch("customer_name", "a__%"),
    WildcardSearch("customer_name", "_r%"),
    WildcardSearch("customer_name", "[bsp]%"),
    WildcardSearch("customer_name", "[a-f]%"),
    WildcardSearch("customer_name", "M%", negated=True),
    WildcardSearch("city", "L_nd__"),
    WildcardSearch("city", "%L%"),
    WildcardSearch("country", "Sarnoth"),
)

SELECTED_CUSTOMER_ORDERS = """
-- Orders of the home market's customers, for a few initials.
SELECT o.Order_ID AS order_id,
       c.CUSTOMER_ID id,
       c.Customer_Name AS customer,
       o.order_date ordered_at
FROM Customers AS c
JOIN CUSTOMER_ORDERS o ON o.Customer_Id = c.customer_id
WHERE c.Country = 'Ostrevia'
  AND left(c.Customer_Name, 1) IN ('L', 'l', 'R', 'r', /* 'S', 's', */ 'W', 'w')
"""

SORTING_STATEMENTS = {
    "lines": """
        SELECT order_detail_id AS id, quantity AS value FROM order_details ORDER BY value DESC, id
    """,
    "counts": """
        SELECT customer_id AS id, count(*) AS value
        FROM customer_orders
        GROUP BY customer_id
        ORDER BY value DESC, id
    """,
    "places": """
        SELECT order_id AS id, customer_id AS value
        FROM customer_orders JOIN customers USING (customer_id)
        ORDER BY coalesce(city, country), customer_name DESC, id
    """,
}


def customer_condition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter customers by comparisons, IN lists, null checks and compound predicates."""
    country, city = F.col("country"), F.col("city")
    in_list = country.isin(PARTNER_COUNTRY, "Kethland", "Druvania")
    is_domestic = country == HOME_COUNTRY

    def starts_with(letter: str) -> Column:
        return like_ascii(F.col("customer_name"), f"{letter}%")

    rules = {
        "equal": country == "Kethland",
        "not_equal": ~is_domestic,
        "in_list": in_list,
        "not_in_list": ~in_list,
        "and_group": is_domestic & (starts_with("M") | starts_with("G")),
        "and_or": (is_domestic & starts_with("M")) | starts_with("A"),
        "city_null": city.isNull(),
        "city_filled": city.isNotNull(),
    }
    matches = match_rules(read_table(spark, data_dir, "customers"), rules)
    return matches.select("rule", "customer_id", "customer_name", "city", "country")


def customer_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that match wildcard patterns, ignoring ASCII case."""
    customers = read_table(spark, data_dir, "customers")
    return match_searches(customers, "customer_id", CUSTOMER_SEARCHES)


def product_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products inside or outside inclusive price and name ranges."""
    in_price_range = F.col("price").between(10, 20)
    name = F.col("product_name")
    rules = {
        "price_between": in_price_range,
        "price_outside": ~in_price_range,
        "price_and_category": in_price_range & F.col("category_id").isin(1, 2, 3),
        "name_between": name.between("Car", "Moz"),
        "name_outside": ~name.between("Car", "Che"),
    }
    matches = match_rules(read_table(spark, data_dir, "products"), rules)
    return matches.select("rule", "product_id", "product_name", "category_id", "price")


def orders_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed between 1996-07-01 00:00 and 1996-07-31 00:00, inclusive."""
    orders = read_table(spark, data_dir, "customer_orders")
    return searches.filter_orders_between(orders, "1996-07-01", "1996-07-31")


def customer_order_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by whether they appear in the orders table."""
    return searches.evaluate_order_membership(
        *read_tables(spark, data_dir, "customers", "customer_orders")
    )


def suppliers_with_cheap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers with at least one product priced below 20."""
    suppliers, products = read_tables(spark, data_dir, "suppliers", "products")
    return searches.find_suppliers_below_price(suppliers, products, price_limit=20)


def product_quantity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products on whether any or all order lines have quantity 10, or any exceeds 1000."""
    products, lines = read_tables(spark, data_dir, "products", "order_details")
    return searches.evaluate_quantity_predicates(products, lines, exactly=10, over=1000)


def products_above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the overall average."""
    return searches.filter_above_average_price(read_table(spark, data_dir, "products"))


def order_customer_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer and shipper names."""
    tables = read_tables(spark, data_dir, "customer_orders", "customers", "shippers")
    return listings.enrich_orders_with_names(*tables)


def customer_order_outer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of customers and orders."""
    customers, orders = read_tables(spark, data_dir, "customers", "customer_orders")
    joined = outer_join_children(customers, orders, "customer_id", keep_orphans=True)
    return joined.select("customer_id", "order_id", "customer_name")


def employee_order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employees to their orders, keeping employees with no orders."""
    employees, orders = read_tables(spark, data_dir, "employees", "customer_orders")
    joined = outer_join_children(employees, orders, "employee_id")
    return joined.select("employee_id", "order_id", "last_name", "first_name")


def same_city_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that share a city with another customer."""
    return listings.find_customers_sharing_city(
        read_table(spark, data_dir, "customers")
    )


def partner_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and supplier cities, with and without duplicates, overall and in Belmarun."""
    customers, suppliers = read_tables(spark, data_dir, "customers", "suppliers")
    return listings.build_city_lists(customers, suppliers, PARTNER_COUNTRY)


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customer and supplier contacts, tagged by source."""
    return listings.build_contact_directory(
        *read_tables(spark, data_dir, "customers", "suppliers")
    )


def customer_directory_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's position under two global sort orders."""
    return listings.compute_directory_positions(
        read_table(spark, data_dir, "customers")
    )


def top_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three customers in Ostrevia, by id and by name descending."""
    return listings.get_first_customers(
        read_table(spark, data_dir, "customers"), HOME_COUNTRY, 3
    )


def customer_address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's address fields into one label."""
    return listings.build_address_labels(read_table(spark, data_dir, "customers"))


def order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its amount and a label comparing its quantity to 30."""
    lines, products = read_tables(spark, data_dir, "order_details", "products")
    return listings.label_order_lines(lines, products, usual_quantity=30)


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, overall and per category."""
    return summaries.summarize_prices(read_table(spark, data_dir, "products"))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price times quantity over all order lines."""
    return revenue.compute_total(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def supplier_priciest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's most expensive product."""
    return summaries.get_most_expensive_per_supplier(
        read_table(spark, data_dir, "products")
    )


def large_customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with more than five customers, ranked by customer count."""
    return summaries.rank_countries_by_customer_count(
        read_table(spark, data_dir, "customers"), more_than=5
    )


def orders_per_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per shipper name, grouping those with no known shipper name under null."""
    tables = read_tables(spark, data_dir, "customer_orders", "shippers")
    return summaries.count_orders_by_label(
        *tables, "shipper_id", "shipper_name", count_unknown=True
    )


def busy_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per employee last name, keeping names with more than ten orders."""
    tables = read_tables(spark, data_dir, "customer_orders", "employees")
    return summaries.count_orders_by_label(*tables, "employee_id", "last_name").filter(
        "n_orders > 10"
    )


def sql_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for the orders of Ostrevia customers whose names start with L, R or W."""
    tables = read_named_tables(spark, data_dir, "customers", "customer_orders")
    result = sql_text.store_query_result(
        _create_scratch_warehouse(spark), SELECTED_CUSTOMER_ORDERS, tables
    )
    return result.drop(sql_text.ROW_ORDER_COLUMN)


def sql_sorted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the full results of three ORDER BY queries, with each row's position in its result."""
    tables = read_named_tables(
        spark, data_dir, "order_details", "customer_orders", "customers"
    )
    warehouse = _create_scratch_warehouse(spark)
    results = {
        name: sql_text.with_positions(
            sql_text.store_query_result(warehouse, query, tables, name)
        )
        for name, query in SORTING_STATEMENTS.items()
    }
    return union_all_tagged(results, "statement").select(
        "statement", "position", "id", "value"
    )


def sales_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trading database and describe each stored table."""
    inputs = read_named_tables(spark, data_dir, *database.TABLE_SCHEMAS)
    return database.build_database(_create_scratch_warehouse(spark), inputs)


def product_category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the category table and inner join the products to it."""
    categories = database.create_categories(_create_scratch_warehouse(spark))
    joined = read_table(spark, data_dir, "products").join(categories, "category_id")
    return joined.select("product_id", "product_name", "category_name", "description")


def customer_backup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create five customer backup tables and return the union of their rows."""
    customers, orders = read_tables(spark, data_dir, "customers", "customer_orders")
    backups = database.back_up_customers(
        _create_scratch_warehouse(spark), customers, orders, PARTNER_COUNTRY
    )
    return union_all_tagged(backups, "backup", fill_missing=True)


def customer_change_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers after an update, a delete and three inserts with auto-generated ids."""
    customers = _create_scratch_copy(spark, data_dir, "customers")
    suppliers = read_table(spark, data_dir, "suppliers")
    maintenance.apply_customer_changes(customers, suppliers, PARTNER_COUNTRY)
    return customers.read()


def supplier_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert suppliers into the customers table and return the result."""
    customers = _create_scratch_copy(spark, data_dir, "customers")
    maintenance.merge_suppliers(customers, read_table(spark, data_dir, "suppliers"))
    return customers.read()


def order_lines_bulk_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines after a bulk update and a bulk delete."""
    lines = _create_scratch_copy(spark, data_dir, "order_details")
    orders = read_table(spark, data_dir, "customer_orders")
    maintenance.clean_order_lines(
        lines, orders, max_quantity=100, keep_from="1996-07-01"
    )
    return lines.read()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared or natural key values that are duplicated or contain a null."""
    table_names = {table for table, _ in integrity.UNIQUE_KEYS}
    return integrity.key_faults(read_named_tables(spark, data_dir, *table_names))


def orphan_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose foreign key references a missing parent row."""
    return integrity.orphans(
        read_named_tables(spark, data_dir, *database.TABLE_SCHEMAS)
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of duplicate customer rows created by repeated inserts of one company."""
    return integrity.firms(read_table(spark, data_dir, "customers"))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "trading")


def _create_scratch_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> KeyedTable:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replace(table_name, read_table(spark, data_dir, table_name))
    return KeyedTable(warehouse, table_name)
