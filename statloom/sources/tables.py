"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gdp_pages": (
        "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, html STRING"
    ),
    "api_payloads": (
        "payload_id BIGINT, run_id BIGINT, endpoint STRING, url STRING, "
        "fetched_at TIMESTAMP_NTZ, payload STRING"
    ),
    "country_regions": (
        "line_no BIGINT, name STRING, alpha_2 STRING, alpha_3 STRING, country_code STRING, "
        "iso_3166_2 STRING, region STRING, sub_region STRING, intermediate_region STRING, "
        "region_code STRING, sub_region_code STRING, intermediate_region_code STRING"
    ),
    "etl_log_lines": "log_name STRING, line_no BIGINT, line STRING",
    "car_specs": (
        "row_no BIGINT, name STRING, mpg DOUBLE, cyl BIGINT, disp DOUBLE, hp BIGINT, "
        "drat DOUBLE, wt DOUBLE, qsec DOUBLE, vs BIGINT, am BIGINT, gear BIGINT, carb BIGINT, "
        "wheels BIGINT"
    ),
    "customers": (
        "customer_id BIGINT, customer_name STRING, contact_name STRING, address STRING, "
        "city STRING, postal_code STRING, country STRING"
    ),
    "suppliers": (
        "supplier_id BIGINT, supplier_name STRING, contact_name STRING, address STRING, "
        "city STRING, postal_code STRING, country STRING, phone STRING"
    ),
    "employees": (
        "employee_id BIGINT, last_name STRING, first_name STRING, birth_date DATE, "
        "photo STRING, notes STRING"
    ),
    "shippers": "shipper_id BIGINT, shipper_name STRING, phone STRING",
    "products": (
        "product_id BIGINT, product_name STRING, supplier_id BIGINT, category_id BIGINT, "
        "unit STRING, price DECIMAL(18,2)"
    ),
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, employee_id BIGINT, order_date TIMESTAMP_NTZ, "
        "shipper_id BIGINT"
    ),
    "order_details": "order_detail_id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "car_posts": "post_id BIGINT, model STRING, posted_at TIMESTAMP_NTZ, text STRING",
    "opinion_terms": "term_id BIGINT, term STRING, kind STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_named_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}
