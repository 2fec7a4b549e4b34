"""CSV loader for the region table, and country lookups by name and by code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from statloom.functions.text import empty_as_null
from statloom.operators.lookups import first_per_key
from statloom.sources.csv_files import read_csv, read_header
from statloom.sources.warehouse import Warehouse

REGION_TABLE = "country_regions"


def read_region_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the region CSV, replacing hyphens in column names with underscores.

    Columns are declared as strings, because schema inference would turn the code ``004`` into the
    number 4. Rows are numbered in file order if there is no ``line_no`` column.
    """
    schema = StructType()
    for name in read_header(spark, path):
        schema.add(
            name.replace("-", "_"), LongType() if name == "line_no" else StringType()
        )
    return read_csv(spark, path, schema, row_number="line_no")


def load_region_csv(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the region table from CSV files and return it."""
    return warehouse.replace(REGION_TABLE, read_region_csv(warehouse.spark, path))


def normalize_regions(regions: DataFrame) -> DataFrame:
    """Select ``(line_no, country, code, region)``, converting empty codes and regions to null."""
    return regions.select(
        "line_no",
        F.col("name").alias("country"),
        empty_as_null(F.col("alpha_3")).alias("code"),
        empty_as_null(F.col("region")).alias("region"),
    )


def build_name_lookup(regions: DataFrame) -> DataFrame:
    """Return ``(country, code, region)`` from the first row for each country name."""
    return first_per_key(normalize_regions(regions), "country", "line_no")


def build_code_lookup(regions: DataFrame) -> DataFrame:
    """Return ``(line_no, code, region)`` for rows with an alpha-3 code, keeping duplicate codes."""
    return normalize_regions(regions).drop("country").dropna(subset=["code"])
