"""The car specifications table and its CSV loader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.sources.csv_files import read_csv
from statloom.sources.tables import SCHEMAS
from statloom.sources.warehouse import Warehouse

CARS = "car_specs"
MEASURE_COLUMNS = (
    "mpg",
    "cyl",
    "disp",
    "hp",
    "drat",
    "wt",
    "qsec",
    "vs",
    "am",
    "gear",
    "carb",
    "wheels",
)


def read_car_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files whose first column, the car's name, has an empty header.

    Types are inferred and then cast to the car table's schema, since an empty column's type cannot
    be inferred. Rows are numbered in file order if there is no ``row_no`` column. Disable
    ``multi_line`` if no name contains a line break, so that large files can be split across tasks.
    """
    cars = read_csv(spark, path, row_number="row_no", multi_line=multi_line)
    present_fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[CARS])
        if field.name in cars.columns
    )
    return cars.select(
        *(cars[field.name].cast(field.dataType) for field in present_fields)
    )


def load_car_csv(warehouse: Warehouse, path: str, multi_line: bool = True) -> DataFrame:
    """Overwrite the car table from CSV files and return it."""
    return warehouse.replace(CARS, read_car_csv(warehouse.spark, path, multi_line))
