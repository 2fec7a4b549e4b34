"""Read and write CSV files with a header, escaping quotes by doubling them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statloom.operators.sequences import with_ordinal
from statloom.sources.landed_files import file_position

# Spark's defaults escape quotes with a backslash and trim values when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls and empty strings both become empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path, emptyValue="")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    row_number: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with the given or inferred schema, matching columns by position.

    Only empty fields, quoted or not, are read as null; ``NA`` is a regular value. A record that
    doesn't match the schema fails the job. If ``row_number`` names a column that the files lack,
    it is added as a 1-based row number in file order. Disable ``multi_line`` if no value contains
    a line break, so that Spark can split a large file across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS).schema(
        schema or infer_schema(spark, path, multi_line)
    )
    records = reader.csv(path, multiLine=multi_line, mode="FAILFAST")
    if row_number is None or row_number in records.columns:
        return records
    positioned_df = records.withColumn("_position", file_position())
    return with_ordinal(positioned_df, ["_position"], row_number, start=1).drop(
        "_position"
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).columns


def infer_schema(spark: SparkSession, path: str, multi_line: bool = True) -> StructType:
    """Infer the schema from the header and all rows, widening integers to 64 bits.

    An unnamed first column holds row labels, as written by R and pandas. It is renamed to
    ``name`` and read as a string, even for labels such as ``007``.
    """

    def normalize_field(field: StructField) -> StructField:
        if field.name == "_c0":
            return StructField("name", StringType())
        return (
            StructField(field.name, LongType())
            if field.dataType == IntegerType()
            else field
        )

    inferred = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=multi_line, inferSchema=True
    )
    return StructType([normalize_field(field) for field in inferred.schema])
