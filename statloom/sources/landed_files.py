"""Read raw landing files, one per fetched page or API response, as input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as a row of ``gdp_pages``.

    Only successful fetches produce a file. The file name is used as the URL, so files with the
    same name in different directories are fetches of the same page.
    """
    return _read_whole_files(spark, path).selectExpr(
        "id AS page_id",
        "name AS url",
        "fetched_at",
        "200 AS http_status",
        "content AS html",
    )


def read_answer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each API response file under ``path`` as a row of ``api_payloads``.

    Each directory holds one extract run, with files named after their endpoints: ``values.json``,
    ``groups.json`` and ``regions.json``.
    """
    return _read_whole_files(spark, path).selectExpr(
        "id AS payload_id",
        "xxhash64(folder) AS run_id",
        "substring_index(name, '.', 1) AS endpoint",
        "concat(folder, '/', name) AS url",
        "fetched_at",
        "content AS payload",
    )


def file_folder() -> Column:
    """Return the parent directory of each row's source file."""
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "")


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    position_in_split = F.monotonically_increasing_id()
    return F.struct(
        "_metadata.file_path", "_metadata.file_block_start", position_in_split
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    # The ID is stable across runs until the file is rewritten. Timestamps are in UTC.
    modified_at = "_metadata.file_modification_time"
    since_epoch = f"unix_micros({modified_at}) * INTERVAL '0.000001' SECOND"
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path", modified_at).alias("id"),
        file_folder().alias("folder"),
        F.col("_metadata.file_name").alias("name"),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}").alias("fetched_at"),
        F.col("value").alias("content"),
    )
