"""Read corpus tables and define the held-out evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.layout import repartition_small_scan
from statloom.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and any other document columns.

    Small scans are repartitioned to use all cores.
    """
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items used for model evaluation."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` for labelled documents in the training split."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out())


def held_out() -> Column:
    """Return a predicate for the third of ``doc_id`` values held out from training, plus nulls."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
