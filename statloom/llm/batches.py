"""Run NumPy code on text inside Spark tasks, in blocks of a few hundred kilobytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from statloom.sources.files import write_bytes
from statloom.sources.scratch import new_scratch_path

# Intermediate arrays are many times larger than the text. This size keeps them in the CPU cache.
BLOCK_BYTES = 2**17

# The JVM and every Python worker each buffer a few batches and retain that memory between tasks.
BATCH_BYTES = 2**22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet = WeakSet()


def text_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that returns one result per text in a small Arrow array.

    Any columns after the text column are passed to ``func`` as row-aligned arrays.
    """
    _configure_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[rows] for column in columns] for rows in block_slices(columns[0])
        )
        results = [pa.array(func(*block), arrow_type) for block in blocks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts matching ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)
        # Spark reuses the worker, which would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using :func:`block_slices`."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], block_bytes)
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices covering about ``block_bytes`` of text each. Rows are never split."""
    sizes = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy() + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return [
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so scans start no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship the package to executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from --py-files and executors already have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
