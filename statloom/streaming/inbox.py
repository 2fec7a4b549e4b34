"""File source helpers for reading a landing directory and running incremental streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statloom.session import session_settings
from statloom.sources import files
from statloom.sources.tables import SCHEMAS, read_table, table_path
from statloom.sources.warehouse import Warehouse

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory that receives a table's rows as Parquet files.

    ``state_partitions`` defaults to the session's shuffle partition count. It cannot be changed
    after the streaming query first starts.
    """

    folder: str
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


def replay(warehouse: Warehouse, data_dir: str, name: str, n_batches: int = 3) -> Inbox:
    """Return an inbox that replays an input table in micro-batches to backfill a streaming job.

    The file source consumes whole files. A table with at least ``n_batches`` files is read in
    place; otherwise it is first rewritten to the warehouse as smaller files.
    """
    spark = warehouse.spark
    source_dir = table_path(data_dir, name)
    source_df = read_table(spark, data_dir, name)
    n_files = len(source_df.inputFiles())
    n_partitions = max(source_df.rdd.getNumPartitions(), 1)
    if n_files < n_batches:
        source_dir = f"{warehouse.root}/inbox"
        rows_per_file = math.ceil(source_df.count() / (n_batches * n_partitions))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        n_files = len(files.list_names(spark, source_dir))
    state_partitions = min(
        4 * n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return Inbox(source_dir, math.ceil(n_files / n_batches), state_partitions)


def drain(
    warehouse: Warehouse,
    inbox: Inbox,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    large_state: bool = False,
) -> None:
    """Process all files that have arrived since the job ``name`` last ran, then stop.

    Offsets and state are checkpointed in the warehouse. After a failure, Spark retries the
    uncommitted micro-batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    settings = dict(ROCKSDB_STATE_SETTINGS) if large_state else {}
    if inbox.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(inbox.state_partitions)
    # A streaming query copies the session configuration when it starts.
    with session_settings(warehouse.spark, settings):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
