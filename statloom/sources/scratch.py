"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources import files

# Enough candidate keys per bucket that every bucket is almost certain to get one.
_TRIES_PER_BUCKET = 32

_verified_shared_folders: set[tuple[str, str]] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory.

    Local sessions default to a temporary directory. Clusters must configure one, because a
    node-local directory is unreadable from other nodes and is lost with its node. For the same
    reason, a ``file:`` path on a cluster is rejected unless executors are verified to mount it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if sc.master.partition("[")[0] != "local":
        require_shared(spark, folder)
    folder = folder or tempfile.mkdtemp(prefix="statloom-")
    if urlparse(folder).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder


def require_shared(spark: SparkSession, folder: str | None) -> None:
    """Raise an error unless executors can read files that the driver writes to ``folder``."""
    hint = "set spark.checkpoint.dir to a folder that all executors can reach"
    if not folder:
        raise RuntimeError(hint)
    cache_key = spark.sparkContext.applicationId, folder
    if cache_key in _verified_shared_folders:
        return
    if (
        urlparse(folder).scheme or urlparse(files.qualify_path(spark, folder)).scheme
    ) == "file":
        marker_path = f"{folder.rstrip('/')}/marker-{uuid.uuid4().hex}"
        files.write_bytes(spark, marker_path, b"shared")
        try:
            spark.read.text(
                [marker_path] * spark.sparkContext.defaultParallelism
            ).count()
        except (Py4JJavaError, PySparkException) as error:
            raise RuntimeError(f"{folder} is on one machine only; {hint}") from error
    _verified_shared_folders.add(cache_key)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared scratch directory for reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet so that Spark has accurate size statistics.

    Iterative algorithms need this. A checkpoint inherits its plan's size estimate, each self-join
    squares that estimate, and after a dozen iterations the planner spends minutes multiplying it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, n_keys: int = 1) -> DataFrame:
    """Like :func:`materialize_parquet`, but bucketed by ``key``.

    Windows and aggregations whose keys include ``key`` then need no shuffle. Each input partition
    should hold a single key value, or the write produces many small files. One task reads a whole
    bucket, so pass the key's cardinality as ``n_keys`` if it can exceed the shuffle partitions.
    """
    spark = df.sparkSession
    # Bucketing metadata requires a catalog table. Once resolved, the DataFrame retains it.
    table_name = f"statloom_step_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(_get_bucket_count(spark, n_keys), key)
    try:
        writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "step"))
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def find_distinct_bucket_keys(spark: SparkSession, n_keys: int) -> list[int]:
    """Return ascending ``int`` keys that :func:`materialize_bucketed` hashes to distinct buckets.

    Returns fewer than ``n_keys`` if there aren't enough buckets. Consecutive integers would
    collide in some buckets and leave others empty.
    """
    n_buckets = _get_bucket_count(spark, n_keys)
    candidates = spark.range(n_buckets * _TRIES_PER_BUCKET)
    bucket_id = F.pmod(F.hash(F.col("id").cast("int")), n_buckets)
    return sorted(key for _, key in candidates.groupBy(bucket_id).min("id").collect())[
        :n_keys
    ]


def _get_bucket_count(spark: SparkSession, n_keys: int) -> int:
    target_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_keys)
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
