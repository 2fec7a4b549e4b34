"""I/O for small metadata files on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import re
import uuid

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_latest_numbered_file(spark: SparkSession, folder: str) -> str | None:
    """Return the latest file name from :func:`add_numbered_file`, if any. ``folder`` must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    # The directory keeps growing, so fetch its listing as one string to avoid per-file JVM calls.
    statuses = file_system.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return max(re.findall(r"/([0-9]{10}\.\w+)[,}]", listing), default=None)


def add_numbered_file(spark: SparkSession, folder: str, suffix: str, text: str) -> int:
    """Write ``text`` to the next numbered file in ``folder`` and return its sequence number.

    Object stores don't support appends, so each entry is a separate file. The file is written
    under a hidden name and then renamed, so readers never see a partial write.
    """
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{uuid.uuid4().hex}"
    )
    write_bytes(spark, temp_path.toString(), text.encode(errors="replace"))
    latest_file = get_latest_numbered_file(spark, folder)
    sequence_number = int(latest_file.removesuffix(suffix)) + 1 if latest_file else 1
    _, target_path = _resolve_hadoop_path(
        spark, f"{folder}/{sequence_number:010d}{suffix}"
    )
    if not file_system.rename(temp_path, target_path):
        raise OSError(
            f"could not write {target_path}; is another job writing to the same folder?"
        )
    return sequence_number


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
