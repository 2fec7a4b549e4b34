"""Text logs that record the start, end or failure of each job stage.

Events have the format ``2025-Mar-07-14-05-09, [EXTRACT] Started``. A failure is followed by a
tab-indented line with the error message. ``statloom.plans.stage_logs`` parses logs into tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.sequences import scan_groups
from statloom.sources import files
from statloom.sources.landed_files import file_folder, file_position
from statloom.sources.warehouse import Warehouse

STAGES = EXTRACT, TRANSFORM, LOAD = "EXTRACT", "TRANSFORM", "LOAD"
STATUSES = STARTED, ENDED, FAILED = "Started", "Ended", "Failed"

# Hard-coded so that log timestamps are independent of the system locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


class StageLog:
    """A job's log, stored as numbered files in ``<warehouse>/logs/<job>``, with UTC timestamps."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/logs/{job_name}"

    @contextmanager
    def stage(self, stage: str) -> Iterator[None]:
        """Log a block's start and its completion or failure. Exceptions are re-raised."""
        self._append(stage, STARTED)
        with self.failures(stage):
            yield
        self._append(stage, ENDED)

    @contextmanager
    def failures(self, stage: str) -> Iterator[None]:
        """Log only failures in a block, for work that runs after a stage has ended."""
        try:
            yield
        except Exception as error:
            message_lines = str(error).strip().splitlines() or [type(error).__name__]
            self._append(stage, FAILED, f"\t{message_lines[0]}\n")
            raise

    def _append(self, stage: str, status: str, detail: str = "") -> None:
        now = datetime.now(timezone.utc)
        event = (
            f"{now:%Y}-{MONTHS[now.month - 1]}-{now:%d-%H-%M-%S}, [{stage}] {status}\n"
        )
        files.add_numbered_file(self.spark, self.folder, ".log", event + detail)


def read_log_lines(
    spark: SparkSession, path: str, by_folder: bool = False
) -> DataFrame:
    """Read the text files under ``path`` as ``(log_name, line_no, line)``, numbered from 1.

    Each file is one log, and large files are split across tasks. With ``by_folder``, the files in
    each directory form one log, ordered by file name, matching the :class:`StageLog` layout.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        (file_folder() if by_folder else F.col("_metadata.file_path")).alias(
            "log_name"
        ),
        file_position().alias("position"),
        F.col("value").alias("line"),
    )
    numbered_lines = scan_groups(
        lines, ["log_name"], ["position"], totals={"line_no": F.lit(1)}
    )
    return numbered_lines.select("log_name", "line_no", "line")
