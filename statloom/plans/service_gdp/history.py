"""Track changes to indicator values and code labels across payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.sequences import (
    BLOCK,
    count_blocks,
    scan_blocks,
    partition_into_sorted_blocks,
)
from statloom.plans.service_gdp.decode import PAYLOAD_VERSION_COLUMNS
from statloom.sources.scratch import materialize_bucketed, checkpointed

SERIES_KEY = ("indicator", "code", "year")


def get_latest_values(values: DataFrame) -> DataFrame:
    """Return the latest observation and first-seen time for each indicator, code and year.

    Null values count as observations. Duplicate rows don't affect the result.
    """
    return _get_latest_observations(
        values.withColumn("first_seen_at", F.col("fetched_at"))
    )


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two results of :func:`get_latest_values`; the merge is commutative."""
    return _get_latest_observations(stored.unionByName(batch))


def build_revision_history(values: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key, collapsing consecutive equal values into one row.

    Keys are few and their payload counts keep growing, so each key is split across tasks.
    """
    # The struct distinguishes "the previous value was null" from "there is no previous value".
    observation = F.struct("value")
    # Partitioning into blocks reads the rows several times; a checkpoint is cheaper than re-decoding.
    blocks = partition_into_sorted_blocks(
        checkpointed(values.drop("run_id")), [*SERIES_KEY, *PAYLOAD_VERSION_COLUMNS]
    )
    with_previous = scan_blocks(
        blocks.drop("payload_id"),
        SERIES_KEY,
        preceding={"previous": observation},
        remaining={"n_later": F.lit(1)},
    )
    changes = with_previous.filter(~observation.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    versions = scan_blocks(
        materialize_bucketed(changes, BLOCK, count_blocks(blocks)),
        SERIES_KEY,
        totals={"version": F.lit(1)},
        following={"next": F.struct("fetched_at", "n_later")},
    )
    return versions.select(
        *SERIES_KEY,
        "version",
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.col("n_later") - F.coalesce("next.n_later", F.lit(-1))).alias("n_payloads"),
    )


def get_current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label per endpoint and code, with payload and distinct label counts."""
    label_stats = labels.groupBy("endpoint", "code", "label").agg(
        F.max(F.struct(*PAYLOAD_VERSION_COLUMNS)).alias("newest"),
        F.count("*").alias("n_payloads"),
    )
    return label_stats.groupBy("endpoint", "code").agg(
        F.max_by("label", "newest").alias("label"),
        F.max("newest.fetched_at").alias("last_seen_at"),
        F.sum("n_payloads").alias("n_payloads"),
        F.count("label").alias("n_labels"),
    )


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    latest = observations.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(*PAYLOAD_VERSION_COLUMNS, "value")).alias("newest"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    return latest.select(
        *SERIES_KEY,
        "newest.value",
        "newest.payload_id",
        "newest.fetched_at",
        "first_seen_at",
    )
