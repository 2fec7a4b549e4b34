"""As-of joins on the latest or the nearest timestamp.

A join on ``<=`` would compare every row with every reading for its key. Instead, the readings are
unioned with the distinct lookup times and scanned in time order to find the adjacent readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.sequences import scan_groups
from statloom.sources.scratch import materialize_parquet


def join_latest(
    rows: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    reading_time: str,
) -> DataFrame:
    """Left-join each row to the latest reading with the same keys at or before the row's time.

    ``readings`` must be unique by keys and time. Unmatched rows get nulls.
    """
    adjacent = _with_adjacent_readings(
        rows, readings, keys, time, reading_time, look_ahead=False
    )
    return rows.join(adjacent.select(*keys, time, "earlier.*"), [*keys, time], "left")


def join_nearest(
    rows: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    reading_time: str,
) -> DataFrame:
    """Like :func:`join_latest`, but match a later reading if it is strictly nearer."""
    adjacent = _with_adjacent_readings(
        rows, readings, keys, time, reading_time, look_ahead=True
    )
    earlier, later = F.col("earlier"), F.col("later")
    later_is_nearer = (
        later[reading_time] - F.col(time) < F.col(time) - earlier[reading_time]
    )
    nearest = F.when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    matches = adjacent.withColumn("nearest", nearest).select(*keys, time, "nearest.*")
    return rows.join(matches, [*keys, time], "left")


def _with_adjacent_readings(
    rows: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    reading_time: str,
    look_ahead: bool,
) -> DataFrame:
    lookup_times = rows.select(*keys, time).distinct()
    reading_structs = readings.select(
        *keys,
        F.col(reading_time).alias(time),
        F.struct(*(name for name in readings.columns if name not in keys)).alias(
            "reading"
        ),
    )
    timeline = reading_structs.unionByName(
        lookup_times, allowMissingColumns=True
    ).dropna(subset=[*keys, time])
    reading = F.col("reading")
    # The scan reads the timeline several times; materializing it is cheaper than recomputing it.
    scanned = scan_groups(
        materialize_parquet(timeline),
        keys,
        [time, reading.isNull()],
        preceding={"earlier": reading},
        following={"later": reading} if look_ahead else {},
    )
    return scanned.filter(reading.isNull())
