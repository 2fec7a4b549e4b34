"""Analyses of ``trips (trip_id, started_at, place_id)`` and weather readings.

A reading is ``(reading_id, measured_at, weather)``. It is valid only if it has a timestamp and a
finite value. Ids are not necessarily unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import finite
from statloom.operators.ranking import best_per_group, top_n_per_group
from statloom.operators.time_joins import join_nearest


def with_hourly_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each trip to the mean reading for the same month, day and hour across all years."""
    hourly_weather = (
        _filter_valid_readings(readings)
        .groupBy(_hour_of_year("measured_at").alias("hour"))
        .agg(F.count("*").alias("n_readings"), F.avg("weather").alias("weather"))
    )
    # Safe to broadcast: the aggregate has at most 8,784 rows, one per hour of a leap year.
    return (
        trips.withColumn("hour", _hour_of_year("started_at"))
        .join(F.broadcast(hourly_weather), "hour", "left")
        .select(*trips.columns, "n_readings", "weather")
        .fillna({"n_readings": 0})
    )


def with_nearest_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each trip to the reading nearest its start; break ties by earlier time, then lower id."""
    deduplicated = best_per_group(
        _filter_valid_readings(readings), ["measured_at"], ["reading_id", "weather"]
    )
    matched = join_nearest(trips, deduplicated, [], "started_at", "measured_at")
    return matched.select(*trips.columns, *readings.columns)


def find_pickup_hotspots(trips: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` places with the most pickups in each hour of the day."""
    pickup_counts = (
        trips.dropna(subset=["started_at", "place_id"])
        .groupBy(F.hour("started_at").cast("bigint").alias("hour"), "place_id")
        .agg(F.count("*").alias("n_pickups"))
    )
    hotspots = top_n_per_group(
        pickup_counts, ["hour"], [F.desc("n_pickups"), "place_id"], n
    )
    return hotspots.select("hour", "rank", "place_id", "n_pickups")


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.dropna(subset=["measured_at"]).filter(
        finite(F.col("weather")).isNotNull()
    )


def _hour_of_year(time_col: str) -> Column:
    return (F.month(time_col) * 100 + F.dayofmonth(time_col)) * 100 + F.hour(time_col)
