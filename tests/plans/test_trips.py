from datetime import datetime

import pytest

from statloom.plans.mobility import trips
from tests.samples import make_timestamp
from tests.support import create_df, rows

TRIP_SCHEMA = "trip_id BIGINT, started_at TIMESTAMP_NTZ, place_id BIGINT"
READING_SCHEMA = "reading_id BIGINT, measured_at TIMESTAMP_NTZ, weather DOUBLE"


@pytest.fixture
def some_trips(spark):
    return create_df(
        spark,
        TRIP_SCHEMA,
        [
            (1, make_timestamp(0.01)),
            (1, make_timestamp(0.01)),
            (2, make_timestamp(1)),
            (3, make_timestamp(90)),
            (4, None),
        ],
    )


@pytest.fixture
def readings(spark):
    valid_rows = [
        (7, make_timestamp(0), 4.0),
        (7, make_timestamp(0), 1.0),
        (8, make_timestamp(0), 0.0),
        (5, make_timestamp(2), 9.0),
    ]
    invalid_rows = [
        (1, make_timestamp(0), float("nan")),
        (2, make_timestamp(1), None),
        (3, None, 1.0),
    ]
    return create_df(
        spark,
        READING_SCHEMA,
        [*valid_rows, *invalid_rows, (9, datetime(2020, 1, 1, 0, 59), 3.0)],
    )


def test_hourly_weather_ignores_year(some_trips, readings):
    matched_df = trips.with_hourly_weather(some_trips, readings)
    actual = rows(matched_df, "trip_id", "n_readings", "weather")
    assert actual == [
        (1, 4, 2.0),
        (1, 4, 2.0),
        (2, 0, None),
        (3, 0, None),
        (4, 0, None),
    ]


def test_nearest_weather_breaks_ties_by_earliest_time_then_lowest_id_and_value(
    some_trips, readings
):
    matched_df = trips.with_nearest_weather(some_trips, readings)
    actual = rows(matched_df, "trip_id", "reading_id", "weather")
    assert actual == [
        (1, 7, 1.0),
        (1, 7, 1.0),
        (2, 7, 1.0),
        (3, 5, 9.0),
        (4, None, None),
    ]


def test_hotspots_aggregate_pickups_across_days(spark):
    pickups = [
        (0, make_timestamp(day), place_id)
        for day, place_id in enumerate([9, 9, 5, 4, None, None, None])
    ]
    hotspots_df = trips.find_pickup_hotspots(
        create_df(spark, TRIP_SCHEMA, [*pickups, (0, None, 1)]), n=2
    )
    assert rows(hotspots_df) == [(0, 1, 9, 2), (0, 2, 4, 1)]
