"""Edge cases of typing and the batch cleaning rules, one change from a valid trip at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.operators.trips import clean_trips, cleaning_funnel, type_trips
from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS

# A made-up valid trip; each test changes one thing.
BASE = {
    "vendor_id": "VTS", "pickup_datetime": "2024-01-05 08:00:00",
    "dropoff_datetime": "2024-01-05 08:12:30", "passenger_count": "2", "trip_distance": "3.4",
    "pickup_longitude": "-73.98", "pickup_latitude": "40.75", "rate_code": "1",
    "store_and_fwd_flag": "N", "dropoff_longitude": "-73.95", "dropoff_latitude": "40.70",
    "payment_type": "CRD", "fare_amount": "12.5", "surcharge": "0.5", "mta_tax": "0.5",
    "tip_amount": "2", "tolls_amount": "0", "total_amount": "15.5",
}


def trip(**changes):
    row = dict(BASE, **changes)
    return tuple(row[c] for c in TRIP_COLUMNS)


def cleaned(spark, *rows):
    raw = spark.createDataFrame(list(rows), RAW_TRIP_SCHEMA)
    return clean_trips(type_trips(raw)).collect()


def test_valid_trip_is_kept_with_hour_and_minutes(spark):
    [r] = cleaned(spark, trip())
    assert (r.pick_up_hour, r.passenger_count, r.time_delta) == (8, 2, 12.5)


def test_all_null_row_is_dropped(spark):
    assert cleaned(spark, tuple([None] * 18)) == []


@pytest.mark.parametrize("count,expected", [(None, 1), ("0", 0), (" 3 ", 3)])
def test_passenger_default(spark, count, expected):
    [r] = cleaned(spark, trip(passenger_count=count))
    assert r.passenger_count == expected


@pytest.mark.parametrize("change", [
    {"pickup_latitude": "40.0"}, {"pickup_latitude": "41"}, {"pickup_longitude": "-74.0"},
    {"pickup_longitude": "-73"}, {"pickup_latitude": "0", "pickup_longitude": "0"},
    {"pickup_latitude": "NaN"}, {"pickup_latitude": "None"}, {"pickup_latitude": "NULL"},
    {"dropoff_latitude": "42.1"}, {"dropoff_latitude": None},
    {"dropoff_datetime": "2024-01-05 08:01:00"}, {"dropoff_datetime": "2024-01-05 08:00:00"},
    {"dropoff_datetime": "2024-01-05 07:59:00"},
    {"pickup_datetime": "2024-01-05T08:00:00"}, {"pickup_datetime": "01/05/2024 08:00"},
    {"pickup_datetime": "2024-01-05 24:00:00"}, {"pickup_datetime": "2024-02-30 08:00:00"},
])
def test_rule_drops(spark, change):
    assert cleaned(spark, trip(**change)) == []


def test_sixty_one_seconds_keeps_float_minutes(spark):
    [r] = cleaned(spark, trip(dropoff_datetime="2024-01-05 08:01:01"))
    assert r.time_delta == 1.0166666507720947


def test_midnight_and_clock_change(spark):
    rows = cleaned(spark,
                   trip(pickup_datetime="2024-01-05 23:55:00", dropoff_datetime="2024-01-06 00:10:00"),
                   trip(pickup_datetime="2013-03-10 01:55:00", dropoff_datetime="2013-03-10 03:05:00"))
    assert sorted((r.pick_up_hour, r.time_delta) for r in rows) == [(1, 70.0), (23, 15.0)]


def test_distance_missing_is_kept_and_repeats_stay(spark):
    assert len(cleaned(spark, trip(trip_distance=None), trip(trip_distance=None))) == 2


def test_typing_rules(spark):
    raw = spark.createDataFrame([trip(pickup_longitude="-73.977602000000005", fare_amount="2.675",
                                      total_amount="1e2", vendor_id=" qtx ", passenger_count="1.0",
                                      surcharge="123456789.5", pickup_datetime=" 2013-03-10 02:30:00 ")],
                                RAW_TRIP_SCHEMA)
    [r] = type_trips(raw).collect()
    assert r.pickup_longitude == -73.977602
    assert str(r.fare_amount) == "2.68" and str(r.total_amount) == "100.00"
    assert r.surcharge is None and r.passenger_count is None
    assert r.vendor_id == "qtx"
    assert r.pickup_datetime == dt.datetime(2013, 3, 10, 2, 30)


def test_funnel_never_grows_and_ends_at_clean_count(spark):
    raw = spark.createDataFrame([trip(), trip(), tuple([None] * 18), trip(pickup_latitude="40"),
                                 trip(dropoff_latitude="39"), trip(dropoff_datetime="2024-01-05 08:01:00")],
                                RAW_TRIP_SCHEMA)
    counts = [r.rows for r in cleaning_funnel(type_trips(raw)).orderBy("step").collect()]
    assert counts == [6, 5, 4, 3, 2]


def test_durations_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        [r] = cleaned(spark, trip(pickup_datetime="2013-03-10 01:55:00",
                                  dropoff_datetime="2013-03-10 03:05:00"))
        assert r.time_delta == 70.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
