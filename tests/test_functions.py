"""Column functions: event-time parsing, coordinate reading and classes, the projection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions import coordinate_class, mercator_x, mercator_y, parse_event_time, to_coordinate
from clickflow.sources.events import folder_date

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1709978400", dt.datetime(2024, 3, 9, 10, 0, 0)),
        ("1709978400123", dt.datetime(2024, 3, 9, 10, 0, 0, 123000)),
        ("2024-03-09T12:00:00+02:00", dt.datetime(2024, 3, 9, 10, 0, 0)),
        ("2024-03-09T10:00:00Z", dt.datetime(2024, 3, 9, 10, 0, 0)),
        ("2024-03-09 10:00:00", dt.datetime(2024, 3, 9, 10, 0, 0)),
        ("2024-03-09 10:00:00.250", dt.datetime(2024, 3, 9, 10, 0, 0, 250000)),
        ("2024-03-09T10:00:00.5-01:30", dt.datetime(2024, 3, 9, 11, 30, 0, 500000)),
        ("undefined", None),
        ("NaN-NaN-NaN", None),
        ("0000-00-00 00:00:00", None),
        ("09/03/2024 10:00", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d string").select(parse_event_time("d").alias("t"))
    got = df.first()["t"]
    assert got == expected


def test_parse_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-09 10:00:00",)], "d string")
        got = df.select(F.unix_seconds(parse_event_time("d")).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1709978400


@pytest.mark.parametrize(
    "text, expected",
    [("28.5", 28.5), (" -26.19 ", -26.19), ("0", 0.0), ("+5", 5.0), (".5", 0.5), ("unknown", None),
     ("28,5", None), ("", None), ("null", None), ("1e5", None), (None, None)],
)
def test_to_coordinate(spark, text, expected):
    got = spark.createDataFrame([(text,)], "c string").select(to_coordinate("c").alias("v")).first()["v"]
    assert got == expected


def test_to_coordinate_nan(spark):
    got = spark.createDataFrame([("NaN",)], "c string").select(to_coordinate("c").alias("v")).first()["v"]
    assert got != got


@pytest.mark.parametrize(
    "lon, lat, cls",
    [(None, "1", "missing"), ("  ", "1", "missing"), ("unknown", "1", "unreadable"), ("NaN", "1", "unreadable"),
     ("28,5", "1", "unreadable"), ("200", "1", "out_of_range"), ("1", "-91", "out_of_range"),
     ("0", "0", "zero_point"), ("0.0", " 0 ", "zero_point"), ("28.1", "-26.2", "usable"), ("0", "5", "usable")],
)
def test_coordinate_class(spark, lon, lat, cls):
    df = spark.createDataFrame([(lon, lat)], "lo string, la string")
    assert df.select(coordinate_class("lo", "la").alias("c")).first()["c"] == cls


@pytest.mark.parametrize(
    "lon, lat, x, y",
    [(15, -35, 0, 0), (35, -20, 2223897, 1888734), (28.034088, -26.195246, 1449324, 1139321),
     (18.4233, -33.918861, 380653, 145806)],
)
def test_mercator_control_points(spark, lon, lat, x, y):
    df = spark.createDataFrame([(float(lon), float(lat))], "lo double, la double")
    r = df.select(mercator_x("lo", 15.0).alias("x"), mercator_y("la", -35.0).alias("y")).first()
    assert round(r["x"]) == x and round(r["y"]) == y


@pytest.mark.parametrize(
    "year, month, day, expected",
    [
        ("2024", "02", "29", dt.date(2024, 2, 29)),
        ("2024", "1", "9", dt.date(2024, 1, 9)),
        ("2023", "02", "29", None),
        ("2024", "04", "31", None),
        ("2024", "03", "32", None),
        ("2024", "03", "00", None),
        ("2024", "13", "01", None),
        ("x", "01", "01", None),
        (None, "01", "01", None),
    ],
)
def test_folder_date_is_null_for_impossible_days(spark, year, month, day, expected):
    df = spark.createDataFrame([(year, month, day)], "year string, month string, day string")
    assert df.select(folder_date().alias("d")).first()["d"] == expected
