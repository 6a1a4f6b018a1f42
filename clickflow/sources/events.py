"""Flat extracts of nested events.

Both extracts work on any DataFrame holding the nested ``meta`` and ``params`` structs plus
the six folder keys: the columnar ``app_events`` table, or landing JSON parsed by
:mod:`clickflow.sources.landing`.  A null struct gives null fields; rows, nulls and repeats
are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.coords import to_coordinate
from clickflow.functions.time import parse_event_time
from clickflow.schemas import KEYS


def _keys() -> list[Column]:
    return [F.col(k) for k in KEYS]


def event_extract(events: DataFrame) -> DataFrame:
    """Folder keys, ``device_id``, raw ``event_time`` text and ``country``."""
    return events.select(
        *_keys(),
        F.col("meta.session_long").alias("device_id"),
        F.col("meta.date").alias("event_time"),
        F.col("params.cc").alias("country"),
    )


def detail_extract(events: DataFrame) -> DataFrame:
    """Folder keys, device, parsed UTC ``event_time``, country, coordinate text and user id."""
    return events.select(
        *_keys(),
        F.col("meta.session_long").alias("device_id"),
        parse_event_time(F.col("meta.date")).alias("event_time"),
        F.col("params.cc").alias("country"),
        F.col("params.long").alias("longitude"),
        F.col("params.lat").alias("latitude"),
        F.col("params.user_id").alias("user_id"),
    )


def typed_details(details: DataFrame) -> DataFrame:
    """Detail rows with ``longitude`` and ``latitude`` read as doubles (see ``to_coordinate``)."""
    return details.withColumns(
        {"longitude": to_coordinate("longitude"), "latitude": to_coordinate("latitude")}
    )


def device_country(events: DataFrame) -> DataFrame:
    """Folder keys, ``device_id`` and ``country`` only: the input of every active-device count."""
    return events.select(
        *_keys(),
        F.col("meta.session_long").alias("device_id"),
        F.col("params.cc").alias("country"),
    )


def folder_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The folder's day as a DATE (null where the keys do not name a real day).

    ``make_date`` raises on an impossible date under ANSI mode, so the year, month and day
    are checked first and the date is built only where they name a real day.
    """
    y, m, d = (F.col(c).try_cast("int") for c in (year, month, day))
    days_in_month = F.when(
        y.between(1, 9999) & m.between(1, 12), F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    )
    return F.when(d.between(1, days_in_month), F.make_date(y, m, d))
