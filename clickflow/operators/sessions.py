"""Visits: a device's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.identities import real_device


def device_sessions(details: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Per brand and device, its sessions: ``session_start``, ``session_end`` and ``events``.

    A session ends before a pause of more than ``pause_minutes``, whatever the folder or day.  Detail
    rows that are equal in all columns count once; rows without event time or real device don't count.

    Events are first added up per span of that length, as no pause inside one can end a session.  So
    even the busiest device has only a few rows for each hour when its sessions are put together.
    """
    pause = pause_minutes * 60_000_000
    rows = details.where(real_device() & F.col("event_time").isNotNull()).distinct()
    times = rows.select("brand", "device_id", F.unix_micros("event_time").alias("t"))
    spans = times.groupBy("brand", "device_id", F.floor(F.col("t") / pause).alias("span")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("brand", "device_id").orderBy("span")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    numbered = spans.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(order))
    return numbered.groupBy("brand", "device_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"), F.sum("n").alias("events")
    ).drop("session")
