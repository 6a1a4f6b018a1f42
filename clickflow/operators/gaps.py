"""Minutes between consecutive events of a device, as a histogram per partition.

A window over all events of a device would hold each device whole in one task, and one
placeholder or bot device can carry a large share of all events.  Instead the events are first
added up per device and minute: gaps within a minute are shorter than a minute, so their number
is all that counts, and a window over a device's minutes finds the gaps between them.  A
device's minutes are bounded by the time its partition spans, not by its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.active import counted_device
from clickflow.schemas import KEYS

# Lower bounds, in minutes, of the gap histogram's buckets; the last bucket is open-ended.
GAP_BOUNDS_MINUTES = [0, 1, 5, 15, 30, 60, 360, 1440]

_MICROS_PER_MINUTE = 60_000_000


def session_gaps(events: DataFrame) -> DataFrame:
    """Per partition: how many gaps between a device's consecutive events fall in each bucket.

    Input: the folder keys, ``device_id`` and ``event_time`` (a timestamp).  Rows without a
    usable device id or without a time are left out.  Output: the folder keys,
    ``from_minutes``, ``to_minutes`` (null for the open last bucket) and ``gaps``; a bucket
    without gaps has no row.  Equal times give gaps of 0 minutes.
    """
    times = events.where(counted_device() & F.col("event_time").isNotNull()).select(
        *KEYS, "device_id", F.unix_micros("event_time").alias("t")
    )
    minute = F.col("t") - F.pmod("t", F.lit(_MICROS_PER_MINUTE))
    minutes = times.groupBy(*KEYS, "device_id", minute.alias("minute")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")
    )
    along = Window.partitionBy(*KEYS, "device_id").orderBy("minute")
    gap = F.col("first") - F.lag("last").over(along)
    lower = F.array(*[F.lit(b) for b in GAP_BOUNDS_MINUTES])
    from_minutes = F.array_max(F.filter(lower, lambda b: F.col("gap") >= b.cast("long") * _MICROS_PER_MINUTE))
    found = minutes.select(*KEYS, "n", gap.alias("gap")).select(
        *KEYS,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("from_minutes"), (F.col("n") - 1).alias("gaps")),
                F.struct(from_minutes.alias("from_minutes"), F.col("gap").isNotNull().cast("long").alias("gaps")),
            )
        ).alias("x"),
    )
    totals = found.where("x.gaps > 0").groupBy(*KEYS, "x.from_minutes").agg(F.sum("x.gaps").alias("gaps"))
    to_minutes = F.array_min(F.filter(lower, lambda b: b > F.col("from_minutes")))
    return totals.select(*KEYS, "from_minutes", to_minutes.alias("to_minutes"), "gaps")
