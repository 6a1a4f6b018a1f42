"""One row per device: when it was active, and its latest country and user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schemas import KEYS, PLACEHOLDER_DEVICE_IDS
from clickflow.sources.events import folder_date
from clickflow.sources.summaries import PART, folder_day

DEVICE_DAY = "brand string, device_id string, active_day date, country string, user_id string"
REGISTER = "brand string, device_id string, first_day date, last_day date, active_days bigint, country string, user_id string"


def device_days(events: DataFrame) -> DataFrame:
    """Each device's share of a folder day, over all trackers and channels: its main country and user.

    ``events`` has device_id, event_time, country, user_id and the folder keys.  Rows equal in all of
    them count once.  The main value is the one in most rows, then the smallest; missing and empty
    ones don't count.  Folder keys that name no real day, and rows without a device, give nothing.
    """
    day = folder_date()
    rows = events.where(F.col("device_id").isNotNull() & ~F.col("device_id").isin(*PLACEHOLDER_DEVICE_IDS) & (day.cast("string") == folder_day()))
    # A real day stands for its three folder keys, so that they need not be shuffled as texts.
    others = [k for k in KEYS if k not in ("year", "month", "day")]
    rows = rows.select("device_id", "event_time", "country", "user_id", *others, day.alias("active_day")).distinct()
    keys = ["brand", "device_id", "active_day"]
    values = rows.select(*keys, F.posexplode(F.array("country", "user_id")).alias("kind", "value"))
    # Missing users don't count; a device's day stays known by its country rows, missing or not.
    values = values.where((F.col("kind") == 0) | (F.col("value") != ""))
    # Counted by value first, so that an id which many users share makes no large group.
    counted = values.groupBy(*keys, "kind", "value").agg(F.count("*").alias("rows"))

    def main(kind: int) -> Column:
        return F.min(F.when((F.col("kind") == kind) & (F.col("value") != ""), F.struct(-F.col("rows"), "value")))["value"]

    days = counted.groupBy(*keys).agg(main(0).alias("country"), main(1).alias("user_id"))
    return days.withColumn(PART, F.col("active_day").cast("string"))


def device_register(days: DataFrame) -> DataFrame:
    """The register of all devices from their shares of each day."""

    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("active_day", name)))[name].alias(name)

    return days.groupBy("brand", "device_id").agg(
        F.min("active_day").alias("first_day"), F.max("active_day").alias("last_day"), F.count("*").alias("active_days"), latest("country"), latest("user_id")
    )
