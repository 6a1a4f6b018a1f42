"""Jobs that keep daily summaries of events on disk and answer from them.

A day that is loaded again replaces its earlier share, and no other day's events are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import active, register
from clickflow.sources.checkpoints import shared_folder
from clickflow.sources.events import device_country
from clickflow.sources.summaries import PART, folder_day, read_parts, replace_parts
from clickflow.sources.tables import read_table

SKETCHES = "brand string, year string, month string, day string, country string, sketch binary"

# Expected-result SQL (DuckDB dialect).
DEVICE_REGISTER_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM event_history WHERE device_id NOT IN ('', 'device_id')
), d AS (
  SELECT *, TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM e
  WHERE regexp_full_match(year || '-' || month || '-' || day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), c AS (
  SELECT brand, device_id, country FROM d WHERE d IS NOT NULL AND country <> '' GROUP BY brand, device_id, country, d
  QUALIFY row_number() OVER (PARTITION BY brand, device_id ORDER BY d DESC, count(*) DESC, country) = 1
), u AS (
  SELECT brand, device_id, user_id FROM d WHERE d IS NOT NULL AND user_id <> '' GROUP BY brand, device_id, user_id, d
  QUALIFY row_number() OVER (PARTITION BY brand, device_id ORDER BY d DESC, count(*) DESC, user_id) = 1
), r AS (
  SELECT brand, device_id, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS active_days
  FROM d WHERE d IS NOT NULL GROUP BY brand, device_id
)
SELECT r.*, c.country, u.user_id FROM r
LEFT JOIN c ON r.device_id = c.device_id AND r.brand IS NOT DISTINCT FROM c.brand
LEFT JOIN u ON r.device_id = u.device_id AND r.brand IS NOT DISTINCT FROM u.brand
"""


def _days(events: DataFrame, days: list[str] | None) -> DataFrame:
    """The loaded days: those named (``YYYY-MM-DD``), or those of the events."""
    if days is None:
        return events.select(folder_day().alias(PART)).distinct()
    return events.sparkSession.createDataFrame([(day,) for day in days], f"{PART} string")


def store_daily_sketches(events: DataFrame, store: str, days: list[str] | None = None) -> None:
    """Store one mergeable summary of devices per brand, day and country for the loaded days.

    ``events`` holds all events of these days.  Name the ``days`` where some may have no events left.
    """
    sketches = active.daily_device_sketches(device_country(events)).withColumn(PART, folder_day())
    replace_parts(sketches, store, _days(events, days))


def monthly_devices(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct devices per brand, country and month, from the stored summaries alone."""
    return active.approx_monthly_active_devices(read_parts(spark, store, SKETCHES))


def approx_monthly_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every day of the events, then estimate each month from the summaries."""
    store = shared_folder(spark, "device-sketches")
    store_daily_sketches(read_table(spark, root, "app_events"), store)
    return monthly_devices(spark, store)


def update_register(events: DataFrame, store: str, days: list[str] | None = None) -> None:
    """Bring the register of devices in ``store`` up to date with the loaded days.

    ``events`` holds all events of these days.  Their shares are replaced first; the register is then
    counted anew from the shares, and swapped in only when it is complete.  After a failure, load the
    same days again.
    """
    spark = events.sparkSession
    replace_parts(register.device_days(events), f"{store}/days", _days(events, days))
    rows = register.device_register(read_parts(spark, f"{store}/days", register.DEVICE_DAY))
    whole = spark.range(1).select(F.lit("all").alias(PART))
    replace_parts(rows.withColumn(PART, F.lit("all")), f"{store}/register", whole)


def read_register(spark: SparkSession, store: str) -> DataFrame:
    """One row per brand and device of all days loaded so far."""
    return read_parts(spark, f"{store}/register", register.REGISTER)


def device_register(spark: SparkSession, root: str) -> DataFrame:
    """The register of devices after loading the earlier years and months, then the newest month."""
    store = shared_folder(spark, "device-register")
    events = read_table(spark, root, "event_history")
    month = F.concat_ws("-", "year", "month")
    newest = events.agg(F.max(month)).first()[0]
    update_register(events.where(month != newest), store)
    update_register(events.where(month == newest), store)
    return read_register(spark, store)
