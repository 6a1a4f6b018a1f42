"""Active-device queries over the ``app_events`` table.

Each function reads only the nested fields it needs (``meta.session_long``, ``params.cc``,
``params.user_id``) plus the folder keys; Parquet nested-schema pruning keeps the rest of
the row unread.  A ``spec`` narrows the partitions and becomes a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import parse_event_time
from clickflow.operators import active, gaps
from clickflow.operators.gaps import GAP_BOUNDS_MINUTES
from clickflow.operators.filters import partition_filter
from clickflow.schemas import KEYS
from clickflow.sources.events import device_country
from clickflow.plans.extracts import EVENT_TIME_SQL
from clickflow.sources.tables import read_table
from clickflow.spec import SpecLike

EVENTS_TABLE = "app_events"

# Expected-result SQL (DuckDB dialect) for the per-partition DAU; the other DAU variants differ only
# in their grouping.
DAU_BY_COUNTRY_SQL = """
SELECT brand, tracker, channel, year, month, day, params.cc AS country,
       count(DISTINCT meta.session_long) AS customer_count
FROM app_events
WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
  AND params.cc IS NOT NULL AND params.cc <> ''
GROUP BY ALL
"""

DAU_BY_COUNTRY_DAY_SQL = """
SELECT brand, year, month, day, params.cc AS country,
       count(DISTINCT meta.session_long) AS customer_count
FROM app_events
WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
  AND params.cc IS NOT NULL AND params.cc <> ''
GROUP BY ALL
"""

MONTHLY_ACTIVE_DEVICES_SQL = """
SELECT brand, year, month, params.cc AS country,
       count(DISTINCT meta.session_long) AS active_devices
FROM app_events
WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
  AND params.cc IS NOT NULL AND params.cc <> ''
GROUP BY ALL
"""

DEVICE_COUNTRY_OVERLAP_SQL = """
WITH per_device AS (
  SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id,
         count(DISTINCT params.cc) AS n
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
    AND params.cc IS NOT NULL AND params.cc <> ''
  GROUP BY ALL
)
SELECT brand, tracker, channel, year, month, day, count(*) AS devices,
       CAST(sum(n) AS BIGINT) AS country_rows,
       count(*) FILTER (WHERE n >= 2) AS multi_country_devices
FROM per_device GROUP BY ALL
"""

NEW_DEVICES_BY_DAY_SQL = """
WITH days AS (
  SELECT DISTINCT brand, year, month, day, meta.session_long AS device_id,
         make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
), firsts AS (
  SELECT brand, device_id, min(d) AS first_d FROM days GROUP BY ALL
)
SELECT days.brand, year, month, day, count(*) AS active_devices,
       count(*) FILTER (WHERE d = first_d) AS new_devices
FROM days JOIN firsts USING (brand, device_id)
GROUP BY days.brand, year, month, day
"""

ROLLING_ACTIVE_DEVICES_SQL = """
WITH daily AS (
  SELECT DISTINCT brand, params.cc AS country, meta.session_long AS device_id,
         make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
    AND params.cc IS NOT NULL AND params.cc <> ''
), bounds AS (
  SELECT max(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS last_d
  FROM app_events
), spread AS (
  SELECT brand, country, device_id, CAST(d + CAST(k AS INTEGER) AS DATE) AS w
  FROM daily, range(7) t(k), bounds
  WHERE d + CAST(k AS INTEGER) <= last_d
)
SELECT brand, country, strftime(w, '%Y') AS year, strftime(w, '%m') AS month,
       strftime(w, '%d') AS day, count(DISTINCT device_id) AS active_7d
FROM spread GROUP BY brand, country, w
"""

USER_DEVICE_LINKS_SQL = """
SELECT brand, params.user_id AS user_id, count(DISTINCT meta.session_long) AS devices,
       count(*) AS events,
       min(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS first_day,
       max(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS last_day
FROM app_events
WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
  AND params.user_id IS NOT NULL AND params.user_id <> ''
GROUP BY ALL
"""

HEAVIEST_DEVICES_SQL = """
WITH per_device AS (
  SELECT meta.session_long AS device_id, count(*) AS events,
         count(DISTINCT (brand, tracker, channel, year, month, day)) AS partitions,
         count(DISTINCT CASE WHEN params.cc <> '' THEN params.cc END) AS countries
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id ASC) AS INT) AS rank,
       device_id, events, partitions, countries
FROM per_device
ORDER BY events DESC, device_id ASC
LIMIT 10
"""


WEEKLY_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT brand, params.cc AS country, meta.session_long AS device_id,
         CAST(date_trunc('week', make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS DATE)
           AS week_start
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
    AND params.cc IS NOT NULL AND params.cc <> ''
), bounds AS (
  SELECT max(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS last_d FROM app_events
)
SELECT a.brand, a.country, a.week_start, count(*) AS active_devices,
       count(b.device_id) AS retained_devices, count(b.device_id) / count(*) AS retention
FROM w a LEFT JOIN w b ON a.brand = b.brand AND a.country = b.country AND a.device_id = b.device_id
  AND b.week_start = a.week_start + 7, bounds
WHERE a.week_start + 13 <= last_d
GROUP BY a.brand, a.country, a.week_start
"""


DAU_CHANGE_BY_DAY_SQL = """
WITH dated AS (
  SELECT brand, params.cc AS country, meta.session_long AS device_id,
         make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d
  FROM app_events
), daily AS (
  SELECT brand, country, d, count(DISTINCT device_id) AS active_devices
  FROM dated
  WHERE device_id IS NOT NULL AND device_id NOT IN ('', 'device_id')
    AND country IS NOT NULL AND country <> ''
  GROUP BY ALL
), brand_last AS (
  SELECT brand, max(d) AS last_d FROM dated GROUP BY brand
), calendar AS (
  SELECT s.brand, s.country, CAST(unnest(generate_series(s.first_d, b.last_d, INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT brand, country, min(d) AS first_d FROM daily GROUP BY ALL) s JOIN brand_last b USING (brand)
), lagged AS (
  SELECT c.brand, c.country, c.d, coalesce(daily.active_devices, 0) AS active_devices,
         lag(coalesce(daily.active_devices, 0)) OVER (PARTITION BY c.brand, c.country ORDER BY c.d)
           AS previous_devices
  FROM calendar c LEFT JOIN daily USING (brand, country, d)
)
SELECT brand, country, d AS date, active_devices, previous_devices,
       active_devices - previous_devices AS change,
       CASE WHEN previous_devices > 0 THEN (active_devices - previous_devices) / previous_devices END
         AS change_ratio,
       CAST(row_number() OVER (PARTITION BY brand, country
                               ORDER BY abs(active_devices - previous_devices) DESC NULLS LAST, d) AS INT)
         AS move_rank
FROM lagged
"""

SESSION_GAPS_SQL = f"""
WITH e AS (
  SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id,
         epoch_us({EVENT_TIME_SQL}) AS t
  FROM app_events
  WHERE meta.session_long IS NOT NULL AND meta.session_long NOT IN ('', 'device_id')
), g AS (
  SELECT brand, tracker, channel, year, month, day,
         t - lag(t) OVER (PARTITION BY brand, tracker, channel, year, month, day, device_id ORDER BY t) AS gap
  FROM e WHERE t IS NOT NULL
), b AS (
  SELECT brand, tracker, channel, year, month, day,
         {" + ".join(f"CAST(gap >= {m * 60_000_000} AS INT)" for m in GAP_BOUNDS_MINUTES)} AS bucket
  FROM g WHERE gap IS NOT NULL
)
SELECT brand, tracker, channel, year, month, day,
       CAST({GAP_BOUNDS_MINUTES}[bucket] AS INT) AS from_minutes,
       CAST(({GAP_BOUNDS_MINUTES[1:]} || [NULL])[bucket] AS INT) AS to_minutes,
       count(*) AS gaps
FROM b GROUP BY ALL
"""

def _device_country(spark: SparkSession, root: str) -> DataFrame:
    return device_country(read_table(spark, root, EVENTS_TABLE))


def dau_by_country(spark: SparkSession, root: str, spec: SpecLike | None = None) -> DataFrame:
    """Exact distinct devices per partition and country, for the partitions a spec selects."""
    events = partition_filter(read_table(spark, root, EVENTS_TABLE), spec)
    return active.dau_by_country(device_country(events))


def dau_all_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The per-partition DAU of every partition of the event history, in one aggregation."""
    return active.dau_by_country(_device_country(spark, root))


def approx_dau_by_country(spark: SparkSession, root: str, spec: SpecLike | None = None) -> DataFrame:
    """HyperLogLog estimate of the per-partition DAU; the set of rows is exact."""
    events = partition_filter(read_table(spark, root, EVENTS_TABLE), spec)
    return active.approx_dau_by_country(device_country(events))


def dau_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per brand, folder day and country over all trackers and channels."""
    return active.dau_by_country_day(_device_country(spark, root))


def monthly_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per brand, folder month and country."""
    return active.monthly_active_devices(_device_country(spark, root))


def rolling_active_devices(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Distinct devices per brand and country over the seven folder days ending on each day."""
    return active.rolling_active_devices(_device_country(spark, root), days=days)


def new_devices_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and folder day: active devices and devices seen for the first time."""
    return active.new_devices_by_day(_device_country(spark, root))


def device_country_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: devices, (device, country) pairs and devices in several countries."""
    return active.device_country_overlap(_device_country(spark, root))


def heaviest_devices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` device ids with the most events over the whole history."""
    return active.heaviest_devices(_device_country(spark, root), k=k)


def user_device_links(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and logged-in user: devices used, events and the first and last folder day."""
    events = read_table(spark, root, EVENTS_TABLE)
    rows = events.select(
        *KEYS,
        F.col("meta.session_long").alias("device_id"),
        F.col("params.user_id").alias("user_id"),
    )
    return active.user_device_links(rows)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, country and week: devices active again the following week."""
    return active.weekly_retention(_device_country(spark, root))


def dau_change_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, country and day: active devices, the change from the day before, and the
    days that moved most, to flag tracker outages and spikes."""
    return active.dau_change_by_day(_device_country(spark, root))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: a histogram of the minutes between consecutive events of a device, to
    size sessions and spot bursty trackers."""
    events = read_table(spark, root, EVENTS_TABLE).select(
        *KEYS,
        F.col("meta.session_long").alias("device_id"),
        parse_event_time(F.col("meta.date")).alias("event_time"),
    )
    return gaps.session_gaps(events)


MONTHLY_CHURN_SQL = """
WITH dated AS (
  SELECT *, TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM event_history
), m AS (
  SELECT DISTINCT brand, country, device_id, CAST(date_trunc('month', d) AS DATE) AS start FROM dated
  WHERE d IS NOT NULL AND device_id NOT IN ('', 'device_id') AND country <> ''
)
SELECT a.brand, a.country, strftime(a.start, '%Y') AS year, strftime(a.start, '%m') AS month,
       count(*) AS active_devices, count(*) - count(b.device_id) AS churned_devices
FROM m a LEFT JOIN m b ON a.brand = b.brand AND a.country = b.country AND a.device_id = b.device_id
  AND b.start = a.start + INTERVAL 1 MONTH
WHERE last_day(a.start + INTERVAL 1 MONTH) <= (SELECT max(d) FROM dated)
GROUP BY ALL
"""


def monthly_churn(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per brand, country and month, and how many are gone the next month."""
    return active.monthly_churn(read_table(spark, root, "event_history"))
