"""Who the audience is: customers, profiles, cities and visits, over whole event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import active, geo, identities, sessions
from clickflow.plans.extracts import DETAIL_COLUMNS_SQL
from clickflow.sources import landing
from clickflow.sources.events import detail_extract
from clickflow.sources.tables import read_table

# Expected-result SQL (DuckDB dialect).
AUDIENCE_PROFILE_SQL = """
SELECT brand, params.cc AS country,
       ['both', 'user_type', 'language', 'total'][1 + grouping(params.extra.user_type, params.extra.language)] AS level,
       params.extra.user_type AS user_type, params.extra.language AS language,
       count(DISTINCT meta.session_long) AS devices
FROM app_events
WHERE meta.session_long NOT IN ('', 'device_id') AND params.cc <> ''
GROUP BY GROUPING SETS (
  (brand, params.cc, params.extra.user_type, params.extra.language),
  (brand, params.cc, params.extra.user_type), (brand, params.cc, params.extra.language), (brand, params.cc))
"""

DEVICE_SESSIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT {DETAIL_COLUMNS_SQL} FROM app_events
), e AS (
  SELECT *, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS pause FROM d
  WHERE event_time IS NOT NULL AND device_id <> 'device_id' AND regexp_matches(device_id, '[^0 -]')
  WINDOW w AS (PARTITION BY brand, device_id ORDER BY event_time)
), s AS (
  SELECT *, sum(CAST(coalesce(pause, true) AS INT)) OVER
    (PARTITION BY brand, device_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM e
)
SELECT brand, device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM s GROUP BY brand, device_id, session
"""

DAU_REVISIONS_SQL = """
WITH j AS (
  SELECT source_path, arrived_at, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS j
  FROM event_lines
), f AS (
  SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
         split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
         split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
         j ->> '$.params.cc' AS country, j ->> '$.meta.session_long' AS device_id, min(arrived_at) AS arrived_at
  FROM j WHERE j ->> '$.meta.session_long' NOT IN ('', 'device_id') AND j ->> '$.params.cc' <> ''
  GROUP BY ALL
), n AS (
  SELECT * EXCLUDE (device_id), count(*) AS added FROM f GROUP BY ALL
)
SELECT brand, tracker, channel, year, month, day, country, arrived_at,
       CAST(sum(added) OVER (PARTITION BY brand, tracker, channel, year, month, day, country ORDER BY arrived_at) AS BIGINT)
         AS customer_count, added
FROM n
"""


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The customer behind every device and user id of the event history."""
    return identities.customer_identities(read_table(spark, root, "event_history"))


def audience_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per market by user type and language, with subtotals."""
    events = read_table(spark, root, "app_events").select(
        "brand", F.col("meta.session_long").alias("device_id"), F.col("params.cc").alias("country"),
        F.col("params.extra.user_type").alias("user_type"), F.col("params.extra.language").alias("language"),
    )
    return active.audience_profile(events)


def customers_by_city(spark: SparkSession, root: str, cities: tuple[geo.City, ...] = geo.MAIN_CITIES) -> DataFrame:
    """Distinct devices around each country's main cities."""
    return geo.customers_by_city(detail_extract(read_table(spark, root, "app_events")), read_table(spark, root, "country_boxes"), cities)


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each device's visits to a brand's apps: start, end and events."""
    return sessions.device_sessions(detail_extract(read_table(spark, root, "app_events")))


def dau_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each folder's DAU grew as its files arrived."""
    return active.dau_revisions(landing.flat_lines(read_table(spark, root, "event_lines")))
