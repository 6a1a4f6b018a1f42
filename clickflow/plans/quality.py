"""Quality and listing reports over the event, landing-line, extract-line and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import quality, requests
from clickflow.plans.extracts import EVENT_TIME_SQL
from clickflow.sources.landing import folder_keys
from clickflow.sources.tables import read_table

# Expected-result SQL (DuckDB dialect) of the line-level reports.
DUPLICATE_DELIVERY_REPORT_SQL = """
WITH l AS (
  SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
         split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
         split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day, line
  FROM event_lines WHERE NOT regexp_full_match(line, '\\s*')
)
SELECT brand, tracker, channel, year, month, day, count(*) AS lines,
       count(DISTINCT line) AS distinct_lines, count(*) - count(DISTINCT line) AS repeated
FROM l GROUP BY ALL
"""

LANDING_PARTITION_LISTING_SQL = """
SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
       split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
       split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
       count(DISTINCT source_path) AS files, count(*) AS lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM event_lines GROUP BY ALL
"""

CORRUPT_LINE_QUARANTINE_SQL = """
SELECT source_path, line_no, line FROM event_lines
WHERE NOT regexp_full_match(line, '\\s*')
  AND NOT coalesce(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false)
"""

COORDINATE_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT brand, tracker, channel, year, month, day, params.long AS lo, params.lat AS la,
         TRY_CAST(trim(params.long) AS DOUBLE) AS x, TRY_CAST(trim(params.lat) AS DOUBLE) AS y
  FROM app_events
), k AS (
  SELECT *, CASE
    WHEN lo IS NULL OR la IS NULL OR regexp_full_match(lo, '\\s*') OR regexp_full_match(la, '\\s*')
      THEN 'missing'
    WHEN NOT regexp_full_match(lo, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
      OR NOT regexp_full_match(la, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') THEN 'unreadable'
    WHEN NOT (x BETWEEN -180 AND 180) OR NOT (y BETWEEN -90 AND 90) THEN 'out_of_range'
    WHEN x = 0 AND y = 0 THEN 'zero_point'
    ELSE 'usable' END AS cls
  FROM c
)
SELECT brand, tracker, channel, year, month, day, count(*) AS events,
       count(*) FILTER (WHERE cls = 'missing') AS missing,
       count(*) FILTER (WHERE cls = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE cls = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE cls = 'zero_point') AS zero_point,
       count(*) FILTER (WHERE cls = 'usable') AS usable
FROM k GROUP BY ALL
"""

SPEC_VALIDATION_SQL = """
WITH r AS (
  SELECT request_id, spec, list_transform(spec, lambda p: p.key) AS keys FROM load_requests
), c AS (
  SELECT request_id, spec, CASE
    WHEN list_bool_or(list_transform(spec, lambda p: p.key IS NULL OR p.key NOT IN
         ('brand', 'tracker', 'channel', 'year', 'month', 'day'))) THEN 'unknown_key'
    WHEN len(list_distinct(keys)) < len(keys) THEN 'repeated_key'
    WHEN len(keys) < 6 THEN 'missing_key'
    WHEN list_bool_or(list_transform(spec, lambda p: p.value IS NULL OR p.value IN ('', '..')
         OR regexp_matches(p.value, '[/\\\\"''*?\\[\\]{}]'))) THEN 'bad_value'
    ELSE 'ok' END AS reason
  FROM r
)
SELECT request_id, reason = 'ok' AS valid, reason,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'brand')[1].value END AS brand,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'tracker')[1].value END AS tracker,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'channel')[1].value END AS channel,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'year')[1].value END AS year,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'month')[1].value END AS month,
  CASE WHEN reason = 'ok' THEN list_filter(spec, lambda p: p.key = 'day')[1].value END AS day
FROM c
"""

LATE_EVENT_REPORT_SQL = f"""
WITH t AS (
  SELECT brand, tracker, channel, year, month, day, {EVENT_TIME_SQL} AS t,
         make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d
  FROM app_events
)
SELECT brand, tracker, channel, year, month, day, count(*) AS events,
       count(*) FILTER (WHERE t IS NULL) AS unparsed,
       count(*) FILTER (WHERE CAST(t AS DATE) = d) AS same_day,
       count(*) FILTER (WHERE CAST(t AS DATE) < d) AS earlier,
       count(*) FILTER (WHERE CAST(t AS DATE) > d) AS later
FROM t GROUP BY ALL
"""

_VALID_REQUESTS_SQL = """
WITH v AS (
  SELECT request_id, requested_at, coalesce(output_format, 'parquet') AS output_format,
    list_filter(spec, lambda p: p.key = 'brand')[1].value AS brand,
    list_filter(spec, lambda p: p.key = 'tracker')[1].value AS tracker,
    list_filter(spec, lambda p: p.key = 'channel')[1].value AS channel,
    list_filter(spec, lambda p: p.key = 'year')[1].value AS year,
    list_filter(spec, lambda p: p.key = 'month')[1].value AS month,
    list_filter(spec, lambda p: p.key = 'day')[1].value AS day
  FROM load_requests
  WHERE NOT list_bool_or(list_transform(spec, lambda p: p.key IS NULL OR p.key NOT IN
          ('brand', 'tracker', 'channel', 'year', 'month', 'day')))
    AND len(list_distinct(list_transform(spec, lambda p: p.key))) = len(spec) AND len(spec) = 6
    AND NOT list_bool_or(list_transform(spec, lambda p: p.value IS NULL OR p.value IN ('', '..')
          OR regexp_matches(p.value, '[/\\\\"''*?\\[\\]{}]')))
)
"""

LOAD_PLAN_SQL = _VALID_REQUESTS_SQL + """
SELECT brand, tracker, channel, year, month, day, count(*) AS requests,
       arg_max(request_id, (requested_at, request_id)) AS request_id,
       max(requested_at) AS requested_at,
       arg_max(output_format, (requested_at, request_id)) AS output_format
FROM v GROUP BY ALL
"""

SPEC_PATHS_SQL = _VALID_REQUESTS_SQL + """
, f AS (
  SELECT DISTINCT array_to_string(string_split(source_path, '/')[1:6], '/') AS folder
  FROM event_lines WHERE len(string_split(source_path, '/')) > 6
)
SELECT request_id, concat_ws('/', brand, tracker, channel, year, month, day) AS source_path,
       'brand=' || brand || '/tracker=' || tracker || '/channel=' || channel || '/year=' || year
         || '/month=' || month || '/day=' || day AS output_path,
       f.folder IS NOT NULL AS has_source
FROM v LEFT JOIN f ON f.folder = concat_ws('/', brand, tracker, channel, year, month, day)
"""

LATE_FILE_LISTING_SQL = """
WITH f AS (
  SELECT source_path, max(arrived_at) AS arrived_at, count(*) AS lines,
         make_date(CAST(split_part(source_path, '/', 4) AS INT), CAST(split_part(source_path, '/', 5) AS INT),
                   CAST(split_part(source_path, '/', 6) AS INT)) + 1 AS day_end
  FROM event_lines GROUP BY source_path
)
SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
       split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
       split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
       source_path, arrived_at, lines,
       (epoch_us(arrived_at) - epoch_us(CAST(day_end AS TIMESTAMP))) / 3.6e9 AS hours_late
FROM f WHERE (epoch_us(arrived_at) - epoch_us(CAST(day_end AS TIMESTAMP))) / 3.6e9 > 24
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH l AS (
  SELECT source_path, TRY_CAST(line AS JSON) AS j FROM event_lines
), o AS (
  SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
         split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
         split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
         row_number() OVER () AS id, j
  FROM l WHERE json_type(j) = 'OBJECT'
), found AS (
  SELECT id, k AS path, 'unknown_key' AS kind FROM o, unnest(json_keys(j)) t(k)
  WHERE k NOT IN ('meta', 'params')
  UNION ALL
  SELECT id, 'meta.' || k, 'unknown_key' FROM o, unnest(json_keys(j, '$.meta')) t(k)
  WHERE json_type(j, '$.meta') = 'OBJECT' AND k NOT IN ('session_long', 'date')
  UNION ALL
  SELECT id, 'params.' || k, 'unknown_key' FROM o, unnest(json_keys(j, '$.params')) t(k)
  WHERE json_type(j, '$.params') = 'OBJECT' AND k NOT IN ('user_id', 'cc', 'long', 'lat', 'extra')
  UNION ALL
  SELECT id, 'params.extra.' || k, 'unknown_key' FROM o, unnest(json_keys(j, '$.params.extra')) t(k)
  WHERE json_type(j, '$.params') = 'OBJECT' AND json_type(j, '$.params.extra') = 'OBJECT'
    AND k NOT IN ('user_type', 'language')
  UNION ALL
  SELECT id, p, 'number_value' FROM o, unnest(['meta.session_long', 'meta.date', 'params.user_id',
      'params.cc', 'params.long', 'params.lat', 'params.extra.user_type',
      'params.extra.language']) t(p)
  WHERE json_type(j, '$.' || p) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), per_line AS (
  SELECT DISTINCT id, path, kind FROM found
)
SELECT brand, tracker, channel, year, month, day, path, kind, count(*) AS lines
FROM per_line JOIN o USING (id)
GROUP BY ALL
"""

CSV_EXTRACT_QUARANTINE_SQL = """
WITH l AS (
  SELECT file_path, line_no, line,
    CASE
      WHEN regexp_full_match(line, '\\s*') THEN 'blank'
      WHEN NOT regexp_full_match(line,
        '(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*') THEN 'bad_quote'
      WHEN len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) <> 3
        THEN 'field_count'
    END AS reason
  FROM extract_lines WHERE line_no > 1
)
SELECT * FROM l WHERE reason IS NOT NULL
"""


def coordinate_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event partition: how many events have missing, unreadable, out-of-range, zero or usable coordinates."""
    return quality.coordinate_quality(read_table(spark, root, "app_events"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event partition: events on, before and after the folder's day, and unreadable times."""
    return quality.late_events(read_table(spark, root, "app_events"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder: repeated deliveries of the same line text."""
    return quality.duplicate_delivery(read_table(spark, root, "event_lines"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder: lines with undeclared keys or numbers in text fields."""
    return quality.schema_drift(read_table(spark, root, "event_lines"))


def landing_partition_listing(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder: files, lines and first and last arrival."""
    return quality.partition_listing(read_table(spark, root, "event_lines"))


def late_file_listing(spark: SparkSession, root: str, grace_hours: float = 24.0) -> DataFrame:
    """Landing files that arrived after their day's end plus the grace period."""
    return quality.late_files(read_table(spark, root, "event_lines"), grace_hours)


def corrupt_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that are not one JSON object (blank lines excluded)."""
    return quality.malformed_lines(read_table(spark, root, "event_lines"))


def csv_extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored CSV extract lines that are not one record of three fields."""
    return quality.csv_quarantine(read_table(spark, root, "extract_lines"))


def spec_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every load request with whether its spec is valid, why not, and its partition."""
    return requests.validate_requests(read_table(spark, root, "load_requests"))


def load_plan(spark: SparkSession, root: str) -> DataFrame:
    """The distinct valid partitions requested, each with its deciding request."""
    return requests.load_plan(read_table(spark, root, "load_requests"))


def spec_paths(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with landing and output paths and whether the landing folder has lines."""
    lines = read_table(spark, root, "event_lines")
    keys = folder_keys("source_path")
    folders = lines.where(F.size(F.split("source_path", "/")) > 6).select(
        F.concat_ws("/", *keys).alias("folder")
    )
    return requests.request_paths(read_table(spark, root, "load_requests"), folders)
