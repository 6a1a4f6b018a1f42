"""Row-level queries over ``app_events``: flat extracts, filters, time parsing and samples.

None of these shuffle except :func:`dedup_rows` and :func:`detail_sample_for_map`; all of
them are narrow projections that stay in one whole-stage-codegen span over the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import parse_event_time as parse_time
from clickflow.operators import filters
from clickflow.sources.events import detail_extract, event_extract, typed_details
from clickflow.sources.tables import read_table
from clickflow.spec import SpecLike

EVENTS_TABLE = "app_events"

# Expected-result SQL (DuckDB dialect) of the flat event extract.
EXTRACT_EVENTS_SQL = """
SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id,
       meta.date AS event_time, params.cc AS country
FROM app_events
"""

DROP_MISSING_COUNTRY_SQL = """
SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id,
       meta.date AS event_time, params.cc AS country
FROM app_events
WHERE params.cc IS NOT NULL AND params.cc <> ''
"""


# The event-time rule in DuckDB SQL, applied to the raw text ``meta.date``.
EVENT_TIME_SQL = r"""CASE
    WHEN regexp_full_match(meta.date, '[0-9]{13}') THEN make_timestamp(TRY_CAST(meta.date AS BIGINT) * 1000)
    WHEN regexp_full_match(meta.date, '[0-9]{10}') THEN make_timestamp(TRY_CAST(meta.date AS BIGINT) * 1000000)
    WHEN regexp_full_match(meta.date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN CAST(TRY_CAST(CASE WHEN regexp_matches(meta.date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN meta.date
                              ELSE meta.date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
  END"""

DETAIL_COLUMNS_SQL = f"""brand, tracker, channel, year, month, day, meta.session_long AS device_id,
       {EVENT_TIME_SQL} AS event_time, params.cc AS country, params.long AS longitude,
       params.lat AS latitude, params.user_id AS user_id"""

PARSE_EVENT_TIME_SQL = f"SELECT meta.date AS event_time_raw, {EVENT_TIME_SQL} AS event_time FROM app_events"
EXTRACT_EVENT_DETAILS_SQL = f"SELECT {DETAIL_COLUMNS_SQL} FROM app_events"
COUNTRY_FILTER_SQL = f"SELECT {DETAIL_COLUMNS_SQL} FROM app_events WHERE params.cc = 'za'"
DEDUP_ROWS_SQL = f"SELECT DISTINCT {DETAIL_COLUMNS_SQL} FROM app_events"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS_TABLE)


def partition_filter(spark: SparkSession, root: str, spec: SpecLike | None = None) -> DataFrame:
    """``app_events`` rows of the partitions a full or partial spec selects, columns unchanged."""
    return filters.partition_filter(_events(spark, root), spec)


def extract_events(spark: SparkSession, root: str) -> DataFrame:
    """Flat event extract: folder keys, device id, raw event time, country."""
    return event_extract(_events(spark, root))


def extract_event_details(spark: SparkSession, root: str) -> DataFrame:
    """Flat detail extract: folder keys, device, parsed UTC time, country, coordinates, user."""
    return detail_extract(_events(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every event's raw time text beside its UTC timestamp (null where unreadable)."""
    return _events(spark, root).select(
        F.col("meta.date").alias("event_time_raw"), parse_time(F.col("meta.date")).alias("event_time")
    )


def drop_missing_country(spark: SparkSession, root: str) -> DataFrame:
    """Event extract rows whose country is neither null nor empty."""
    return filters.drop_missing_country(extract_events(spark, root))


def country_filter(spark: SparkSession, root: str, code: str = "za") -> DataFrame:
    """Detail extract rows of one country, matched exactly."""
    return filters.country_filter(extract_event_details(spark, root), code)


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detail extract rows; folder keys count, nulls compare equal."""
    return filters.dedup_rows(extract_event_details(spark, root))


def limit_rows(spark: SparkSession, root: str, n: int = filters.DEFAULT_LIMIT) -> DataFrame:
    """Any ``min(n, rows)`` detail extract rows (a top-n cut, not a sample)."""
    return filters.limit_rows(extract_event_details(spark, root), n)


def typed_detail_scan(spark: SparkSession, root: str) -> DataFrame:
    """The detail extract with numeric coordinates: decimal text reads as a double."""
    return typed_details(extract_event_details(spark, root))


def detail_sample_for_map(
    spark: SparkSession, root: str, n: int = filters.DEFAULT_LIMIT, code: str = "za"
) -> DataFrame:
    """The map sample: any ``n`` detail rows, then distinct rows, then one country."""
    sample = filters.dedup_rows(filters.limit_rows(extract_event_details(spark, root), n))
    return filters.country_filter(sample, code)


def detail_rows(spark: SparkSession, root: str, spec: SpecLike | None = None) -> DataFrame:
    """Detail extract of the partitions a spec selects (all when it is empty)."""
    return detail_extract(filters.partition_filter(_events(spark, root), spec))
