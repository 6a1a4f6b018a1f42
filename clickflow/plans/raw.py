"""Queries straight from raw files: landing JSON lines and the stored CSV extract.

These work on a ``lines`` DataFrame of landing text (``source_path``, ``line_no``, ``line``),
as :func:`clickflow.sources.landing.read_landing_lines` returns it, or on the extract as
:func:`clickflow.sources.extract_csv.read_extract` returns it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.coords import to_coordinate
from clickflow.functions.time import parse_event_time
from clickflow.operators import active, geo
from clickflow.operators.filters import drop_header_rows
from clickflow.schemas import KEYS
from clickflow.sources import landing
from clickflow.sources.events import device_country
from clickflow.sources.extract_csv import read_extract
from clickflow.sources.sinks import PARQUET, read_partitioned, replace_partitions, write_partitioned
from clickflow.sources.tables import read_table
from clickflow.schemas import EVENT_EXTRACT, with_keys


# Expected-result SQL (DuckDB dialect) of the DAU straight from landing lines, over a table of them.
DAU_FROM_RAW_LINES_SQL = """
WITH l AS (
  SELECT source_path, TRY_CAST(line AS JSON) AS j FROM event_lines
), e AS (
  SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
         split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
         split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
         j ->> '$.meta.session_long' AS device_id, j ->> '$.params.cc' AS country
  FROM l WHERE json_type(j) = 'OBJECT'
)
SELECT brand, tracker, channel, year, month, day, country,
       count(DISTINCT device_id) AS customer_count
FROM e
WHERE device_id IS NOT NULL AND device_id NOT IN ('', 'device_id') AND country IS NOT NULL AND country <> ''
GROUP BY ALL
"""


# Expected-result SQL (DuckDB dialect) of the flat event extract of landing lines.
LANDING_EVENT_EXTRACT_SQL = """
WITH l AS (
  SELECT source_path, TRY_CAST(line AS JSON) AS j FROM event_lines
)
SELECT split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
       split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
       split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
       j ->> '$.meta.session_long' AS device_id, j ->> '$.meta.date' AS event_time,
       j ->> '$.params.cc' AS country
FROM l WHERE json_type(j) = 'OBJECT'
"""


DENSITY_GRID_FROM_RAW_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT array_to_string(string_split(source_path, '/')[1:6], '/') AS folder, line
  FROM event_lines
), e AS (
  SELECT TRY_CAST(line AS JSON) AS j FROM l
), p AS (
  SELECT j ->> '$.params.cc' AS country,
    CASE WHEN regexp_full_match(j ->> '$.params.long', '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
      THEN CAST(trim(j ->> '$.params.long') AS DOUBLE)
      WHEN trim(j ->> '$.params.long') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(j ->> '$.params.lat', '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
      THEN CAST(trim(j ->> '$.params.lat') AS DOUBLE)
      WHEN trim(j ->> '$.params.lat') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS lat
  FROM e WHERE json_type(j) = 'OBJECT'
), b AS (
  SELECT * FROM country_boxes
  WHERE country = 'za' AND isfinite(west) AND isfinite(south) AND isfinite(east) AND isfinite(north)
    AND west < east AND south < north AND south > -90 AND north < 90
)
SELECT CAST(floor(6370997.0 * radians(lon - west) / 100000.0) AS BIGINT) AS cell_x,
       CAST(floor(6370997.0 * (ln(tan(pi() / 4 + radians(lat) / 2))
                               - ln(tan(pi() / 4 + radians(south) / 2))) / 100000.0) AS BIGINT) AS cell_y,
       count(*) AS event_count
FROM p JOIN b USING (country)
WHERE lon BETWEEN west AND east AND lat BETWEEN south AND north
GROUP BY ALL
"""


def landing_events(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Flat fields of the lines that are events (blank and malformed lines skipped)."""
    return landing.events_only(landing.flat_lines(lines, wide=wide))


def dau_from_lines(lines: DataFrame) -> DataFrame:
    """Per landing folder and country: distinct devices, straight from the raw lines."""
    return active.dau_by_country(landing_events(lines).select(*KEYS, "device_id", "country"))


def density_from_lines(
    lines: DataFrame, boxes: DataFrame, country: str = "za", cell_m: float = geo.DEFAULT_CELL_M
) -> DataFrame:
    """One country's grid from raw lines; equal lines of a folder count once.

    The box comes from the box table and must be valid, else the grid is empty.  It is
    joined, so no box value passes through the driver.
    """
    checked = geo.viewing_box_check(boxes).where(F.col("valid") & (F.col("country") == F.lit(country)))
    box = boxes.join(checked.select("country"), "country", "left_semi")
    distinct = lines.select(*[c for c in ("source_path", "line") if c in lines.columns], *landing.folder_keys("source_path"))
    distinct = distinct.dropDuplicates([*KEYS, "line"])
    events = landing_events(distinct, wide=True).where(F.col("country") == F.lit(country))
    points = events.select(
        "country",
        to_coordinate("longitude").alias("longitude"),
        to_coordinate("latitude").alias("latitude"),
    ).join(box, "country")
    inside = points.where(
        F.col("longitude").between(F.col("west"), F.col("east"))
        & F.col("latitude").between(F.col("south"), F.col("north"))
        & ~F.isnan("longitude") & ~F.isnan("latitude")
    )
    projected = inside.select(
        (F.lit(geo.EARTH_RADIUS_M) * F.radians(F.col("longitude") - F.col("west"))).alias("x"),
        (F.lit(geo.EARTH_RADIUS_M) * (geo.mercator_m(F.col("latitude")) - geo.mercator_m(F.col("south")))).alias("y"),
    )
    return geo.point_density(projected, cell_m)


def typed_event_table(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, malformed)``: typed event rows with profile fields, and the malformed lines with their place."""
    parsed = landing.parse_lines(lines, wide=True)
    events = landing.events_only(parsed).select(
        *KEYS,
        F.col("meta.session_long").alias("device_id"),
        parse_event_time(F.col("meta.date")).alias("event_time"),
        F.col("params.cc").alias("country"),
        F.col("params.long").alias("longitude"),
        F.col("params.lat").alias("latitude"),
        F.col("params.user_id").alias("user_id"),
        F.col("params.extra.user_type").alias("user_type"),
        F.col("params.extra.language").alias("language"),
    )
    place = [c for c in ("line_no", *landing.POSITION) if c in lines.columns]
    malformed = parsed.where(F.col("malformed")).select(*KEYS, "source_path", *place, "line")
    return events, malformed


TYPED_EVENT = with_keys(
    T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("country", T.StringType()),
            T.StructField("longitude", T.StringType()),
            T.StructField("latitude", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("user_type", T.StringType()),
            T.StructField("language", T.StringType()),
        ]
    )
)


def read_typed_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed event table written by :func:`convert_landing`, keys as strings."""
    df = read_partitioned(spark, table_root, TYPED_EVENT, PARQUET)
    return df.select(*KEYS, *[f.name for f in TYPED_EVENT.fields if f.name not in KEYS])


def convert_landing(lines: DataFrame, table_root: str, quarantine_root: str) -> None:
    """Write landing events as one typed Parquet table in key=value folders.

    Each landing folder present in ``lines`` replaces its own partition; malformed lines go
    to a quarantine table with their file and line number.  ``lines`` has line numbers, or positions as
    :func:`clickflow.sources.landing.read_positioned_lines` gives them; then only malformed lines are numbered.
    """
    events, malformed = typed_event_table(lines)
    if "line_no" in lines.columns:
        _replace_typed(events, malformed, lines, table_root, quarantine_root)
        return
    offsets = landing.split_offsets(lines).persist(StorageLevel.MEMORY_AND_DISK)  # one row for each split of a file
    try:
        numbered = landing.number_lines(malformed, offsets).select(*KEYS, "source_path", "line_no", "line")
        _replace_typed(events, numbered, offsets, table_root, quarantine_root)
    finally:
        offsets.unpersist()


def _replace_typed(events: DataFrame, malformed: DataFrame, files: DataFrame, table_root: str, quarantine_root: str) -> None:
    folders = [r.asDict() for r in files.select(*landing.folder_keys("source_path")).distinct().toLocalIterator()]
    replace_partitions(events, table_root, folders, PARQUET)
    replace_partitions(malformed, quarantine_root, folders, PARQUET)


def migrate_extract(spark: SparkSession, extract_root: str, table_root: str) -> None:
    """Copy the CSV extract into Parquet, same partitions and rows, header lines dropped."""
    write_partitioned(read_extract(spark, extract_root), table_root, PARQUET)


def read_migrated(spark: SparkSession, table_root: str) -> DataFrame:
    df = read_partitioned(spark, table_root, with_keys(EVENT_EXTRACT), PARQUET)
    return df.select(*KEYS, "device_id", "event_time", "country")


def extract_with_headers(spark: SparkSession, extract_root: str) -> DataFrame:
    """The extract read without header handling, then header-like and null devices dropped."""
    return drop_header_rows(read_extract(spark, extract_root, header=False))


def combined_dau(
    spark: SparkSession, extract_root: str, tables_root: str, lines: DataFrame
) -> DataFrame:
    """One DAU table from the CSV extract, the event table and landing lines together.

    The three sources are unioned as (keys, device, country) before one distinct count, so a
    partition present in two sources counts each device once.
    """
    old = read_extract(spark, extract_root).select(*KEYS, "device_id", "country")
    table = device_country(read_table(spark, tables_root, "app_events"))
    raw = landing_events(lines).select(*KEYS, "device_id", "country")
    return active.dau_by_country(old.unionByName(table).unionByName(raw))
