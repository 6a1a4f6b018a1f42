"""Map queries: viewing boxes, projection and density grids over ``app_events``.

A grid row stands for a 100 km square of the Mercator plane by default, so the result of a
map query is bounded by the box area divided by the cell area, however many events there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import filters, geo
from clickflow.plans.extracts import DETAIL_COLUMNS_SQL, EVENT_TIME_SQL, detail_rows, extract_event_details
from clickflow.schemas import KEYS
from clickflow.sources.events import typed_details
from clickflow.sources.tables import read_table
from clickflow.spec import SpecLike

BOXES_TABLE = "country_boxes"

# The viewing box of the default map: South Africa, in degrees.
SOUTH_AFRICA = geo.Box(west=15.0, south=-35.0, east=35.0, north=-20.0)

log = logging.getLogger(__name__)

# Expected-result SQL (DuckDB dialect) of the box check.
VIEWING_BOX_CHECK_SQL = """
SELECT country, reason = 'ok' AS valid, reason FROM (
  SELECT country, CASE
    WHEN NOT (isfinite(west) AND isfinite(south) AND isfinite(east) AND isfinite(north))
      THEN 'not_finite'
    WHEN NOT west < east THEN 'longitude_order'
    WHEN NOT south < north THEN 'latitude_order'
    WHEN south <= -90 OR north >= 90 THEN 'latitude_range'
    ELSE 'ok' END AS reason
  FROM country_boxes)
"""


# Expected-result SQL (DuckDB dialect) of the default map grid: South Africa, 100 km cells.
POINT_DENSITY_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(params.long, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
              THEN CAST(trim(params.long) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(params.lat, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
              THEN CAST(trim(params.lat) AS DOUBLE) END AS lat
  FROM app_events WHERE params.cc = 'za'
)
SELECT CAST(floor(6370997.0 * radians(lon - 15.0) / 100000.0) AS BIGINT) AS cell_x,
       CAST(floor(6370997.0 * (ln(tan(pi() / 4 + radians(lat) / 2))
                               - ln(tan(pi() / 4 + radians(-35.0) / 2))) / 100000.0) AS BIGINT) AS cell_y,
       count(*) AS event_count
FROM p WHERE lon BETWEEN 15 AND 35 AND lat BETWEEN -35 AND -20
GROUP BY ALL
"""


def _coordinate_sql(text: str) -> str:
    """The coordinate rule in DuckDB SQL: decimal text reads as its number, 'NaN' as NaN."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
        f"THEN CAST(trim({text}) AS DOUBLE) WHEN trim({text}) = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
    )


def _cells_sql(west: str, south: str) -> str:
    return (
        f"CAST(floor(6370997.0 * radians(lon - {west}) / 100000.0) AS BIGINT) AS cell_x, "
        f"CAST(floor(6370997.0 * (ln(tan(pi() / 4 + radians(lat) / 2)) "
        f"- ln(tan(pi() / 4 + radians({south}) / 2))) / 100000.0) AS BIGINT) AS cell_y"
    )


BBOX_FILTER_SQL = f"""
WITH p AS (
  SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id, params.cc AS country,
         {_coordinate_sql("params.long")} AS longitude, {_coordinate_sql("params.lat")} AS latitude,
         params.user_id AS user_id
  FROM app_events
)
SELECT * FROM p WHERE longitude BETWEEN 15 AND 35 AND latitude BETWEEN -35 AND -20
  AND NOT isnan(longitude) AND NOT isnan(latitude)
"""

TYPED_DETAIL_SCAN_SQL = f"""
SELECT brand, tracker, channel, year, month, day, meta.session_long AS device_id,
       {EVENT_TIME_SQL} AS event_time, params.cc AS country,
       {_coordinate_sql("params.long")} AS longitude, {_coordinate_sql("params.lat")} AS latitude,
       params.user_id AS user_id
FROM app_events
"""

_DISTINCT_POINTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT {DETAIL_COLUMNS_SQL} FROM app_events
), p AS (
  SELECT *, {_coordinate_sql("longitude")} AS lon, {_coordinate_sql("latitude")} AS lat FROM d
)
"""

COUNTRY_DISTRIBUTION_SQL = _DISTINCT_POINTS_SQL + f"""
SELECT {_cells_sql("15.0", "-35.0")}, count(*) AS event_count
FROM p WHERE country = 'za' AND lon BETWEEN 15 AND 35 AND lat BETWEEN -35 AND -20
GROUP BY ALL
"""

DENSITY_BY_PARTITION_SQL = _DISTINCT_POINTS_SQL + f"""
SELECT brand, tracker, channel, year, month, day, {_cells_sql("15.0", "-35.0")}, count(*) AS event_count
FROM p WHERE country = 'za' AND lon BETWEEN 15 AND 35 AND lat BETWEEN -35 AND -20
GROUP BY ALL
"""

DENSITY_GRID_ALL_COUNTRIES_SQL = _DISTINCT_POINTS_SQL + f"""
, b AS (
  SELECT * FROM country_boxes
  WHERE isfinite(west) AND isfinite(south) AND isfinite(east) AND isfinite(north)
    AND west < east AND south < north AND south > -90 AND north < 90
)
SELECT country, {_cells_sql("west", "south")}, count(*) AS event_count
FROM p JOIN b USING (country)
WHERE lon BETWEEN west AND east AND lat BETWEEN south AND north
GROUP BY ALL
"""


def viewing_box_check(spark: SparkSession, root: str) -> DataFrame:
    """Every viewing box with ``valid`` and the first ``reason`` it is refused (or ``ok``)."""
    return geo.viewing_box_check(read_table(spark, root, BOXES_TABLE))


def bbox_filter(spark: SparkSession, root: str, box: geo.Box = SOUTH_AFRICA) -> DataFrame:
    """Detail rows with numeric coordinates inside the box, edges included; any country."""
    rows = typed_details(extract_event_details(spark, root))
    inside = filters.bbox_filter(rows, box.west, box.south, box.east, box.north)
    return inside.select(*KEYS, "device_id", "country", "longitude", "latitude", "user_id")


def mercator_project(spark: SparkSession, root: str, west: float = 15.0, south: float = -35.0) -> DataFrame:
    """Every usable point with Mercator ``x``, ``y`` in metres from (west, south)."""
    rows = typed_details(extract_event_details(spark, root))
    projected = geo.mercator_project(rows, west, south)
    return projected.select(*KEYS, "device_id", "country", "longitude", "latitude", "x", "y")


def point_density(
    spark: SparkSession,
    root: str,
    country: str = "za",
    box: geo.Box = SOUTH_AFRICA,
    cell_m: float = geo.DEFAULT_CELL_M,
) -> DataFrame:
    """Projected points of one country inside a box, counted per square cell; repeats count."""
    points = geo.box_points(extract_event_details(spark, root), country, box)
    return geo.point_density(points, cell_m)


def country_distribution(
    spark: SparkSession,
    root: str,
    spec: SpecLike | None = None,
    country: str = "za",
    box: geo.Box = SOUTH_AFRICA,
    cell_m: float = geo.DEFAULT_CELL_M,
    limit: int | None = None,
) -> DataFrame:
    """One country's density grid from distinct detail rows of the selected partitions."""
    return geo.country_distribution(detail_rows(spark, root, spec), country, box, cell_m, limit=limit)


def density_by_partition(
    spark: SparkSession,
    root: str,
    country: str = "za",
    box: geo.Box = SOUTH_AFRICA,
    cell_m: float = geo.DEFAULT_CELL_M,
) -> DataFrame:
    """One country's grid kept apart per partition."""
    return geo.grid_by_partition(extract_event_details(spark, root), country, box, cell_m)


def density_grid_all_countries(
    spark: SparkSession, root: str, cell_m: float = geo.DEFAULT_CELL_M
) -> DataFrame:
    """Grid of every country with a valid box; refused boxes are logged with their reason."""
    grid, refused = geo.density_grid_all_countries(
        extract_event_details(spark, root), read_table(spark, root, BOXES_TABLE), cell_m
    )
    for row in refused.toLocalIterator():
        log.warning("viewing box of %r refused: %s", row["country"], row["reason"])
    return grid


def refused_boxes(spark: SparkSession, root: str) -> DataFrame:
    """The invalid viewing boxes with their reason."""
    return viewing_box_check(spark, root).where(~F.col("valid"))
