"""Map work: viewing boxes, Mercator projection and density grids.

A map of millions of events is summarized as counts per square cell of the projected plane,
so what reaches a plotting client depends on the grid, never on the number of events.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.coords import EARTH_RADIUS_M, mercator_x, mercator_y
from clickflow.operators.active import counted_device
from clickflow.operators.filters import bbox_filter, country_filter, dedup_rows, limit_rows
from clickflow.schemas import KEYS
from clickflow.sources.events import typed_details

DEFAULT_CELL_M = 100_000.0


@dataclass(frozen=True)
class City:
    country: str
    name: str
    longitude: float
    latitude: float


# The main cities of two markets, with their names as the reports spell them.
MAIN_CITIES = (
    City("za", "Pritoria", 28.218370, -25.731340),
    City("za", "Johannesburg", 28.034088, -26.195246),
    City("za", "Durban", 31.0292, -29.8579),
    City("za", "Kapstadt", 18.423300, -33.918861),
    City("za", "Bloemfontain", 26.2249, -29.1183),
    City("gh", "Kumasi", -1.630783, 6.700071),
    City("gh", "Accra", -0.140138, 5.593222),
    City("gh", "Tamale", -0.848452, 9.432919),
    City("gh", "Techiman", -1.94137, 7.58617),
    City("gh", "Wa", -2.5019, 10.0607),
)


class BoxError(ValueError):
    """A viewing box that cannot be projected."""


@dataclass(frozen=True)
class Box:
    """A longitude/latitude viewing box in degrees; edges are inclusive."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        check_box(self.west, self.south, self.east, self.north)


def box_problem(west: float, south: float, east: float, north: float) -> str | None:
    """The first reason a box is refused, or None; the reasons of :func:`viewing_box_check`."""
    edges = [west, south, east, north]
    if any(e is None or not math.isfinite(e) for e in edges):
        return "not_finite"
    if not west < east:
        return "longitude_order"
    if not south < north:
        return "latitude_order"
    if south <= -90 or north >= 90:
        return "latitude_range"
    return None


def check_box(west: float, south: float, east: float, north: float) -> None:
    problem = box_problem(west, south, east, north)
    if problem is not None:
        raise BoxError(f"refused box west={west} south={south} east={east} north={north}: {problem}")


def viewing_box_check(boxes: DataFrame) -> DataFrame:
    """``country``, ``valid`` and ``reason`` for every box row, the first reason that applies."""
    edges = [F.col(c) for c in ("west", "south", "east", "north")]
    not_finite = F.lit(False)
    for e in edges:
        not_finite = not_finite | e.isNull() | F.isnan(e) | (F.abs(e) == F.lit(float("inf")))
    reason = (
        F.when(not_finite, F.lit("not_finite"))
        .when(~(F.col("west") < F.col("east")), F.lit("longitude_order"))
        .when(~(F.col("south") < F.col("north")), F.lit("latitude_order"))
        .when((F.col("south") <= -90) | (F.col("north") >= 90), F.lit("latitude_range"))
        .otherwise(F.lit("ok"))
    )
    return boxes.select("country", (reason == "ok").alias("valid"), reason.alias("reason"))


def mercator_project(
    points: DataFrame,
    west: float,
    south: float,
    lon: str = "longitude",
    lat: str = "latitude",
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Add Mercator ``x`` and ``y`` in metres from (west, south) to every usable point.

    Usable: both coordinates finite and ``-90 < latitude < 90``.  Points west or south of
    the origin get negative values.
    """
    finite = ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat)) & (F.abs(F.col(lon)) != float("inf"))
    usable = points.where(finite & (F.col(lat) > -90.0) & (F.col(lat) < 90.0))
    return usable.withColumns({"x": mercator_x(lon, west, radius), "y": mercator_y(lat, south, radius)})


def point_density(
    projected: DataFrame, cell_m: float = DEFAULT_CELL_M, by: list[str] | None = None
) -> DataFrame:
    """Count points per square cell ``(floor(x / cell), floor(y / cell))``.

    ``by`` adds grouping columns (country, folder keys) ahead of the cell.  Counts sum to
    the number of input points; each repeat counts.
    """
    if not cell_m > 0:
        raise ValueError("cell size must be positive")
    by = list(by or [])
    cells = projected.select(
        *by,
        F.floor(F.col("x") / F.lit(float(cell_m))).cast("long").alias("cell_x"),
        F.floor(F.col("y") / F.lit(float(cell_m))).cast("long").alias("cell_y"),
    )
    return cells.groupBy(*by, "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("event_count"))


def box_points(details: DataFrame, country: str, box: Box) -> DataFrame:
    """One country's detail rows inside a box, coordinates as doubles, projected."""
    rows = typed_details(country_filter(details, country))
    inside = bbox_filter(rows, box.west, box.south, box.east, box.north)
    return mercator_project(inside, box.west, box.south)


def country_distribution(
    details: DataFrame,
    country: str,
    box: Box,
    cell_m: float = DEFAULT_CELL_M,
    limit: int | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """One country's density grid: optional limit, dedup, country, box, projection, cells.

    The order of the first three steps follows the map sample: any ``limit`` rows first,
    then repeated rows removed, then the country kept.
    """
    if limit is None:
        # The country is part of every row, so keeping it first leaves the same distinct rows.
        rows = dedup_rows(country_filter(details, country))
    else:
        rows = dedup_rows(limit_rows(details, limit))
    return point_density(box_points(rows, country, box), cell_m, by=by)


def density_grid_all_countries(
    details: DataFrame, boxes: DataFrame, cell_m: float = DEFAULT_CELL_M
) -> tuple[DataFrame, DataFrame]:
    """Grids for every country with a valid box, each from its own box's south-west corner.

    Returns ``(grid, refused)``: the grid has ``country, cell_x, cell_y, event_count``;
    ``refused`` lists the invalid boxes with their reason.  The join runs before deduplication: the country is part of every detail
    row, so dropping rows of countries without a box first leaves the distinct rows of the
    others unchanged and shuffles less.
    """
    checked = viewing_box_check(boxes)
    refused = checked.where(~F.col("valid"))
    valid = boxes.join(checked.where(F.col("valid")).select("country"), "country", "left_semi")
    rows = dedup_rows(details.join(valid, "country", "inner"))
    rows = typed_details(rows)
    inside = rows.where(
        F.col("longitude").between(F.col("west"), F.col("east"))
        & F.col("latitude").between(F.col("south"), F.col("north"))
        & ~F.isnan("longitude")
        & ~F.isnan("latitude")
    )
    projected = inside.select(
        "country",
        (F.lit(EARTH_RADIUS_M) * F.radians(F.col("longitude") - F.col("west"))).alias("x"),
        (F.lit(EARTH_RADIUS_M) * (mercator_m(F.col("latitude")) - mercator_m(F.col("south")))).alias("y"),
    )
    return point_density(projected, cell_m, by=["country"]), refused


def mercator_m(lat_deg):
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_deg) / 2))


def grid_by_partition(details: DataFrame, country: str, box: Box, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """One country's grid kept apart per partition (folder keys ahead of the cell)."""
    rows = dedup_rows(country_filter(details, country))
    return point_density(box_points(rows, country, box), cell_m, by=list(KEYS))


def nearest_city(cities: tuple[City, ...], country: Column, longitude: Column, latitude: Column) -> Column:
    """The name of the country's nearest city on a sphere, the alphabetically first of several; null without cities."""

    def distance(city: City) -> Column:
        # The haversine of the angle grows with the distance.
        across, up = F.radians(longitude - city.longitude) / 2, F.radians(latitude - city.latitude) / 2
        return F.pow(F.sin(up), 2) + F.cos(F.radians(latitude)) * math.cos(math.radians(city.latitude)) * F.pow(F.sin(across), 2)

    found = F.lit(None).cast("string")
    for code in sorted({city.country for city in cities}):
        near = [F.struct(distance(city).alias("distance"), F.lit(city.name).alias("name")) for city in cities if city.country == code]
        found = F.when(country == code, F.array_min(F.array(*near))["name"]).otherwise(found)
    return found


def customers_by_city(details: DataFrame, boxes: DataFrame, cities: tuple[City, ...] = MAIN_CITIES) -> DataFrame:
    """Distinct devices per country and nearest city (``customer_count``), over all partitions.

    Points count inside their country's box, edges included.  Countries without a box or cities have no
    rows.  A device near two cities counts in both.
    """
    markets = sorted({city.country for city in cities})
    rows = typed_details(details.where(counted_device() & F.col("country").isin(*markets))).join(boxes, "country")
    inside = rows.where(
        F.col("longitude").between(F.col("west"), F.col("east")) & F.col("latitude").between(F.col("south"), F.col("north"))
        & ~F.isnan("longitude") & ~F.isnan("latitude")
    )
    city = nearest_city(cities, F.col("country"), F.col("longitude"), F.col("latitude"))
    return inside.groupBy("country", city.alias("city")).agg(F.count_distinct("device_id").alias("customer_count"))
