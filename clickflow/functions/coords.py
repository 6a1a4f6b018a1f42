"""Coordinates: reading decimal text, judging its quality and projecting it for maps.

The projection is the spherical Mercator (Snyder, *Map Projections: A Working Manual*,
1987) measured from the south-west corner of a viewing box::

    x = R * (lon - west)
    y = R * (ln tan(pi/4 + lat/2) - ln tan(pi/4 + south/2))

with angles in radians and R = 6,370,997 m.  The south-west term is a Spark expression too,
so every point, the corner included, goes through the same floating-point maths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used by the map projection, in metres.
EARTH_RADIUS_M = 6370997.0

# Plain decimal text, optionally signed, with spaces around it allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_coordinate(text: Column | str) -> Column:
    """Double of a coordinate text: decimal text reads as its number, ``'NaN'`` as NaN.

    Other text (``unknown``, ``null``, a decimal comma such as ``28,5``, the empty string)
    and null give null.
    """
    text = _col(text)
    bare = _strip(text)
    return F.when(text.rlike(DECIMAL_PATTERN), bare.try_cast("double")).when(
        bare == F.lit("NaN"), F.lit(float("nan"))
    )


def _strip(text: Column) -> Column:
    # White space of any kind (tabs included) around the number.
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _mercator_m(lat_deg: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_deg) / 2))


def mercator_x(lon: Column | str, west: float, radius: float = EARTH_RADIUS_M) -> Column:
    """Mercator easting in metres from the meridian ``west``."""
    return F.lit(radius) * F.radians(_col(lon) - F.lit(float(west)))


def mercator_y(lat: Column | str, south: float, radius: float = EARTH_RADIUS_M) -> Column:
    """Mercator northing in metres from the parallel ``south``."""
    return F.lit(radius) * (_mercator_m(_col(lat)) - _mercator_m(F.lit(float(south))))


def coordinate_class(lon_text: Column | str, lat_text: Column | str) -> Column:
    """Quality class of a coordinate pair, the first that applies.

    ``missing`` (either null or only white space), ``unreadable`` (either not a finite
    decimal number), ``out_of_range`` (longitude outside [-180, 180] or latitude outside
    [-90, 90]), ``zero_point`` (both 0), else ``usable``.
    """
    lon_text, lat_text = _col(lon_text), _col(lat_text)
    blank = r"^\s*$"
    lon = _strip(lon_text).try_cast("double")
    lat = _strip(lat_text).try_cast("double")
    return (
        F.when(
            lon_text.isNull() | lat_text.isNull() | lon_text.rlike(blank) | lat_text.rlike(blank),
            F.lit("missing"),
        )
        .when(~lon_text.rlike(DECIMAL_PATTERN) | ~lat_text.rlike(DECIMAL_PATTERN), F.lit("unreadable"))
        .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), F.lit("out_of_range"))
        .when((lon == 0.0) & (lat == 0.0), F.lit("zero_point"))
        .otherwise(F.lit("usable"))
    )
