"""Column expressions: event-time parsing, coordinate reading, map projection, raw JSON access.

Every function here returns a ``Column`` built from built-in Spark SQL functions, so it runs
inside whole-stage code generation on the executors; nothing is evaluated in Python per row.
"""

from clickflow.functions.coords import (
    EARTH_RADIUS_M,
    coordinate_class,
    mercator_x,
    mercator_y,
    to_coordinate,
)
from clickflow.functions.json_events import (
    is_blank,
    is_malformed,
    json_field,
    json_object,
    parse_line,
)
from clickflow.functions.time import parse_event_time

__all__ = [
    "EARTH_RADIUS_M",
    "coordinate_class",
    "is_blank",
    "is_malformed",
    "json_field",
    "json_object",
    "mercator_x",
    "mercator_y",
    "parse_event_time",
    "parse_line",
    "to_coordinate",
]
