"""Event time: the raw ``meta.date`` text of an event turned into a UTC timestamp.

Trackers send the time in several shapes.  Accepted, in this order:

* 13 digits: epoch milliseconds (milliseconds are kept);
* 10 digits: epoch seconds;
* ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS``, with an optional fraction and an
  optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset; text without an offset is UTC.

Anything else (``undefined``, ``NaN-NaN-NaN``, ``0000-00-00 00:00:00``, ``09/03/2024 10:00``,
the empty string) gives null.  The result does not depend on the session time zone: text
without an offset gets an explicit ``Z`` before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MILLIS_PATTERN = r"^[0-9]{13}$"
EPOCH_SECONDS_PATTERN = r"^[0-9]{10}$"
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_event_time(raw: Column | str) -> Column:
    """UTC timestamp of a raw event-time text, or null where it cannot be read."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    with_zone = F.when(raw.rlike(OFFSET_PATTERN), raw).otherwise(F.concat(raw, F.lit("Z")))
    return (
        F.when(raw.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(raw.cast("long")))
        .when(raw.rlike(EPOCH_SECONDS_PATTERN), F.timestamp_seconds(raw.cast("long")))
        .when(raw.rlike(DATETIME_PATTERN), with_zone.try_cast("timestamp"))
    )
