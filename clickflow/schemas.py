"""Column names and schemas shared by every dataset.

Every dataset is partitioned by the six folder keys below, always strings (leading zeros
such as month ``03`` are part of the value).
"""

from pyspark.sql import types as T

# The six folder keys, in path order.
KEYS = ("brand", "tracker", "channel", "year", "month", "day")

# Device ids that mark a missing device: the empty string and a CSV header read as data.
PLACEHOLDER_DEVICE_IDS = ("", "device_id")

_S = T.StringType()

KEY_FIELDS = [T.StructField(k, _S) for k in KEYS]

META = T.StructType([T.StructField("session_long", _S), T.StructField("date", _S)])
NARROW_PARAMS = T.StructType([T.StructField("cc", _S)])
EXTRA = T.StructType([T.StructField("user_type", _S), T.StructField("language", _S)])
WIDE_PARAMS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("cc", _S),
        T.StructField("long", _S),
        T.StructField("lat", _S),
        T.StructField("extra", EXTRA),
    ]
)
# Wide params without the profile, for jobs that never read it: a bad value there
# then cannot fail a load.
DETAIL_PARAMS = T.StructType([f for f in WIDE_PARAMS.fields if f.name != "extra"])

# Raw JSON event, narrow view: device, raw time and country.
NARROW_EVENT = T.StructType([T.StructField("meta", META), T.StructField("params", NARROW_PARAMS)])
# Raw JSON event, wide view: user, coordinates, profile; the time stays text.
WIDE_EVENT = T.StructType([T.StructField("meta", META), T.StructField("params", WIDE_PARAMS)])
DETAIL_EVENT = T.StructType([T.StructField("meta", META), T.StructField("params", DETAIL_PARAMS)])

# Flat event extract.
EVENT_COLUMNS = ("device_id", "event_time", "country")
EVENT_EXTRACT = T.StructType([T.StructField(c, _S) for c in EVENT_COLUMNS])

# Flat detail extract.
DETAIL_COLUMNS = ("device_id", "event_time", "country", "longitude", "latitude", "user_id")
DETAIL_EXTRACT = T.StructType(
    [
        T.StructField("device_id", _S),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("country", _S),
        T.StructField("longitude", _S),
        T.StructField("latitude", _S),
        T.StructField("user_id", _S),
    ]
)

DAU = T.StructType([T.StructField("country", _S), T.StructField("customer_count", T.LongType())])


def with_keys(schema: T.StructType) -> T.StructType:
    """The schema followed by the six string folder keys."""
    return T.StructType(list(schema.fields) + KEY_FIELDS)
