"""Data-quality reports: coordinates, event times, landing lines and stored CSV lines.

Every report is one aggregation keyed by a partition or a file, so its output is bounded by
the number of partitions or files, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.coords import coordinate_class
from clickflow.functions.json_events import is_blank, is_malformed, parse_line
from clickflow.functions.time import parse_event_time
from clickflow.schemas import KEYS
from clickflow.sources.events import folder_date
from clickflow.sources.landing import folder_keys

COORDINATE_CLASSES = ("missing", "unreadable", "out_of_range", "zero_point", "usable")

# The declared event schema: object paths and the keys allowed at each.
DECLARED_KEYS = {
    "": ("meta", "params"),
    "meta": ("session_long", "date"),
    "params": ("user_id", "cc", "long", "lat", "extra"),
    "params.extra": ("user_type", "language"),
}
# The declared text leaves.
DECLARED_LEAVES = (
    "meta.session_long",
    "meta.date",
    "params.user_id",
    "params.cc",
    "params.long",
    "params.lat",
    "params.extra.user_type",
    "params.extra.language",
)


def coordinate_quality(events: DataFrame) -> DataFrame:
    """Per partition: events and how many fall in each coordinate class (repeats counted)."""
    cls = coordinate_class(F.col("params.long"), F.col("params.lat"))
    rows = events.select(*KEYS, cls.alias("cls"))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in COORDINATE_CLASSES],
    )


def _utc_midnight(date: Column) -> Column:
    # The text carries an explicit zone, so the session time zone plays no part.
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T00:00:00Z")).cast("timestamp")


def late_events(events: DataFrame) -> DataFrame:
    """Per partition: events whose own UTC time is on, before or after the folder's day."""
    rows = events.select(
        *KEYS,
        parse_event_time(F.col("meta.date")).alias("t"),
        _utc_midnight(folder_date()).alias("start"),
        _utc_midnight(F.date_add(folder_date(), 1)).alias("end"),
    )
    t = F.col("t")
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(t.isNull(), 1)).alias("unparsed"),
        F.count(F.when((t >= F.col("start")) & (t < F.col("end")), 1)).alias("same_day"),
        F.count(F.when(t < F.col("start"), 1)).alias("earlier"),
        F.count(F.when(t >= F.col("end"), 1)).alias("later"),
    )


def _folder(lines: DataFrame) -> DataFrame:
    return lines.select("*", *folder_keys("source_path"))


def duplicate_delivery(lines: DataFrame) -> DataFrame:
    """Per landing folder: non-blank lines, distinct texts and repeats (byte-exact texts)."""
    rows = _folder(lines).where(~is_blank("line"))
    return (
        rows.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_lines"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that are neither blank nor one JSON object, with where they were found."""
    return lines.where(is_malformed("line")).select("source_path", "line_no", "line")


def _object_keys(line: Column, path: str) -> Column:
    text = line if path == "" else F.get_json_object(line, f"$.{path}")
    return F.json_object_keys(text)


def _unknown_keys(line: Column, v: Column, path: str) -> Column:
    allowed = F.array(*[F.lit(k) for k in DECLARED_KEYS[path]])
    # A text value may hold JSON too; only objects have keys.
    keys = _object_keys(line, path)
    if path:
        kind = F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))
        keys = F.when(F.coalesce(kind.startswith("OBJECT"), F.lit(True)), keys)
    keys = F.coalesce(keys, F.array().cast("array<string>"))
    prefix = "" if path == "" else f"{path}."
    unknown = F.array_except(keys, allowed)
    return F.transform(unknown, lambda k: F.concat(F.lit(prefix), k))


def _is_number(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))
    return F.coalesce(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per folder, path and kind: lines carrying an undeclared key or a number in a text leaf.

    Only lines that are one JSON object count.  Undeclared keys are collected at the top
    level and inside the ``meta``, ``params`` and ``params.extra`` objects (keys inside an
    undeclared key are not visited); number values are checked at the eight declared leaves.
    Each line counts once per (path, kind) it shows.
    """
    parsed = _folder(lines).withColumn("_v", parse_line("line"))
    objects = parsed.where(~is_blank("line") & ~is_malformed("line"))
    line = F.col("line")
    unknown = F.array_distinct(F.flatten(F.array(*[_unknown_keys(line, F.col("_v"), p) for p in DECLARED_KEYS])))
    numbers = F.filter(
        F.array(*[F.when(_is_number(F.col("_v"), p), F.lit(p)) for p in DECLARED_LEAVES]),
        lambda x: x.isNotNull(),
    )
    found = F.concat(
        F.transform(unknown, lambda p: F.struct(p.alias("path"), F.lit("unknown_key").alias("kind"))),
        F.transform(numbers, lambda p: F.struct(p.alias("path"), F.lit("number_value").alias("kind"))),
    )
    exploded = objects.select(*KEYS, F.explode(found).alias("f"))
    return exploded.groupBy(*KEYS, F.col("f.path").alias("path"), F.col("f.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def partition_listing(lines: DataFrame) -> DataFrame:
    """Per landing folder: files, lines and the first and last file arrival."""
    return _folder(lines).groupBy(*KEYS).agg(
        F.count_distinct("source_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def late_files(lines: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Landing files that arrived later than their folder's day end plus ``grace_hours``."""
    files = _folder(lines).groupBy(*KEYS, "source_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines")
    )
    day_end = _utc_midnight(F.date_add(folder_date(), 1))
    hours = (F.unix_micros("arrived_at") - F.unix_micros(day_end)) / F.lit(3.6e9)
    late = files.withColumn("hours_late", hours.cast("double"))
    return late.where(F.col("hours_late") > F.lit(float(grace_hours))).select(
        *KEYS, "source_path", "arrived_at", "lines", "hours_late"
    )


# A CSV field: double-quoted with inner quotes doubled, or bare text without commas that
# does not open a quote.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_THREE_FIELDS = rf"^{_FIELD},{_FIELD},{_FIELD}$"


def csv_line_problem(line: Column) -> Column:
    """Why a CSV data line is not one record of three fields: ``blank``, ``bad_quote``,
    ``field_count``, or null for a good line."""
    return (
        F.when(line.isNull() | line.rlike(r"^\s*$"), F.lit("blank"))
        .when(~line.rlike(_WELL_QUOTED), F.lit("bad_quote"))
        .when(~line.rlike(_THREE_FIELDS), F.lit("field_count"))
    )


def csv_quarantine(extract_lines: DataFrame) -> DataFrame:
    """Data lines (line 1 is the header) of stored CSV files that are not a 3-field record."""
    rows = extract_lines.where(F.col("line_no") > 1).withColumn("reason", csv_line_problem(F.col("line")))
    return rows.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
