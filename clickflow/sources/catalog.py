"""Catalog tables over the raw and stored files, created in place without copying data.

Three tables, each partitioned by the six folder keys:

* ``events``: landing JSON, narrow view (``meta{session_long, date}``, ``params{cc}``);
* ``event_details``: the same landing JSON, wide view, event time kept as text;
* ``events_formatted``: the stored CSV event extract.

Landing folders are positional (``brand/tracker/channel/year/month/day``), so their
partitions are attached one by one with ``ALTER TABLE … ADD PARTITION … LOCATION``; the
extract uses ``key=value`` folders, which partition recovery finds by itself.  Every
statement is ``IF NOT EXISTS`` or idempotent, so repeating a call changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schemas import KEYS, NARROW_EVENT, WIDE_EVENT, EVENT_EXTRACT
from clickflow.spec import SpecLike, landing_folder, normalize

EVENTS = "events"
EVENT_DETAILS = "event_details"
EVENTS_FORMATTED = "events_formatted"


def _ddl_columns(schema: T.StructType) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    return ", ".join(cols + [f"`{k}` string" for k in KEYS])


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create(spark: SparkSession, name: str, schema: T.StructType, fmt: str, location: str, options: dict) -> None:
    opts = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` ({_ddl_columns(schema)}) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"PARTITIONED BY ({', '.join(KEYS)}) LOCATION {_quote(location)}"
    )


def register_tables(
    spark: SparkSession, landing_root: str, extract_root: str, prefix: str = "", multi_line: bool = False
) -> DataFrame:
    """Create the three tables if absent; one row per table with its format and keys.

    The extract table reads its files line by line, so an open quote spoils only its own line;
    ``multi_line`` is for an extract whose quoted values hold line breaks.
    """
    from clickflow.sources.sinks import CSV_READ_OPTIONS

    _create(spark, prefix + EVENTS, NARROW_EVENT, "json", landing_root, {"mode": "PERMISSIVE"})
    _create(spark, prefix + EVENT_DETAILS, WIDE_EVENT, "json", landing_root, {"mode": "PERMISSIVE"})
    _create(spark, prefix + EVENTS_FORMATTED, EVENT_EXTRACT, "csv", extract_root, CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()})
    return registered_tables(spark, prefix)


def registered_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """``table_name``, ``format`` and ``partition_columns`` of the three tables."""
    rows = []
    for name in (EVENTS, EVENT_DETAILS, EVENTS_FORMATTED):
        full = prefix + name
        detail = spark.sql(f"DESCRIBE TABLE EXTENDED `{full}`").where(F.col("col_name") == "Provider")
        provider = detail.first()["data_type"]
        parts = [c.name for c in spark.catalog.listColumns(full) if c.isPartition]
        rows.append((full, provider, parts))
    schema = "table_name string, format string, partition_columns array<string>"
    return spark.createDataFrame(rows, schema)


def add_partition(spark: SparkSession, landing_root: str, spec: SpecLike, prefix: str = "") -> None:
    """Attach one positional landing folder to both JSON tables; repeating it is harmless.

    The spec is validated first, so an unsafe value never reaches a statement or a path.
    """
    s = normalize(spec)
    values = ", ".join(f"{k}={_quote(s[k])}" for k in KEYS)
    location = f"{landing_root.rstrip('/')}/{landing_folder(s)}"
    for name in (EVENTS, EVENT_DETAILS):
        spark.sql(
            f"ALTER TABLE `{prefix + name}` ADD IF NOT EXISTS PARTITION ({values}) LOCATION {_quote(location)}"
        )


def discover_partitions(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Recover the extract's key=value folders as partitions and list them (keys as strings)."""
    name = prefix + EVENTS_FORMATTED
    spark.catalog.recoverPartitions(name)
    listed = spark.sql(f"SHOW PARTITIONS `{name}`")
    parts = F.split(listed["partition"], "/")
    return listed.select(*[_folder_value(parts.getItem(i)).alias(k) for i, k in enumerate(KEYS)])


def _folder_value(part):
    # Folder names percent-encode special characters; a literal '+' stays a plus.
    raw = F.substring_index(part, "=", -1)
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def table(spark: SparkSession, name: str, prefix: str = "") -> DataFrame:
    return spark.table(prefix + name)
