"""Continuous ingestion of landing files with Structured Streaming.

The landing root is watched as a file stream (``<root>/<brand>/<tracker>/<channel>/<year>/
<month>/<day>/<file>``).  Spark's file source records in its checkpoint which files it has
read, so each file is read once, across restarts too.

* :func:`start_extract` appends the event extract, the detail extract and the quarantine of
  malformed lines, each through a file sink: a file sink commits a batch's files in its
  ``_spark_metadata`` log, so readers never see a partial batch and a restarted batch is not
  appended twice.
* :func:`start_dau` keeps daily active devices per partition and country up to date.  Every
  micro-batch stores its distinct devices per partition and country, then counts the devices
  of just the partitions that changed anew (reading only those partitions).  A file counts
  however late it comes, and replaying a batch rewrites the same devices, so the DAU stays
  exact after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.time import parse_event_time
from clickflow.operators.active import counted_rows
from clickflow.schemas import KEYS
from clickflow.sources import landing
from clickflow.sources.sinks import replace_partitions
from clickflow.spec import output_folder

# Files are new whatever their modification time; Spark's own limit is a week behind the newest.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None, numbered: bool = True
) -> DataFrame:
    """Streaming lines of landing files: ``source_path``, ``line_no``, ``line`` and the keys.

    ``numbered`` reads each file whole to number its lines (for the quarantine); without it
    files are read line by line and ``line_no`` is null.
    """
    reader = spark.readStream.format("text")
    reader = reader.option("wholetext", True) if numbered else reader.option("lineSep", "\n")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(f"{landing_root.rstrip('/')}/*/*/*/*/*/*/*")
    path = landing._relative_path(F.col("_metadata.file_path")).alias("source_path")
    if numbered:
        return landing.split_lines(raw.select(path, "value"))
    lines = raw.select(path, F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    return lines.select("*", *landing.folder_keys("source_path"))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*KEYS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_extract(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the three ingestion streams: ``events/``, ``event_details/`` and ``quarantine/``."""
    out, cp = out_root.rstrip("/"), checkpoint_root.rstrip("/")
    # Each stream has its own file source.  The extracts read files line by line, split
    # across tasks whatever a file's size; only the quarantine, which reports line numbers,
    # reads each file whole.
    plain = read_landing_stream(spark, landing_root, max_files_per_trigger, numbered=False)
    numbered = landing.flat_lines(read_landing_stream(spark, landing_root, max_files_per_trigger), wide=True)
    events = landing.flat_events(plain, wide=True)
    extract = events.select(*KEYS, "device_id", "event_time", "country")
    details = events.select(
        *KEYS, "device_id", parse_event_time(F.col("event_time")).alias("event_time"),
        "country", "longitude", "latitude", "user_id",
    )
    malformed = numbered.where(F.col("malformed")).select(*KEYS, "source_path", "line_no", "line")
    return [
        _file_sink(extract, f"{out}/events", f"{cp}/events", available_now, interval),
        _file_sink(details, f"{out}/event_details", f"{cp}/event_details", available_now, interval),
        _file_sink(malformed, f"{out}/quarantine", f"{cp}/quarantine", available_now, interval),
    ]


DEVICES = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("device_id", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in KEYS]
    + [T.StructField("batch_id", T.LongType())]
)


def _merge_dau(out_root: str):
    devices_root = f"{out_root}/_dau_devices"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        devices = batch.distinct().withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            # One row per partition the batch touched.
            changed = [{k: r[k] for k in KEYS} for r in devices.select(*KEYS).distinct().toLocalIterator()]
            if not changed:
                return
            # Devices are kept per partition and batch; a replayed batch replaces its own.
            (
                devices.select("country", "device_id", *KEYS, "batch_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*KEYS, "batch_id")
                .parquet(devices_root)
            )
        finally:
            devices.unpersist()
        # List only the changed partitions' folders, however long the stream has run.
        folders = [f"{devices_root}/{output_folder(c)}" for c in changed]
        history = spark.read.schema(DEVICES).option("basePath", devices_root).parquet(*folders)
        totals = history.groupBy(*KEYS, "country").agg(F.count_distinct("device_id").alias("customer_count"))
        replace_partitions(totals.select(*KEYS, "country", "customer_count"), f"{out_root}/dau", changed)

    return merge


def start_dau(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the DAU stream writing ``dau/`` (and its devices) under ``out_root``."""
    lines = read_landing_stream(spark, landing_root, max_files_per_trigger, numbered=False)
    events = landing.events_only(landing.flat_lines(lines))
    counted = counted_rows(events.select(*KEYS, "device_id", "country"))
    writer = (
        counted.writeStream.foreachBatch(_merge_dau(out_root.rstrip("/")))
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/dau")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_dau(spark: SparkSession, out_root: str) -> DataFrame:
    """The DAU maintained by :func:`start_dau`."""
    from clickflow.schemas import DAU, with_keys

    return spark.read.schema(with_keys(DAU)).parquet(f"{out_root.rstrip('/')}/dau").select(
        *KEYS, "country", "customer_count"
    )


def read_output(spark: SparkSession, out_root: str, dataset: str) -> DataFrame:
    """``events``, ``event_details`` or ``quarantine`` as committed by :func:`start_extract`.

    The file sink's log lists the committed files, so a batch that was stopped mid-write
    never shows; folder keys are read as strings.
    """
    from clickflow.plans.jobs import SCHEMAS

    schema = SCHEMAS[dataset]
    df = spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/{dataset}")
    data = [f.name for f in schema.fields if f.name not in KEYS]
    return df.select(*KEYS, *data) if dataset != "quarantine" else df.select(*data)
