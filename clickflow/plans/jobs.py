"""The daily load and the jobs built on it: backfills, request-driven and incremental loads.

A load of one or more partitions reads each landing folder once, parses every line once and
keeps the parse (flat columns only) persisted while three outputs are written from it, in
this order: the event extract (``events/``), daily active devices per country (``dau/``)
and the detail extract (``event_details/``).  Each write replaces exactly the loaded
partitions (see :mod:`clickflow.sources.sinks`), so a rerun, a restart after a stop or a
reload after a late file leaves the outputs of one clean load.  Malformed lines fail the
load before any write (failfast) or go to ``quarantine/`` (permissive).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.time import parse_event_time
from clickflow.operators import geo
from clickflow.operators.active import dau_by_country
from clickflow.schemas import DAU, DETAIL_EXTRACT, EVENT_EXTRACT, KEYS, with_keys
from clickflow.sources import landing
from clickflow.sources.sinks import PARQUET, check_format, read_any_format, read_partitioned, replace_partitions
from clickflow.spec import SpecLike, distinct_specs, partition_set_predicate

log = logging.getLogger(__name__)

EVENTS_DIR = "events"
DAU_DIR = "dau"
DETAILS_DIR = "event_details"
QUARANTINE_DIR = "quarantine"
STAGES = (EVENTS_DIR, DAU_DIR, DETAILS_DIR)

QUARANTINE = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("line", T.StringType())]
)
SCHEMAS = {
    EVENTS_DIR: with_keys(EVENT_EXTRACT),
    DAU_DIR: with_keys(DAU),
    DETAILS_DIR: with_keys(DETAIL_EXTRACT),
    QUARANTINE_DIR: with_keys(QUARANTINE),
}


class LoadError(RuntimeError):
    """A load refused or stopped: malformed input in failfast mode, or a failed stage."""


@dataclass
class StageReport:
    dataset: str
    rows: int
    seconds: float
    path: str
    #: Rows written per partition, by its key values.
    partition_rows: dict[tuple[str, ...], int] = field(default_factory=dict)


@dataclass
class LoadReport:
    """What a load wrote: the partitions, the stages in order and the quarantined lines."""

    partitions: list[dict[str, str]]
    stages: list[StageReport] = field(default_factory=list)
    quarantined: int = 0

    def seconds(self) -> dict[str, float]:
        return {s.dataset: s.seconds for s in self.stages}


def output_path(out_root: str, dataset: str) -> str:
    return f"{out_root.rstrip('/')}/{dataset}"


def read_output(spark: SparkSession, out_root: str, dataset: str, fmt: str | None = PARQUET) -> DataFrame:
    """A dataset written by a load, keys as strings; ``quarantine`` is always Parquet.

    Without a format (None), partitions may be stored in different ones, as load requests ask for,
    and ``output_format`` tells each row's.
    """
    if fmt is None:
        return read_any_format(spark, output_path(out_root, dataset), SCHEMAS[dataset])
    fmt = PARQUET if dataset == QUARANTINE_DIR else check_format(fmt)
    return read_partitioned(spark, output_path(out_root, dataset), SCHEMAS[dataset], fmt)


def parse_for_load(lines: DataFrame) -> DataFrame:
    """Flat fields of every line, with the text kept only for malformed lines.

    Blank lines stay (flagged ``blank``) so per-split line counts can come from the same
    rows; the line number or position columns of the input pass through.
    """
    parsed = landing.flat_lines(lines, wide=True)
    place = [c for c in ("line_no", *landing.POSITION) if c in lines.columns]
    return parsed.select(
        *KEYS,
        "source_path",
        *place,
        F.when(F.col("malformed"), F.col("line")).alias("line"),
        "malformed",
        "blank",
        "device_id",
        "event_time",
        "country",
        "longitude",
        "latitude",
        "user_id",
    )


def events_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("malformed") & ~F.col("blank"))


def event_rows(parsed: DataFrame) -> DataFrame:
    """Event extract rows: device, raw event time, country and the keys."""
    return events_of(parsed).select(*KEYS, "device_id", "event_time", "country")


def detail_rows(parsed: DataFrame) -> DataFrame:
    """Detail extract rows: the event time parsed to UTC, coordinates and user as text."""
    return events_of(parsed).select(
        *KEYS, "device_id", parse_event_time(F.col("event_time")).alias("event_time"),
        "country", "longitude", "latitude", "user_id",
    )


def dau_rows(parsed: DataFrame) -> DataFrame:
    return dau_by_country(event_rows(parsed))


def _partition_rows(parsed: DataFrame) -> tuple[dict[tuple[str, ...], int], dict[tuple[str, ...], int]]:
    """Malformed lines and events per partition, for those that have any; one row per folder comes back."""
    event = ~F.col("malformed") & ~F.col("blank")
    rows = parsed.groupBy(*KEYS).agg(F.count_if("malformed").alias("bad"), F.count_if(event).alias("events")).collect()
    bad, events = ({tuple(r[k] for k in KEYS): r[name] for r in rows if r[name]} for name in ("bad", "events"))
    return bad, events


def _stage(
    report: LoadReport, dataset: str, df: DataFrame, out_root: str, fmt: str, counts: dict[tuple[str, ...], int] | None
) -> None:
    started = time.monotonic()
    counts = replace_partitions(df, output_path(out_root, dataset), report.partitions, fmt, counts)
    report.stages.append(
        StageReport(dataset, sum(counts.values()), time.monotonic() - started, output_path(out_root, dataset), counts)
    )
    log.info("wrote %s: %d rows in %.2f s", dataset, report.stages[-1].rows, report.stages[-1].seconds)


def load_partitions(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    specs: Iterable[SpecLike],
    mode: str = landing.FAILFAST,
    fmt: str = PARQUET,
    arrived_by: str | None = None,
    stages: Sequence[str] = STAGES,
) -> LoadReport:
    """Load the landing folders of ``specs`` into events/, dau/ and event_details/.

    Every spec is validated and every folder checked before anything is written; repeated
    specs load once.  ``arrived_by`` loads only files that arrived by then.  ``stages``
    limits which outputs are written (all three by default), in their fixed order.
    Raises :class:`LoadError` in failfast mode when a line is malformed.
    """
    fmt = check_format(fmt)
    if mode not in (landing.FAILFAST, landing.PERMISSIVE):
        raise ValueError(f"mode must be {landing.FAILFAST!r} or {landing.PERMISSIVE!r}")
    partitions = distinct_specs(specs)
    report = LoadReport(partitions)
    if not partitions:
        return report
    lines = landing.read_positioned_lines(spark, landing_root, partitions, arrived_by=arrived_by)
    parsed = parse_for_load(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass fills the cache and counts the rows of every output but DAU, so these are written
        # straight from the parse.
        bad_counts, event_counts = _partition_rows(parsed)
        bad = sum(bad_counts.values())
        # Only malformed lines need their line number; the per-split counts come from the
        # persisted parse, so the files are read once, and are built only when needed.
        bad_rows = parsed.where(F.col("malformed")).select(*KEYS, "source_path", *landing.POSITION, "line")
        if bad:
            malformed = landing.number_lines(bad_rows, landing.split_offsets(parsed))
        else:
            malformed = bad_rows.withColumn("line_no", F.lit(None).cast("long"))
        malformed = malformed.select(*KEYS, "source_path", "line_no", "line")
        if bad and mode == landing.FAILFAST:
            first = malformed.select("source_path", "line_no").first()
            raise LoadError(
                f"{bad} malformed landing line(s), first at {first['source_path']}:{first['line_no']}"
            )
        replace_partitions(malformed, output_path(out_root, QUARANTINE_DIR), partitions, PARQUET, bad_counts)
        report.quarantined = bad
        outputs = {EVENTS_DIR: event_rows, DAU_DIR: dau_rows, DETAILS_DIR: detail_rows}
        for dataset in STAGES:
            if dataset in stages:
                counts = None if dataset == DAU_DIR else event_counts
                _stage(report, dataset, outputs[dataset](parsed), out_root, fmt, counts)
    finally:
        parsed.unpersist()
    return report


def daily_load(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    spec: SpecLike,
    mode: str = landing.FAILFAST,
    fmt: str = PARQUET,
) -> LoadReport:
    """Load one day's landing folder: event extract, DAU by country, detail extract."""
    return load_partitions(spark, landing_root, out_root, [spec], mode, fmt)


def written_dau(spark: SparkSession, out_root: str, specs: Iterable[SpecLike], fmt: str = PARQUET) -> DataFrame:
    """The DAU rows stored for the given partitions."""
    cond = partition_set_predicate(list(specs))
    return read_output(spark, out_root, DAU_DIR, fmt).where(cond).select(*KEYS, "country", "customer_count")


def written_country_grid(
    spark: SparkSession,
    out_root: str,
    specs: Iterable[SpecLike],
    country: str,
    box: geo.Box,
    cell_m: float = geo.DEFAULT_CELL_M,
    fmt: str = PARQUET,
    by: list[str] | None = None,
) -> DataFrame:
    """One country's density grid from the detail extract stored for the given partitions.

    With ``by`` (folder keys), each group of partitions has a grid of its own.
    """
    details = read_output(spark, out_root, DETAILS_DIR, fmt).where(partition_set_predicate(list(specs)))
    return geo.country_distribution(details, country, box, cell_m, by=by)


def load_to_map(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    specs: Iterable[SpecLike],
    country: str,
    box: geo.Box,
    cell_m: float = geo.DEFAULT_CELL_M,
) -> DataFrame:
    """Load landing folders and map where one country's events happen, per folder.

    The map comes from the stored detail extract, so a rerun gives the same one.  Malformed lines go
    to the quarantine; a box that can't be projected is refused when it is made, before any load.
    """
    partitions = distinct_specs(specs)
    load_partitions(spark, landing_root, out_root, partitions, landing.PERMISSIVE)
    return written_country_grid(spark, out_root, partitions, country, box, cell_m, by=list(KEYS))


def serve_requests(
    spark: SparkSession, requests: DataFrame, landing_root: str, out_root: str
) -> DataFrame:
    """Serve load requests: ``request_id`` and ``status`` (rejected, no_source or loaded).

    The plan is computed in Spark (validation, one deciding request per partition); only
    the distinct partitions to load come back to the driver, one row each, to run one load
    per output format.  A failing partition does not stop the others; its requests get
    status ``failed``.  For each partition the log names the deciding request, the stages run,
    the partition's rows and the seconds of the load that it was part of.
    """
    from clickflow.operators.requests import load_plan, spec_reason, spec_value

    plan_rows = load_plan(requests).collect()
    folders = landing.existing_folders(spark, landing_root, [{k: r[k] for k in KEYS} for r in plan_rows])
    status_of: dict[tuple[str, ...], str] = {}
    by_format: dict[str, list[dict[str, str]]] = {}
    request_of = {tuple(r[k] for k in KEYS): r["request_id"] for r in plan_rows}
    for r in plan_rows:
        key = tuple(r[k] for k in KEYS)
        if key in folders:
            by_format.setdefault(r["output_format"], []).append(dict(zip(KEYS, key)))
        else:
            status_of[key] = "no_source"
    groups = list(by_format.items())
    for fmt, specs in groups:
        try:
            report = load_partitions(spark, landing_root, out_root, specs, landing.PERMISSIVE, fmt)
            for s in specs:
                key = tuple(s[k] for k in KEYS)
                status_of[key] = "loaded"
                log.info("request %s loaded %s as %s: %s", request_of[key], "/".join(key), fmt,
                         [(st.dataset, st.partition_rows[key], round(st.seconds, 2)) for st in report.stages])
        except Exception as exc:
            log.error("load of %d partition(s) as %s failed: %s", len(specs), fmt, exc)
            if len(specs) > 1:
                groups += [(fmt, [s]) for s in specs]  # each on its own, so that only the faulty ones fail
            else:
                status_of[tuple(specs[0][k] for k in KEYS)] = "failed"
    outcome = spark.createDataFrame(
        [(*k, v) for k, v in status_of.items()],
        T.StructType([*[T.StructField(k, T.StringType()) for k in KEYS], T.StructField("status", T.StringType())]),
    )
    reqs = requests.select(
        "request_id",
        (spec_reason(F.col("spec")) == "ok").alias("valid"),
        *[spec_value(F.col("spec"), k).alias(k) for k in KEYS],
    )
    joined = reqs.join(outcome, [reqs[k].eqNullSafe(outcome[k]) for k in KEYS] + [reqs["valid"]], "left")
    return joined.select(
        reqs["request_id"],
        F.when(~reqs["valid"], F.lit("rejected")).otherwise(F.coalesce(outcome["status"], F.lit("no_source"))).alias("status"),
    )


def dau_job(
    spark: SparkSession, extract_root: str, out_root: str, spec: SpecLike | None = None, fmt: str = PARQUET
) -> DataFrame:
    """DAU by country from the stored CSV extract for a (partial) spec, written to ``dau/``.

    Every extract partition the spec matches is replaced, including those left without a
    counted device.  The matching partitions are listed from the data (one row each).
    """
    from clickflow.operators.filters import partition_filter
    from clickflow.sources.extract_csv import read_extract

    rows = partition_filter(read_extract(spark, extract_root), spec)
    matching = [{k: r[k] for k in KEYS} for r in rows.select(*KEYS).distinct().toLocalIterator()]
    dau = dau_by_country(rows)
    replace_partitions(dau, output_path(out_root, DAU_DIR), matching, fmt)
    return written_dau(spark, out_root, matching, fmt) if matching else dau.limit(0)


STATE_DIR = "_load_state"


def last_run_time(spark: SparkSession, out_root: str) -> int | None:
    """The run time, in microseconds since 1970 UTC, recorded by the previous incremental load, or None before the first."""
    from pyspark.sql.utils import AnalysisException

    try:
        row = spark.read.parquet(output_path(out_root, STATE_DIR)).agg(F.unix_micros(F.max("run_time"))).first()
    except AnalysisException:
        return None
    return row[0]


def incremental_load(
    spark: SparkSession, landing_root: str, out_root: str, run_time: str, fmt: str = PARQUET
) -> LoadReport:
    """Reload, whole, every landing folder that received a file since the previous run.

    Files count as arrived by ``run_time`` (ISO timestamp with zone) if modified by then.
    The run time is recorded under ``_load_state/`` after the loads succeed, so a failed run
    is retried in full next time.
    """
    previous = last_run_time(spark, out_root)
    after = None if previous is None else F.timestamp_micros(F.lit(previous))
    files = landing.read_landing_lines(
        spark, landing_root, arrived_after=after, arrived_by=run_time, per_file=True
    )
    changed = [{k: r[k] for k in KEYS} for r in files.select(*KEYS).distinct().toLocalIterator()]
    report = load_partitions(spark, landing_root, out_root, changed, landing.PERMISSIVE, fmt, arrived_by=run_time)
    state = spark.createDataFrame([(run_time,)], "run_time string").select(
        F.col("run_time").cast("timestamp").alias("run_time")
    )
    state.write.mode("append").parquet(output_path(out_root, STATE_DIR))
    return report


def volume_report(
    spark: SparkSession, landing_root: str, out_root: str, fmt: str = PARQUET
) -> DataFrame:
    """Rows, files and bytes per dataset and partition: landing JSON and the three outputs.

    Raw rows are non-blank lines; raw files and bytes are the landing files and their
    sizes.  Output files and bytes are those of the stored part files of each partition.
    """
    from clickflow.functions.json_events import is_blank

    def per_partition(df: DataFrame, dataset: str, counted) -> DataFrame:
        files = df.groupBy(*KEYS, F.col("_metadata.file_path").alias("f")).agg(
            F.count(F.when(counted, 1)).alias("rows"), F.max("_metadata.file_size").alias("size")
        )
        return files.groupBy(*KEYS).agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.sum("size").cast("long").alias("bytes"),
        ).select(F.lit(dataset).alias("dataset"), *KEYS, "rows", "files", "bytes")

    raw_lines = spark.read.text(landing_root, recursiveFileLookup=True).select(
        "value", "_metadata", *landing.folder_keys(landing._relative_path(F.col("_metadata.file_path")))
    )
    parts = [per_partition(raw_lines, "raw", ~is_blank("value"))]
    for dataset in STAGES:
        stored = read_output(spark, out_root, dataset, fmt).select("*", "_metadata")
        parts.append(per_partition(stored, dataset, F.lit(True)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def catalog_load(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    specs: Iterable[SpecLike],
    prefix: str = "",
    fmt: str = "csv",
) -> DataFrame:
    """The daily load through catalog tables, ending with DAU read from the extract table.

    Registers the tables if absent, attaches each spec's landing folder, writes the three
    outputs (the event extract as CSV under ``events/``), recovers the extract table's
    partitions and counts DAU from the extract read back through the table.
    """
    from clickflow.operators.filters import partition_filter
    from clickflow.sources import catalog

    partitions = distinct_specs(specs)
    catalog.register_tables(spark, landing_root, output_path(out_root, EVENTS_DIR), prefix, multi_line=True)
    for s in partitions:
        catalog.add_partition(spark, landing_root, s, prefix)
    load_partitions(spark, landing_root, out_root, partitions, landing.PERMISSIVE, fmt)
    catalog.discover_partitions(spark, prefix)
    extract = catalog.table(spark, catalog.EVENTS_FORMATTED, prefix)
    rows = partition_filter(extract, None).where(partition_set_predicate(partitions))
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("device_id", "country")})
    return dau_by_country(rows)
