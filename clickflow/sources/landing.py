"""Raw landing JSON: positional folders ``<brand>/<tracker>/<channel>/<year>/<month>/<day>/``.

Landing files are read line by line and split across tasks like any text input, however
large a single file grows.  Each line still gets its 1-based line number in its file for
quarantine reports: the lines of one file split arrive in order within one task, so a small
table of per-split line counts (one row per split, summed per file in split order) turns a
row's position within its split into its line number.  Lines are then parsed
once into a VARIANT to tell events from malformed lines (see
:mod:`clickflow.functions.json_events`), and the declared fields are read with the event
schema.

The functions that take a ``lines`` DataFrame accept any DataFrame with ``source_path``
(relative to the landing root) and ``line`` columns, plus ``line_no`` where a quarantine is
wanted, whether it came from files or from a table of lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickflow.functions.json_events import is_blank, is_malformed, json_object, numbers_as_text
from clickflow.schemas import DETAIL_EVENT, KEYS, NARROW_EVENT, WIDE_EVENT
from clickflow.sources.paths import folders_with_files
from clickflow.spec import SpecLike, landing_folder

FAILFAST = "failfast"
PERMISSIVE = "permissive"



# Expected-result SQL (DuckDB dialect) of the permissive narrow and wide scans, over a table
# of landing lines.
_SCAN_LINES_SQL = """
WITH l AS (
  SELECT source_path, line, TRY_CAST(line AS JSON) AS j FROM event_lines
  WHERE NOT regexp_full_match(line, '\\s*')
), c AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM l
)
SELECT {fields},
       split_part(source_path, '/', 1) AS brand, split_part(source_path, '/', 2) AS tracker,
       split_part(source_path, '/', 3) AS channel, split_part(source_path, '/', 4) AS year,
       split_part(source_path, '/', 5) AS month, split_part(source_path, '/', 6) AS day,
       CASE WHEN NOT ok THEN line END AS corrupt_record
FROM c
"""
_META_SQL = """CASE WHEN ok AND json_type(j, '$.meta') = 'OBJECT' THEN struct_pack(
         session_long := j ->> '$.meta.session_long', date := j ->> '$.meta.date') END AS meta"""
JSON_EVENT_SCAN_SQL = _SCAN_LINES_SQL.format(
    fields=_META_SQL + """,
       CASE WHEN ok AND json_type(j, '$.params') = 'OBJECT' THEN struct_pack(
         cc := j ->> '$.params.cc') END AS params"""
)
JSON_DETAIL_SCAN_SQL = _SCAN_LINES_SQL.format(
    fields=_META_SQL + """,
       CASE WHEN ok AND json_type(j, '$.params') = 'OBJECT' THEN struct_pack(
         user_id := j ->> '$.params.user_id', cc := j ->> '$.params.cc',
         long := j ->> '$.params.long', lat := j ->> '$.params.lat',
         extra := CASE WHEN json_type(j, '$.params.extra') = 'OBJECT' THEN struct_pack(
           user_type := j ->> '$.params.extra.user_type',
           language := j ->> '$.params.extra.language') END) END AS params"""
)


class LandingError(RuntimeError):
    """A landing folder is missing, or a line is malformed in failfast mode."""


def _relative_path(file_uri: Column) -> Column:
    # The last seven parts of the file URI: six folder keys and the file name.  URIs
    # percent-encode, so decode, keeping a literal '+' a plus.  The URI is cut first, since this
    # runs for every line and a search through the whole URI tries each of its characters as a start.
    tail = F.regexp_extract(F.substring_index(file_uri, "/", -7), r"^([^/]+(/[^/]+){6})$", 1)
    return F.url_decode(F.regexp_replace(tail, r"\+", "%2B"))


def folder_keys(source_path: Column | str = "source_path") -> list[Column]:
    """The six folder keys, the first six parts of a relative landing path."""
    parts = F.split(F.col(source_path) if isinstance(source_path, str) else source_path, "/")
    return [parts.getItem(i).alias(k) for i, k in enumerate(KEYS)]


def folder_paths(root: str, specs: Iterable[SpecLike]) -> list[str]:
    return [f"{root.rstrip('/')}/{landing_folder(s)}" for s in specs]


def missing_folders(spark: SparkSession, root: str, specs: Iterable[SpecLike]) -> list[str]:
    """Landing folders of full specs that hold no file, found with one listing."""
    folders = [landing_folder(s) for s in specs]
    present = folders_with_files(spark, root, folders)
    return [f for f in folders if f not in present]


def read_landing_lines(
    spark: SparkSession,
    root: str,
    specs: Iterable[SpecLike] | None = None,
    arrived_after: Column | str | None = None,
    arrived_by: str | None = None,
    numbered: bool = True,
    per_file: bool = False,
) -> DataFrame:
    """``source_path``, ``line_no``, ``line``, ``arrived_at`` and the six folder keys.

    Reads every file under ``root``, or only the folders of the given full specs; a missing
    folder raises :class:`LandingError` before anything is read.  A file's arrival is its
    modification time; ``arrived_after`` (exclusive) and ``arrived_by`` (inclusive) take
    ISO timestamps (or a timestamp column) and keep only files that arrived in that span.

    With ``numbered`` (the default) every line gets its 1-based number in its file (see
    :func:`number_lines`); without it ``line_no`` is null, the choice for jobs that only
    count events.  Either way files are split across tasks, whatever their size.

    With ``per_file`` there is one row for each file that isn't empty, with null ``line_no`` and
    ``line``: the choice for jobs that only ask which files arrived, as no file is opened for it.
    """
    positioned = read_positioned_lines(spark, root, specs, arrived_after, arrived_by, per_file)
    if per_file or not numbered:
        return positioned.select(
            "source_path", F.lit(None).cast("long").alias("line_no"), *LINE_COLUMNS[2:]
        )
    return number_lines(positioned, split_offsets(positioned))


LINE_COLUMNS = ["source_path", "line_no", "line", "arrived_at", *KEYS]
# Columns that place a line within its file split: the split's first byte and a row id that
# increases along the split.
POSITION = ["_block", "_row"]


def read_positioned_lines(
    spark: SparkSession,
    root: str,
    specs: Iterable[SpecLike] | None = None,
    arrived_after: Column | str | None = None,
    arrived_by: str | None = None,
    per_file: bool = False,
) -> DataFrame:
    """Landing lines read split by split, with their position but without line numbers.

    Columns: ``source_path``, ``line``, ``arrived_at``, the six folder keys and the
    position columns ``_block`` and ``_row``; give rows their numbers with
    :func:`number_lines`.  The row ids depend only on the files and the split sizes, so two
    reads of the same files under the same settings give every line the same position.
    ``per_file`` is that of :func:`read_landing_lines`.
    """
    if specs is None:
        paths = [root]
    else:
        specs = list(specs)
        paths = folder_paths(root, specs)
        missing = missing_folders(spark, root, specs)
        if missing:
            raise LandingError(f"landing folder(s) not found: {missing}")
    # A line belongs to the split in which it starts, so a split's lines are consecutive
    # rows of one task, in file order.
    reader = spark.read.option("recursiveFileLookup", True)
    if per_file:
        files = reader.format("binaryFile").load(paths).where(F.col("_metadata.file_size") > 0)
        line = F.lit(None).cast("string")
    else:
        files, line = reader.text(paths, lineSep="\n"), F.col("value")
    raw = files.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        line.alias("line"),
    )
    raw = _arrival_filter(raw, arrived_after, arrived_by)
    lines = raw.select(
        _relative_path(F.col("_file")).alias("source_path"),
        "line",
        "arrived_at",
        "_block",
        F.monotonically_increasing_id().alias("_row"),
    )
    return lines.select("*", *folder_keys("source_path"))


def split_offsets(positioned: DataFrame) -> DataFrame:
    """One row per file split: ``source_path``, ``_block`` and ``_base``.

    A row's line number is ``_row + _base``: the lines of the file's earlier splits, plus
    the row's place after the first row of its own split.  ``positioned`` must hold every
    line of the files (blank lines included), as :func:`read_positioned_lines` gives them.
    """
    splits = positioned.groupBy("source_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("source_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return splits.select("source_path", "_block", (before - F.col("_first") + 1).alias("_base"))


def number_lines(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """``rows`` (with ``source_path`` and the position columns) given ``line_no``.

    ``offsets`` is :func:`split_offsets` of all the lines ``rows`` came from; ``rows`` may
    be any subset of them, such as the malformed lines alone.  Joined by shuffle, rows spread
    evenly, since no split holds more than one split's worth of lines.
    """
    joined = rows.join(offsets, ["source_path", "_block"])
    out = [c for c in rows.columns if c not in POSITION]
    at = out.index("line") if "line" in out else 0
    line_no = (F.col("_row") + F.col("_base")).alias("line_no")
    return joined.select(*out[:at], line_no, *out[at:])


def _arrival_filter(df: DataFrame, arrived_after: str | None, arrived_by: str | None) -> DataFrame:
    if arrived_after is not None:
        df = df.where(F.col("arrived_at") > F.lit(arrived_after).cast("timestamp"))
    if arrived_by is not None:
        df = df.where(F.col("arrived_at") <= F.lit(arrived_by).cast("timestamp"))
    return df


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of whole-file texts (``source_path``, ``value``).

    A final newline ends the last line rather than starting an empty one.
    """
    extra = [c for c in files.columns if c not in ("source_path", "value")]
    # One split per file: drop the single newline that ends the last line, then split.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    parts = files.select(
        "source_path", *extra, F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    return parts.select(
        "source_path",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        "line",
        *extra,
        *folder_keys("source_path"),
    )


def _event_schema(wide: bool, with_extra: bool = True) -> T.StructType:
    if not wide:
        return NARROW_EVENT
    return WIDE_EVENT if with_extra else DETAIL_EVENT


def _with_parse(lines: DataFrame, wide: bool, with_extra: bool = True) -> tuple[DataFrame, list[str]]:
    # from_json with the event schema reads the declared fields.  It leaves a
    # field null where its value has the wrong shape (an ``extra`` that is text) without
    # touching the rest, matches keys in exact case, and gives a number as its text.
    have_keys = all(k in lines.columns for k in KEYS)
    base = lines if have_keys else lines.select("*", *folder_keys("source_path"))
    parsed = base.select(
        "*",
        F.from_json(numbers_as_text("line"), _event_schema(wide, with_extra)).alias("_e"),
    )
    return parsed, base.columns


def parse_lines(lines: DataFrame, wide: bool = False, with_extra: bool = True) -> DataFrame:
    """Every line with its parse: ``meta``/``params`` structs, ``malformed`` and ``blank`` flags.

    The narrow view has ``meta{session_long, date}`` and ``params{cc}``; the wide view adds
    ``user_id``, ``long``, ``lat`` and, unless ``with_extra`` is false, ``extra{user_type,
    language}`` (null when it is not an object).  A struct is null when its key is absent or
    not an object, and both are null on lines that are not events.  Keys are taken from
    ``source_path`` when the input does not carry them already.
    """
    parsed, columns = _with_parse(lines, wide, with_extra)
    event = json_object("line")
    return parsed.select(
        *columns,
        F.when(event, F.col("_e.meta")).alias("meta"),
        F.when(event, F.col("_e.params")).alias("params"),
        is_malformed("line").alias("malformed"),
        is_blank("line").alias("blank"),
    )


def _flat_fields(wide: bool) -> dict[str, str]:
    fields = {"device_id": "meta.session_long", "event_time": "meta.date", "country": "params.cc"}
    if wide:
        fields.update({"longitude": "params.long", "latitude": "params.lat", "user_id": "params.user_id"})
    return fields


def flat_lines(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Lines with flat event fields.

    Columns: the input's columns plus ``device_id``, ``event_time`` (raw text), ``country``,
    and for the wide view ``longitude``, ``latitude``, ``user_id``; then ``malformed`` and
    ``blank``.  Fields are null on lines that are not events.
    """
    parsed, columns = _with_parse(lines, wide, with_extra=False)
    event = json_object("line")
    return parsed.select(
        *columns,
        *[F.when(event, F.col(f"_e.{path}")).alias(name) for name, path in _flat_fields(wide).items()],
        is_malformed("line").alias("malformed"),
        is_blank("line").alias("blank"),
    )


def flat_events(lines: DataFrame, wide: bool = False) -> DataFrame:
    """The lines that are events, with the flat fields of :func:`flat_lines`; no field is read from other lines."""
    parsed, columns = _with_parse(lines.where(json_object("line")), wide, with_extra=False)
    return parsed.select(*columns, *[F.col(f"_e.{path}").alias(name) for name, path in _flat_fields(wide).items()])


def events_only(parsed: DataFrame) -> DataFrame:
    """Rows that are events: not blank and not malformed."""
    return parsed.where(~F.col("blank") & ~F.col("malformed"))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``source_path``, ``line_no`` and the exact text of malformed lines."""
    return parsed.where(F.col("malformed")).select("source_path", "line_no", "line")


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Make any malformed line raise when the rows are computed (failfast reads)."""
    # A filter, unlike a column, runs whichever columns are read.
    error = F.raise_error(F.concat(F.lit("malformed landing line in "), F.col("source_path")))
    return parsed.where(F.coalesce(F.when(F.col("malformed"), error).cast("boolean"), F.lit(True)))


def scan_landing(
    spark: SparkSession,
    root: str,
    specs: Iterable[SpecLike] | None = None,
    wide: bool = False,
    mode: str = FAILFAST,
) -> DataFrame:
    """Landing JSON read with the narrow or wide event schema.

    One row per event (repeated lines give repeated rows, blank lines none): ``meta``,
    ``params``, the six folder keys and ``corrupt_record``.  In failfast mode a malformed
    line fails the read; in permissive mode it gives a row with null structs and its text in
    ``corrupt_record``.
    """
    if mode not in (FAILFAST, PERMISSIVE):
        raise ValueError(f"mode must be {FAILFAST!r} or {PERMISSIVE!r}, not {mode!r}")
    parsed = parse_lines(read_landing_lines(spark, root, specs, numbered=False), wide=wide)
    if mode == FAILFAST:
        parsed = fail_on_malformed(parsed)
    return parsed.where(~F.col("blank")).select(
        F.when(~F.col("malformed"), F.col("meta")).alias("meta"),
        F.when(~F.col("malformed"), F.col("params")).alias("params"),
        *KEYS,
        F.when(F.col("malformed"), F.col("line")).alias("corrupt_record"),
    )


def existing_folders(
    spark: SparkSession, root: str, specs: Iterable[SpecLike]
) -> set[tuple[str, ...]]:
    """The key tuples of full specs whose landing folder holds files under ``root``."""
    specs = list(specs)
    present = folders_with_files(spark, root, [landing_folder(s) for s in specs])
    return {tuple(s[k] for k in KEYS) for s in specs if landing_folder(s) in present}
