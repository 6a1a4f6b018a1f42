"""Partitioned writers that replace whole partitions, so a rerun never adds duplicates.

Output folders are ``<root>/brand=…/tracker=…/channel=…/year=…/month=…/day=…/``.  A replace
writes with dynamic partition overwrite: Spark stages the new files and swaps in only the
partitions that received rows when the job commits, so a failed job leaves every partition
as it was and partitions outside the result are never touched.  A requested partition with no
new rows is then emptied by overwriting its own folder with an empty dataset.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import KEYS
from clickflow.spec import SpecLike, normalize, output_folder

PARQUET = "parquet"
CSV = "csv"
FORMATS = (PARQUET, CSV)  # also the endings of their part files

# CSV as written and read back: a header line, quotes doubled inside quoted values, edge
# spaces kept, and quoted newlines read as part of the value.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}


def check_format(fmt: str | None) -> str:
    fmt = PARQUET if fmt is None else fmt
    if fmt not in FORMATS:
        raise ValueError(f"output format must be one of {FORMATS}, not {fmt!r}")
    return fmt


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt == CSV:
        w = w.options(**CSV_WRITE_OPTIONS)
    return w


def write_partitioned(df: DataFrame, root: str, fmt: str = PARQUET) -> None:
    """Write ``df`` under ``root`` in key=value folders, replacing only the partitions it holds."""
    fmt = check_format(fmt)
    data = df.select(*[c for c in df.columns if c not in KEYS], *KEYS)
    # Rebalance on the keys: rows of a partition go to few tasks, so few files per folder,
    # while adaptive execution splits a dominant partition and merges small ones.
    (
        _writer(data.hint("rebalance", *KEYS), fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEYS)
        .save(root)
    )


def replace_partitions(
    df: DataFrame,
    root: str,
    specs: Iterable[SpecLike],
    fmt: str = PARQUET,
    counts: dict[tuple[str, ...], int] | None = None,
) -> dict[tuple[str, ...], int]:
    """Make the partitions of ``specs`` under ``root`` hold exactly the rows of ``df``.

    ``df`` must hold only rows of those partitions.  Returns the rows written per partition
    (zero for a spec that got none, whose folder is then emptied).  Other partitions keep
    their files.  Rows per partition come from one small aggregation, collected because it
    has one row per requested partition.  A caller that knows them already gives them as
    ``counts`` (without partitions that have none); ``df`` is then written without being kept first.
    """
    fmt = check_format(fmt)
    wanted = [normalize(s) for s in specs]
    wanted_keys = {tuple(s[k] for k in KEYS) for s in wanted}
    known = counts is not None
    held = df if known else df.persist(StorageLevel.MEMORY_AND_DISK)  # computed once, for the counts and the files
    try:
        if not known:
            counts = {
                tuple(r[k] for k in KEYS): r["rows"]
                for r in held.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).toLocalIterator()
            }
        extra = [k for k in counts if k not in wanted_keys]
        if extra:
            raise ValueError(f"rows outside the requested partitions: {extra[:3]}")
        if counts:
            write_partitioned(held, root, fmt)
    finally:
        if not known:
            held.unpersist()
    spark = df.sparkSession
    result = {tuple(s[k] for k in KEYS): counts.get(tuple(s[k] for k in KEYS), 0) for s in wanted}
    emptied = [output_folder(s) for s in wanted if result[tuple(s[k] for k in KEYS)] == 0]
    if emptied:
        from clickflow.sources.paths import folders_with_files

        empty = spark.createDataFrame([], df.drop(*KEYS).schema)
        for leaf in sorted(folders_with_files(spark, root, emptied)):
            _writer(empty, fmt).mode("overwrite").save(f"{root.rstrip('/')}/{leaf}")
    return result


def read_partitioned(spark: SparkSession, root: str, schema, fmt: str = PARQUET, multi_line: bool = True) -> DataFrame:
    """Read a dataset written by this module; ``schema`` lists data columns and the keys.

    The keys are read as strings (``08`` stays ``08``).  For CSV, empty text reads as null,
    and without ``multi_line`` every line is a record of its own.
    """
    fmt = check_format(fmt)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == CSV:
        return _csv_rows(reader, root, schema, multi_line)
    return reader.load(root)


def _csv_rows(reader, root: str, schema, multi_line: bool = True) -> DataFrame:
    df = reader.options(**CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()}).load(root)
    texts = [f.name for f in schema.fields if f.name not in KEYS and f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})


def read_any_format(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read a dataset whose partitions are stored in different formats, with each row's ``output_format``.

    Part files are named after their format, and replacing a partition removes all its old files, so the
    files themselves tell how to read them.
    """
    found = None
    for fmt in FORMATS:
        files = spark.read.schema(schema).format(fmt).option("pathGlobFilter", f"*.{fmt}")
        rows = _csv_rows(files, root, schema) if fmt == CSV else files.load(root)
        rows = rows.withColumn("output_format", F.lit(fmt))
        found = rows if found is None else found.unionByName(rows)
    return found
