"""Erasing users from stored detail extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.plans.jobs import DETAILS_DIR, output_path, read_output
from clickflow.schemas import KEYS
from clickflow.sources.sinks import PARQUET, replace_partitions


def erase_users(spark: SparkSession, out_root: str, users: DataFrame, fmt: str = PARQUET) -> DataFrame:
    """Delete the rows of ``users`` (column ``user_id``) from ``event_details/`` under ``out_root``.

    Only partitions that hold a listed user are rewritten; the files of all others stay as they are.  A
    rewrite replaces its partitions when it commits, so a failed one keeps the old rows, and running
    it again finishes the work.  Ids compare exactly; null erases nothing, and ids that are listed twice or
    hold no rows change nothing.

    Returns one row per partition that had rows: ``erased_rows`` and ``kept_rows``.
    """
    details = read_output(spark, out_root, DETAILS_DIR, fmt)
    listed = users.select("user_id").where("user_id is not null").distinct()
    before = details.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))
    hit = details.join(listed, "user_id", "left_semi").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("erased"))
    # One row for each partition; taken before the rewrite, which changes what a later count would find.
    same = [before[k].eqNullSafe(hit[k]) for k in KEYS]
    counts = before.join(hit, same, "left").select(*(before[k] for k in KEYS), F.coalesce("erased", F.lit(0)).alias("erased_rows"), "rows").collect()
    touched = [{k: r[k] for k in KEYS} for r in counts if r["erased_rows"]]
    if touched:
        chosen = spark.createDataFrame([tuple(s.values()) for s in touched], T.StructType([T.StructField(k, T.StringType()) for k in KEYS]))
        # Few rows for each folder on disk, and joined so that other folders are not even read.
        kept = details.join(F.broadcast(chosen), list(KEYS), "left_semi").join(listed, "user_id", "left_anti")
        replace_partitions(kept.select(details.columns), output_path(out_root, DETAILS_DIR), touched, fmt)
    schema = T.StructType([*(T.StructField(k, T.StringType()) for k in KEYS), T.StructField("erased_rows", T.LongType()), T.StructField("kept_rows", T.LongType())])
    return spark.createDataFrame([(*(r[k] for k in KEYS), r["erased_rows"], r["rows"] - r["erased_rows"]) for r in counts], schema)
