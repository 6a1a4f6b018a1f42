"""Erasure rewrites only the partitions that hold listed users.  All events and ids here are made up for the test."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clickflow.operators import geo
from clickflow.plans import erasure, jobs
from clickflow.plans.erasure import erase_users
from clickflow.schemas import KEYS
from clickflow.sources.sinks import write_partitioned

from conftest import EDGE_LINES, EDGE_SPEC, write_landing


def stored_details(spark, root):
    # Day 01 is mixed, day 02 holds one user alone, day 03 has none that is listed.
    rows = [("01", "7", 1), ("01", "7", 1), ("01", "8", 2), ("01", None, 3), ("02", "7", 4), ("03", "77", 5), ("03", " 7", 6)]
    data = [("b", "t", "ios", "2024", "03", day, f"d{n}", None, "za", None, None, user) for day, user, n in rows]
    schema = ", ".join(f"{k} string" for k in KEYS) + ", device_id string, event_time timestamp, country string, longitude string, latitude string, user_id string"
    write_partitioned(spark.createDataFrame(data, schema), jobs.output_path(root, jobs.DETAILS_DIR))


def files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_only_days_of_listed_users_are_rewritten(spark, tmp_path):
    root = str(tmp_path)
    stored_details(spark, root)
    before = files(root)
    users = spark.createDataFrame([("7",), ("7",), ("nobody",), (None,)], "user_id string")
    assert sorted(tuple(r)[5:] for r in erase_users(spark, root, users).collect()) == [("01", 2, 2), ("02", 1, 0), ("03", 0, 2)]
    after = files(root)
    assert {x for x in before if "day=03" in x} == {x for x in after if "day=03" in x} and all(after[x] == before[x] for x in after if "day=03" in x)
    left = jobs.read_output(spark, root, jobs.DETAILS_DIR)
    assert sorted(r.device_id for r in left.collect()) == ["d2", "d3", "d5", "d6"]
    again = files(root)
    assert sorted(tuple(r)[5:] for r in erase_users(spark, root, users).collect()) == [("01", 0, 2), ("03", 0, 2)]
    assert files(root) == again


def test_a_failed_rewrite_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    stored_details(spark, root)
    whole = erasure.replace_partitions
    broken = F.when(F.col("device_id") == "d3", F.raise_error(F.lit("disk full"))).otherwise(F.col("device_id"))
    monkeypatch.setattr(erasure, "replace_partitions", lambda rows, *rest: whole(rows.withColumn("device_id", broken), *rest))
    with pytest.raises(Exception, match="disk full"):
        erase_users(spark, root, spark.createDataFrame([("7",)], "user_id string"))
    assert jobs.read_output(spark, root, jobs.DETAILS_DIR).count() == 7


def test_partitions_of_both_formats_read_as_one(spark, tmp_path):
    landing_root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    specs = [{**EDGE_SPEC, "day": day} for day in ("01", "02")]
    for spec in specs:
        write_landing(landing_root, spec, EDGE_LINES)
    for spec, fmt in zip([*specs, specs[0]], ["parquet", "csv", "csv"], strict=True):
        jobs.load_partitions(spark, landing_root, out, [spec], "permissive", fmt)
        found = {(r.day, r.output_format, r["count"]) for r in jobs.read_output(spark, out, jobs.EVENTS_DIR, fmt=None).groupBy("day", "output_format").count().collect()}
        assert (spec["day"], fmt, 12) in found
    assert found == {("01", "csv", 12), ("02", "csv", 12)}


def test_map_of_loaded_folders(spark, tmp_path):
    landing_root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    write_landing(landing_root, EDGE_SPEC, [*EDGE_LINES, *EDGE_LINES])
    box = geo.Box(15, -35, 35, -20)
    for _ in range(2):
        found = jobs.load_to_map(spark, landing_root, out, [EDGE_SPEC], "za", box)
        # Two deliveries of one place, and the corner of the box.
        up = [math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) for lat in (-35, -26.195246)]
        place = (int(6370997 * math.radians(28.034088 - 15) / 100_000), int(6370997 * (up[1] - up[0]) / 100_000), 1)
        assert sorted(tuple(r)[6:] for r in found.collect()) == [(0, 0, 1), place]
    assert jobs.read_output(spark, out, jobs.QUARANTINE_DIR).count() == 2
    with pytest.raises(geo.BoxError):
        geo.Box(15, -90, 35, -20)
