"""The daily load and the jobs built on it: write scenarios, restarts, late files, requests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from clickflow.operators import geo
from clickflow.plans import jobs
from clickflow.schemas import KEYS
from clickflow.sources import catalog, landing
from clickflow.spec import SpecError

from conftest import EDGE_LINES, EDGE_SPEC, rows, write_landing

DAU_ROWS = [("ZA", 1), ("gh", 1), ("za", 3)]


def _dau(spark, out, spec=EDGE_SPEC, fmt="parquet"):
    return rows(jobs.written_dau(spark, out, [spec], fmt), "country", "customer_count")


def test_failfast_stops_before_any_write(spark, landing_root, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(jobs.LoadError):
        jobs.daily_load(spark, landing_root, out, EDGE_SPEC)
    assert not os.path.exists(out)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_permissive_load_writes_three_outputs_and_quarantine(spark, landing_root, tmp_path, fmt):
    out = str(tmp_path / "out")
    report = jobs.daily_load(spark, landing_root, out, EDGE_SPEC, landing.PERMISSIVE, fmt)
    assert [s.dataset for s in report.stages] == ["events", "dau", "event_details"]
    assert [s.rows for s in report.stages] == [12, 3, 12]
    assert report.quarantined == 1
    assert _dau(spark, out, fmt=fmt) == DAU_ROWS
    q = jobs.read_output(spark, out, jobs.QUARANTINE_DIR).collect()
    assert [(r["line_no"], r["line"]) for r in q] == [(13, EDGE_LINES[-1])]
    events = jobs.read_output(spark, out, jobs.EVENTS_DIR, fmt)
    assert events.count() == 12 and {r["month"] for r in events.collect()} == {"08"}


def test_a_load_keeps_no_copies_of_its_parse(spark, landing_root, tmp_path, monkeypatch):
    kept, persist = [], type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    write_landing(landing_root, {**EDGE_SPEC, "day": "10"}, ["", "[]"])
    write_landing(landing_root, {**EDGE_SPEC, "day": "11"}, [""])
    out, specs = str(tmp_path / "out"), [{**EDGE_SPEC, "day": day} for day in ("09", "10", "11")]
    report = jobs.load_partitions(spark, landing_root, out, specs, landing.PERMISSIVE)
    assert [("malformed" in columns, "customer_count" in columns) for columns in kept] == [(True, False), (False, True)]
    assert report.quarantined == 2
    assert [list(stage.partition_rows.values()) for stage in report.stages] == [[12, 0, 0], [3, 0, 0], [12, 0, 0]]
    assert rows(jobs.read_output(spark, out, jobs.QUARANTINE_DIR), "day", "line_no") == [("09", 13), ("10", 2)]


def test_rerun_and_key_order_give_the_same_rows(spark, clean_landing, tmp_path):
    out = str(tmp_path / "out")
    jobs.daily_load(spark, clean_landing, out, EDGE_SPEC)
    jobs.daily_load(spark, clean_landing, out, list(reversed(list(EDGE_SPEC.items()))))
    assert _dau(spark, out) == DAU_ROWS
    assert jobs.read_output(spark, out, jobs.DETAILS_DIR).count() == 12


def test_neighbour_day_untouched_and_late_file_counts_once(spark, clean_landing, tmp_path):
    out = str(tmp_path / "out")
    day10 = {**EDGE_SPEC, "day": "10"}
    write_landing(clean_landing, day10, EDGE_LINES[:3])
    jobs.daily_load(spark, clean_landing, out, EDGE_SPEC)
    jobs.daily_load(spark, clean_landing, out, day10)
    write_landing(clean_landing, EDGE_SPEC, ['{"meta":{"session_long":"d9"},"params":{"cc":"gh"}}'], "late.json")
    jobs.daily_load(spark, clean_landing, out, EDGE_SPEC)
    assert _dau(spark, out) == [("ZA", 1), ("gh", 2), ("za", 3)]
    assert _dau(spark, out, day10) == [("gh", 1), ("za", 1)]


def test_empty_reload_empties_the_partition(spark, tmp_path):
    root, out = str(tmp_path / "l"), str(tmp_path / "out")
    write_landing(root, EDGE_SPEC, EDGE_LINES[:2])
    jobs.daily_load(spark, root, out, EDGE_SPEC)
    write_landing(root, EDGE_SPEC, [], "part-0.json")
    report = jobs.daily_load(spark, root, out, EDGE_SPEC)
    assert [s.rows for s in report.stages] == [0, 0, 0]
    assert _dau(spark, out) == []
    assert jobs.read_output(spark, out, jobs.EVENTS_DIR).count() == 0


@pytest.mark.parametrize(
    "spec",
    [{k: v for k, v in EDGE_SPEC.items() if k != "day"}, {**EDGE_SPEC, "day": ".."}, {**EDGE_SPEC, "brand": "a/b"},
     {**EDGE_SPEC, "region": "x"}, {**EDGE_SPEC, "day": "0*"}],
)
def test_invalid_spec_is_refused_before_writing(spark, landing_root, tmp_path, spec):
    out = str(tmp_path / "out")
    with pytest.raises(SpecError):
        jobs.daily_load(spark, landing_root, out, spec, landing.PERMISSIVE)
    assert not os.path.exists(out)


def test_missing_folder_is_an_error(spark, landing_root, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(landing.LandingError):
        jobs.daily_load(spark, landing_root, out, {**EDGE_SPEC, "day": "11"}, landing.PERMISSIVE)
    assert not os.path.exists(out)


def test_restart_after_a_stop_leaves_one_load(spark, clean_landing, tmp_path):
    out = str(tmp_path / "out")
    jobs.load_partitions(spark, clean_landing, out, [EDGE_SPEC], stages=[jobs.EVENTS_DIR])
    jobs.load_partitions(spark, clean_landing, out, [EDGE_SPEC], stages=[jobs.EVENTS_DIR, jobs.DAU_DIR])
    jobs.daily_load(spark, clean_landing, out, EDGE_SPEC)
    counts = {d: jobs.read_output(spark, out, d).count() for d in jobs.STAGES}
    assert counts == {"events": 12, "dau": 3, "event_details": 12}


def test_backfill_loads_each_partition_once(spark, clean_landing, tmp_path):
    out = str(tmp_path / "out")
    day10 = {**EDGE_SPEC, "day": "10"}
    write_landing(clean_landing, day10, EDGE_LINES[:3])
    jobs.load_partitions(spark, clean_landing, out, [day10, EDGE_SPEC, day10])
    assert _dau(spark, out) == DAU_ROWS
    assert jobs.read_output(spark, out, jobs.EVENTS_DIR).count() == 15


def test_arrival_cut_off_and_incremental_runs(spark, tmp_path):
    root, out = str(tmp_path / "l"), str(tmp_path / "out")
    t0 = 1_700_000_000
    write_landing(root, EDGE_SPEC, EDGE_LINES[:3], "a.json", mtime=t0)
    write_landing(root, EDGE_SPEC, EDGE_LINES[3:6], "b.json", mtime=t0 + 3600)
    write_landing(root, {**EDGE_SPEC, "day": "10"}, EDGE_LINES[:1], "c.json", mtime=t0 + 7200)
    iso = lambda t: time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(t))
    first = jobs.incremental_load(spark, root, out, iso(t0 + 10))
    assert [p["day"] for p in first.partitions] == ["09"]
    assert _dau(spark, out) == [("gh", 1), ("za", 1)]
    second = jobs.incremental_load(spark, root, out, iso(t0 + 3700))
    assert [p["day"] for p in second.partitions] == ["09"]
    third = jobs.incremental_load(spark, root, out, iso(t0 + 9000))
    assert [p["day"] for p in third.partitions] == ["10"]
    assert _dau(spark, out) == [("ZA", 1), ("gh", 1), ("za", 3)]
    assert jobs.last_run_time(spark, out) // 10**6 == int(t0 + 9000)


def test_requests_are_served_once_per_partition(spark, clean_landing, tmp_path, caplog):
    caplog.set_level("INFO", "clickflow.plans.jobs")
    out = str(tmp_path / "out")
    spec = [{"key": k, "value": v} for k, v in EDGE_SPEC.items()]
    reqs = spark.createDataFrame(
        [
            (1, "2024-01-01 00:00:00", spec, None),
            (2, "2024-01-02 00:00:00", list(reversed(spec)), "csv"),
            (3, "2024-01-02 00:00:00", spec[:5], None),
            (4, "2024-01-02 00:00:00", [*spec[:5], {"key": "day", "value": "10"}], None),
        ],
        "request_id long, requested_at string, spec array<struct<key:string,value:string>>, output_format string",
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    status = dict(rows(jobs.serve_requests(spark, reqs, clean_landing, out), "request_id", "status"))
    assert status == {1: "loaded", 2: "loaded", 3: "rejected", 4: "no_source"}
    served = [r.args for r in caplog.records if r.msg.startswith("request")]
    assert [(r[0], [stage[:2] for stage in r[3]]) for r in served] == [(2, [("events", 12), ("dau", 3), ("event_details", 12)])]
    assert _dau(spark, out, fmt="csv") == DAU_ROWS


def test_catalog_tables_attach_and_discover(spark, clean_landing, tmp_path):
    out = str(tmp_path / "out")
    prefix = f"t{abs(hash(out)) % 10**8}_"
    dau = jobs.catalog_load(spark, clean_landing, out, [EDGE_SPEC], prefix)
    assert rows(dau, "country", "customer_count") == DAU_ROWS
    catalog.add_partition(spark, clean_landing, EDGE_SPEC, prefix)
    assert catalog.table(spark, catalog.EVENTS, prefix).count() == 12
    listed = catalog.register_tables(spark, clean_landing, f"{out}/events", prefix)
    assert rows(listed, "table_name", "format") == [
        (prefix + "event_details", "json"), (prefix + "events", "json"), (prefix + "events_formatted", "csv")]
    parts = catalog.discover_partitions(spark, prefix)
    assert rows(parts) == [tuple(EDGE_SPEC[k] for k in KEYS)]
    with pytest.raises(SpecError):
        catalog.add_partition(spark, clean_landing, {**EDGE_SPEC, "day": "x'y"}, prefix)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_map_of_a_stored_load(spark, tmp_path, fmt):
    root, out = str(tmp_path / "l"), str(tmp_path / "out")
    event = '{"meta":{"session_long":"%s"},"params":{"cc":"%s","long":"%s","lat":"%s"}}'
    points = [("a", "za", 15.5, -34.5), ("a", "za", 15.5, -34.5), ("b", "za", "15.6", -34.6), ("c", "za", 25, -25), ("d", "za", 50, 0), ("e", "gh", 15.5, -34.5)]
    write_landing(root, EDGE_SPEC, [event % p for p in points])
    write_landing(root, {**EDGE_SPEC, "day": "10"}, [event % ("f", "za", 15.5, -34.5)])
    jobs.load_partitions(spark, root, out, [EDGE_SPEC, {**EDGE_SPEC, "day": "10"}], fmt=fmt)
    grid = jobs.written_country_grid(spark, out, [EDGE_SPEC], "za", geo.Box(15.0, -35.0, 35.0, -20.0), fmt=fmt)
    assert sorted(r["event_count"] for r in grid.collect()) == [1, 2]
    assert ("0", "0", "2") in [(str(r["cell_x"]), str(r["cell_y"]), str(r["event_count"])) for r in grid.collect()]


def test_volume_report(spark, landing_root, tmp_path):
    out = str(tmp_path / "out")
    jobs.daily_load(spark, landing_root, out, EDGE_SPEC, landing.PERMISSIVE)
    report = {r["dataset"]: r for r in jobs.volume_report(spark, landing_root, out).collect()}
    assert report["raw"]["rows"] == 13 and report["raw"]["files"] == 1
    assert report["raw"]["bytes"] == sum(len(line.encode()) + 1 for line in EDGE_LINES)
    assert (report["events"]["rows"], report["dau"]["rows"], report["event_details"]["rows"]) == (12, 3, 12)
    assert all(report[d]["files"] > 0 and report[d]["bytes"] > 0 for d in jobs.STAGES)
