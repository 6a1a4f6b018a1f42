"""Streaming ingestion: the same rows as a batch load, across stops and restarts."""

from __future__ import annotations

from clickflow.plans import jobs
from clickflow.sources import landing
from clickflow.streaming import landing as streaming

from conftest import EDGE_LINES, EDGE_SPEC, rows, write_landing


def _run_extract(spark, root, out, cp):
    for q in streaming.start_extract(spark, root, out, cp, available_now=True):
        q.awaitTermination()


def test_extract_and_quarantine_across_restarts(spark, tmp_path):
    root, out, cp = str(tmp_path / "l"), str(tmp_path / "out"), str(tmp_path / "cp")
    write_landing(root, EDGE_SPEC, EDGE_LINES[:6], "a.json")
    _run_extract(spark, root, out, cp)
    write_landing(root, EDGE_SPEC, EDGE_LINES[6:], "b.json")
    write_landing(root, {**EDGE_SPEC, "day": "10"}, EDGE_LINES[:2], "c.json")
    _run_extract(spark, root, out, cp)
    _run_extract(spark, root, out, cp)
    events = streaming.read_output(spark, out, "events")
    assert events.count() == 14
    quarantine = streaming.read_output(spark, out, "quarantine").collect()
    assert [(r["source_path"], r["line_no"]) for r in quarantine] == [("acme/t1/android/2017/08/09/b.json", 7)]
    batch = jobs.event_rows(jobs.parse_for_load(landing.read_landing_lines(spark, root)))
    cols = ["device_id", "event_time", "country", "day"]
    assert rows(events.select(*cols)) == rows(batch.select(*cols))


def test_streaming_dau_counts_late_files_once(spark, tmp_path):
    root, out, cp = str(tmp_path / "l"), str(tmp_path / "out"), str(tmp_path / "cp")
    write_landing(root, EDGE_SPEC, EDGE_LINES[:3], "a.json")
    streaming.start_dau(spark, root, out, cp, available_now=True).awaitTermination()
    assert rows(streaming.read_dau(spark, out), "country", "customer_count") == [("gh", 1), ("za", 1)]
    write_landing(root, {**EDGE_SPEC, "day": "10"}, EDGE_LINES[:1], "c.json")
    write_landing(root, EDGE_SPEC, EDGE_LINES[3:12], "late.json")
    streaming.start_dau(spark, root, out, cp, available_now=True).awaitTermination()
    got = rows(streaming.read_dau(spark, out), "day", "country", "customer_count")
    assert got == [("09", "ZA", 1), ("09", "gh", 1), ("09", "za", 3), ("10", "za", 1)]
