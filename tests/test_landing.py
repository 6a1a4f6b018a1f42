"""Landing JSON: the narrow and wide scans, failfast and permissive modes, quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.operators.active import dau_by_country
from clickflow.operators.geo import Box, country_distribution
from clickflow.plans import raw
from clickflow.sources import landing
from clickflow.sources.events import detail_extract, device_country

from conftest import EDGE_LINES, EDGE_SPEC, rows


def test_failfast_raises_on_truncated_line(spark, landing_root):
    with pytest.raises(Exception, match="malformed landing line"):
        landing.scan_landing(spark, landing_root).collect()


def test_permissive_keeps_every_non_blank_line(spark, landing_root):
    df = landing.scan_landing(spark, landing_root, mode=landing.PERMISSIVE)
    got = df.collect()
    assert len(got) == 13
    corrupt = [r for r in got if r["corrupt_record"] is not None]
    assert [r["corrupt_record"] for r in corrupt] == [EDGE_LINES[-1]]
    assert corrupt[0]["meta"] is None and corrupt[0]["params"] is None
    assert {r["brand"] for r in got} == {"acme"} and {r["day"] for r in got} == {"09"}


def test_narrow_fields_numbers_and_case(spark, clean_landing):
    df = landing.scan_landing(spark, clean_landing, wide=True)
    got = df.collect()
    assert len(got) == 12
    third = got[2]
    assert third["meta"]["date"] == "1502272800" and third["params"]["long"] == "-0.140138"
    assert third["params"]["user_id"] == "7"
    assert got[0]["params"]["extra"]["user_type"] == "member" and got[1]["params"]["extra"] is None
    wrong_case = got[11]
    assert wrong_case["meta"] is None and wrong_case["params"]["cc"] is None


def test_dau_of_edge_lines(spark, clean_landing):
    events = landing.scan_landing(spark, clean_landing)
    got = rows(dau_by_country(device_country(events)), "country", "customer_count")
    assert got == [("ZA", 1), ("gh", 1), ("za", 3)]


def test_dau_from_raw_lines_skips_malformed(spark, landing_root):
    got = rows(raw.dau_from_lines(landing.read_landing_lines(spark, landing_root)), "country", "customer_count")
    assert got == [("ZA", 1), ("gh", 1), ("za", 3)]


def test_detail_times_and_dedup(spark, clean_landing):
    details = detail_extract(landing.scan_landing(spark, clean_landing, wide=True))
    times = [r["event_time"] for r in details.collect()]
    ten = dt.datetime(2017, 8, 9, 10, 0, 0)
    assert times[:4] == [ten] * 4
    assert times[4] == dt.datetime(2017, 8, 8, 23, 30, 0)
    assert all(t is None for t in times[5:])
    assert details.dropDuplicates().count() == 11


def test_country_grid_of_edge_lines(spark, clean_landing):
    details = detail_extract(landing.scan_landing(spark, clean_landing, wide=True))
    grid = country_distribution(details, "za", Box(15, -35, 35, -20))
    assert rows(grid) == [(0, 0, 1), (14, 11, 1)]


def test_line_numbers_and_quarantine(spark, landing_root):
    lines = landing.read_landing_lines(spark, landing_root)
    assert lines.count() == 13
    bad = landing.malformed_lines(landing.parse_lines(lines)).collect()
    assert [(r["source_path"], r["line_no"]) for r in bad] == [("acme/t1/android/2017/08/09/part-0.json", 13)]


def test_blank_lines_are_not_events(spark, tmp_path):
    from conftest import write_landing

    root = str(tmp_path / "blank")
    write_landing(root, EDGE_SPEC, [EDGE_LINES[0], "", "   ", EDGE_LINES[1]])
    assert landing.scan_landing(spark, root).count() == 2


def test_missing_folder_is_an_error(spark, landing_root):
    spec = {**EDGE_SPEC, "day": "10"}
    with pytest.raises(landing.LandingError):
        landing.read_landing_lines(spark, landing_root, [spec])


@pytest.mark.parametrize("prefix", ["//", "file:///", "file://"])
def test_folders_are_found_however_the_root_is_written(spark, landing_root, prefix):
    assert landing.missing_folders(spark, f"{prefix}{landing_root}", [EDGE_SPEC]) == []


def test_arrived_files_are_listed_without_reading_lines(spark, landing_root):
    from conftest import write_landing

    write_landing(landing_root, {**EDGE_SPEC, "day": "10"}, [""], "blank.json", mtime=1_700_000_000)
    write_landing(landing_root, {**EDGE_SPEC, "day": "11"}, [], "empty.json", mtime=1_700_000_000)
    lines = landing.read_landing_lines(spark, landing_root, numbered=False)
    files = landing.read_landing_lines(spark, landing_root, per_file=True)
    assert files.dtypes == lines.dtypes
    assert rows(files, "source_path", "arrived_at", "day") == rows(lines.select("source_path", "arrived_at", "day").distinct())
    early = landing.read_landing_lines(spark, landing_root, arrived_by="2023-11-15T00:00:00Z", per_file=True)
    assert rows(early, "day") == [("10",)]
    assert "Scan text" not in files._jdf.queryExecution().executedPlan().toString()


def test_paths_come_from_the_last_seven_parts_of_a_uri(spark):
    found = {
        "file:///in/b/t/c/2024/03/09/f.json": "b/t/c/2024/03/09/f.json",
        "s3a://in/a%20b/b+c/c/2024/03/09/f%2B.json": "a b/b+c/c/2024/03/09/f+.json",
        "file:///in/b//c/2024/03/09/f.json": "",
        "s3a://in/stray.json": "",
        "file:///stray.json": "",
    }
    uris = spark.createDataFrame([(uri,) for uri in found], "uri string")
    assert dict(rows(uris.select("uri", landing._relative_path(F.col("uri"))))) == found


def test_folder_read_reads_only_that_day(spark, landing_root):
    from conftest import write_landing

    write_landing(landing_root, {**EDGE_SPEC, "day": "10"}, EDGE_LINES[:2])
    df = landing.read_landing_lines(spark, landing_root, [EDGE_SPEC])
    assert {r["day"] for r in df.select("day").distinct().collect()} == {"09"}
    files = spark.read.option("wholetext", True).text(landing.folder_paths(landing_root, [EDGE_SPEC])).inputFiles()
    assert all("/09/" in f for f in files)


def test_scan_plan_has_no_python(spark, clean_landing):
    plan = landing.scan_landing(spark, clean_landing, wide=True)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_line_mode_read_gives_the_same_events(spark, landing_root):
    numbered = landing.read_landing_lines(spark, landing_root)
    plain = landing.read_landing_lines(spark, landing_root, numbered=False)
    assert plain.where("line_no IS NOT NULL").count() == 0
    assert rows(plain, "source_path", "line") == rows(numbered, "source_path", "line")
    assert rows(raw.dau_from_lines(plain)) == rows(raw.dau_from_lines(numbered))


@pytest.fixture()
def small_splits(spark):
    # Files split every few kilobytes, so one landing file spans many tasks.
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "4096")
    spark.conf.set(keys[1], "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _long_files(root):
    from conftest import write_landing

    made = {}
    for n, name in ((1500, "big.json"), (7, "small.json")):
        lines = []
        for i in range(n):
            if i % 97 == 13:
                lines.append('{"meta":{"session_long":"d%d"' % i)  # truncated on purpose
            elif i % 53 == 0:
                lines.append("")
            else:
                lines.append('{"meta":{"session_long":"d%d","date":"2017-08-09 10:00:00"},"params":{"cc":"za"}}' % i)
        write_landing(root, EDGE_SPEC, lines, name=name)
        made[name] = lines
    return made


def test_line_numbers_hold_across_file_splits(spark, tmp_path, small_splits):
    root = str(tmp_path / "split")
    made = _long_files(root)
    positioned = landing.read_positioned_lines(spark, root)
    assert positioned.rdd.getNumPartitions() > 10
    lines = landing.read_landing_lines(spark, root)
    folder = "acme/t1/android/2017/08/09/"
    expected = sorted((folder + name, i + 1, line) for name, ls in made.items() for i, line in enumerate(ls))
    assert rows(lines, "source_path", "line_no", "line") == sorted(expected, key=repr)
    bad = landing.malformed_lines(landing.parse_lines(lines))
    assert sorted(r["line_no"] for r in bad.where("source_path LIKE '%big.json'").collect()) == [
        i + 1 for i in range(1500) if i % 97 == 13
    ]


def test_load_quarantine_numbers_lines_across_splits(spark, tmp_path, small_splits):
    from clickflow.plans import jobs

    root, out = str(tmp_path / "split"), str(tmp_path / "out")
    made = _long_files(root)
    report = jobs.daily_load(spark, root, out, EDGE_SPEC, mode=landing.PERMISSIVE)
    got = rows(jobs.read_output(spark, out, "quarantine"), "source_path", "line_no", "line")
    folder = "acme/t1/android/2017/08/09/"
    expected = [(folder + name, i + 1, line) for name, ls in made.items() for i, line in enumerate(ls) if i % 97 == 13]
    assert got == sorted(expected, key=repr)
    assert report.quarantined == len(expected)
    events = sum(1 for ls in made.values() for i, line in enumerate(ls) if i % 97 != 13 and line)
    assert jobs.read_output(spark, out, "events").count() == events


def test_flat_events_are_the_events_among_flat_lines(spark, landing_root):
    lines = landing.read_landing_lines(spark, landing_root)
    for wide in (False, True):
        found = landing.flat_events(lines, wide)
        assert rows(found) == rows(landing.events_only(landing.flat_lines(lines, wide)).select(*found.columns))
        assert found.count() == len(EDGE_LINES) - 1
