"""Table-level queries against their expected-result SQL in DuckDB, on the small and the odd tables,
and against brute-force Python where no SQL states the result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from clickflow.plans import activity, extracts, maps, quality, raw, summaries
from clickflow.sources import landing
from clickflow.sources.tables import table_path

TABLES = ("app_events", "event_lines", "extract_lines", "load_requests", "country_boxes")

CASES = [
    ("dau_by_country", activity.dau_by_country, activity.DAU_BY_COUNTRY_SQL),
    ("dau_all_partitions", activity.dau_all_partitions, activity.DAU_BY_COUNTRY_SQL),
    ("dau_by_country_day", activity.dau_by_country_day, activity.DAU_BY_COUNTRY_DAY_SQL),
    ("monthly_active_devices", activity.monthly_active_devices, activity.MONTHLY_ACTIVE_DEVICES_SQL),
    ("rolling_active_devices", activity.rolling_active_devices, activity.ROLLING_ACTIVE_DEVICES_SQL),
    ("new_devices_by_day", activity.new_devices_by_day, activity.NEW_DEVICES_BY_DAY_SQL),
    ("device_country_overlap", activity.device_country_overlap, activity.DEVICE_COUNTRY_OVERLAP_SQL),
    ("heaviest_devices", activity.heaviest_devices, activity.HEAVIEST_DEVICES_SQL),
    ("user_device_links", activity.user_device_links, activity.USER_DEVICE_LINKS_SQL),
    ("weekly_retention", activity.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    ("dau_change_by_day", activity.dau_change_by_day, activity.DAU_CHANGE_BY_DAY_SQL),
    ("session_gaps", activity.session_gaps, activity.SESSION_GAPS_SQL),
    ("extract_events", extracts.extract_events, extracts.EXTRACT_EVENTS_SQL),
    ("drop_missing_country", extracts.drop_missing_country, extracts.DROP_MISSING_COUNTRY_SQL),
    ("viewing_box_check", maps.viewing_box_check, maps.VIEWING_BOX_CHECK_SQL),
    ("point_density", maps.point_density, maps.POINT_DENSITY_SQL),
    ("coordinate_quality_report", quality.coordinate_quality_report, quality.COORDINATE_QUALITY_REPORT_SQL),
    ("duplicate_delivery_report", quality.duplicate_delivery_report, quality.DUPLICATE_DELIVERY_REPORT_SQL),
    ("landing_partition_listing", quality.landing_partition_listing, quality.LANDING_PARTITION_LISTING_SQL),
    ("corrupt_line_quarantine", quality.corrupt_line_quarantine, quality.CORRUPT_LINE_QUARANTINE_SQL),
    ("spec_validation", quality.spec_validation, quality.SPEC_VALIDATION_SQL),
    ("csv_extract_quarantine", quality.csv_extract_quarantine, quality.CSV_EXTRACT_QUARANTINE_SQL),
    ("schema_drift_report", quality.schema_drift_report, quality.SCHEMA_DRIFT_REPORT_SQL),
    ("late_event_report", quality.late_event_report, quality.LATE_EVENT_REPORT_SQL),
    ("parse_event_time", extracts.parse_event_time, extracts.PARSE_EVENT_TIME_SQL),
    ("extract_event_details", extracts.extract_event_details, extracts.EXTRACT_EVENT_DETAILS_SQL),
    ("country_filter", extracts.country_filter, extracts.COUNTRY_FILTER_SQL),
    ("dedup_rows", extracts.dedup_rows, extracts.DEDUP_ROWS_SQL),
    ("load_plan", quality.load_plan, quality.LOAD_PLAN_SQL),
    ("spec_paths", quality.spec_paths, quality.SPEC_PATHS_SQL),
    ("late_file_listing", quality.late_file_listing, quality.LATE_FILE_LISTING_SQL),
    ("bbox_filter", maps.bbox_filter, maps.BBOX_FILTER_SQL),
    ("typed_detail_scan", extracts.typed_detail_scan, maps.TYPED_DETAIL_SCAN_SQL),
    ("country_distribution", maps.country_distribution, maps.COUNTRY_DISTRIBUTION_SQL),
    ("density_by_partition", maps.density_by_partition, maps.DENSITY_BY_PARTITION_SQL),
    ("density_grid_all_countries", maps.density_grid_all_countries, maps.DENSITY_GRID_ALL_COUNTRIES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(root, t)}'")
    return con


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, data_dir):
    import os

    if request.param == "odd":
        path = os.path.join(data_dir, "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd tables")
        return path
    return small_tables


@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, query, sql):
    df = query(spark, tables)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    res = _duck(tables).execute(sql)
    assert [d[0] for d in res.description] == df.columns
    want = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    assert got == want


def _duck_rows(tables, sql):
    return _duck(tables).execute(sql).fetchall()


def test_dau_from_landing_files_matches_sql(spark, tables, tmp_path):
    import os

    lines = _duck_rows(tables, "SELECT source_path, line FROM event_lines ORDER BY source_path, line_no")
    files: dict[str, list[str]] = {}
    for path, line in lines:
        files.setdefault(path, []).append(line)
    root = str(tmp_path / "landing")
    for path, content in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as f:
            f.write("".join(x + "\n" for x in content))
    got = Counter(tuple(r) for r in raw.dau_from_lines(landing.read_landing_lines(spark, root)).collect())
    want = Counter(tuple(r) for r in _duck_rows(tables, raw.DAU_FROM_RAW_LINES_SQL))
    assert got == want


def test_approx_dau_within_bound(spark, tables):
    exact = {tuple(r[:-1]): r[-1] for r in activity.dau_by_country(spark, tables).collect()}
    approx = {tuple(r[:-1]): r[-1] for r in activity.approx_dau_by_country(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - n) <= max(1, 0.05 * n)


def test_approx_monthly_within_bound(spark, tables):
    exact = {tuple(r[:-1]): r[-1] for r in activity.monthly_active_devices(spark, tables).collect()}
    approx = {tuple(r[:-1]): r[-1] for r in summaries.approx_monthly_active_devices(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_extracts_keep_every_row(spark, tables):
    n = _duck_rows(tables, "SELECT count(*) FROM app_events")[0][0]
    assert extracts.extract_event_details(spark, tables).count() == n
    assert extracts.typed_detail_scan(spark, tables).count() == n
    assert extracts.parse_event_time(spark, tables).count() == n
    assert extracts.limit_rows(spark, tables, 7).count() == min(7, n)
    assert extracts.partition_filter(spark, tables).count() == n


def test_dedup_and_sample(spark, tables):
    details = extracts.extract_event_details(spark, tables)
    distinct = set(tuple(r) for r in details.collect())
    deduped = extracts.dedup_rows(spark, tables).collect()
    assert len(deduped) == len(distinct) and set(tuple(r) for r in deduped) == distinct
    sample = extracts.detail_sample_for_map(spark, tables, n=10**9).collect()
    assert set(tuple(r) for r in sample) == {r for r in distinct if r[8] == "za"}
    small = extracts.detail_sample_for_map(spark, tables, n=5).collect()
    assert len(small) <= 5 and all(r["country"] == "za" for r in small)


def test_partition_filter_exact_values(spark, tables):
    first = _duck_rows(tables, "SELECT brand, day, count(*) FROM app_events GROUP BY ALL ORDER BY ALL LIMIT 1")[0]
    got = extracts.partition_filter(spark, tables, {"day": first[1], "brand": first[0]}).count()
    assert got == first[2]
    unpadded = str(int(first[1]))
    if unpadded != first[1]:
        assert extracts.partition_filter(spark, tables, {"day": unpadded}).count() == 0


def test_grids_sum_to_points(spark, tables):
    grid = maps.point_density(spark, tables).collect()
    points = maps.bbox_filter(spark, tables).where("country = 'za'").count()
    assert sum(r["event_count"] for r in grid) == points
    by_part = maps.density_by_partition(spark, tables).collect()
    whole = maps.country_distribution(spark, tables).collect()
    assert sum(r["event_count"] for r in by_part) >= sum(r["event_count"] for r in whole)


def test_all_country_grids(spark, tables):
    grid = maps.density_grid_all_countries(spark, tables).collect()
    valid = {r["country"] for r in maps.viewing_box_check(spark, tables).collect() if r["valid"]}
    assert {r["country"] for r in grid} <= valid
    za = {(r["cell_x"], r["cell_y"]): r["event_count"] for r in grid if r["country"] == "za"}
    box = _duck_rows(tables, "SELECT west, south, east, north FROM country_boxes WHERE country = 'za'")
    if box and "za" in valid:
        from clickflow.operators.geo import Box

        west, south, east, north = box[0]
        ref = maps.country_distribution(spark, tables, box=Box(west, south, east, north)).collect()
        assert za == {(r["cell_x"], r["cell_y"]): r["event_count"] for r in ref}


def test_late_event_report_adds_up(spark, tables):
    for r in quality.late_event_report(spark, tables).collect():
        assert r["same_day"] + r["earlier"] + r["later"] + r["unparsed"] == r["events"]


def test_load_plan_and_paths(spark, tables):
    valid = {r["request_id"] for r in quality.spec_validation(spark, tables).collect() if r["valid"]}
    plan = quality.load_plan(spark, tables).collect()
    assert sum(r["requests"] for r in plan) == len(valid)
    assert all(r["request_id"] in valid and r["output_format"] in ("parquet", "csv") for r in plan)
    paths = quality.spec_paths(spark, tables).collect()
    assert {r["request_id"] for r in paths} == valid
    folders = {"/".join(p.split("/")[:6]) for (p,) in _duck_rows(tables, "SELECT source_path FROM event_lines")}
    for r in paths:
        assert r["has_source"] == (r["source_path"] in folders)
        assert r["output_path"].startswith("brand=")


def test_schema_drift_counts(spark, tables):
    got = {(r["path"], r["kind"]) for r in quality.schema_drift_report(spark, tables).collect()}
    assert all(k in ("unknown_key", "number_value") for _, k in got)
    assert all(not p.startswith(("meta.session_long.", "params.cc.")) for p, _ in got)


def test_late_files(spark, tables):
    late = quality.late_file_listing(spark, tables).collect()
    assert all(r["hours_late"] > 24 for r in late)
    lenient = quality.late_file_listing(spark, tables, grace_hours=0).collect()
    assert len(lenient) >= len(late)
