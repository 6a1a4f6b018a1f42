"""Laws that hold for any input: repeats and order never change counts; dedup is idempotent."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.operators.active import dau_by_country, dau_by_country_day, monthly_active_devices
from clickflow.operators.filters import dedup_rows
from clickflow.operators.geo import mercator_project, point_density
from clickflow.schemas import KEYS

DEVICES = st.sampled_from([None, "", "device_id", "a", "A", "b", " b", "c"])
COUNTRIES = st.sampled_from([None, "", "za", "ZA", "za ", "gh"])
DAYS = st.sampled_from(["08", "09", "10"])
ROW = st.tuples(DEVICES, COUNTRIES, DAYS, st.sampled_from(["android", "ios"]))
SCHEMA = "device_id string, country string, brand string, tracker string, channel string, year string, month string, day string"


def _frame(spark, rows):
    data = [(d, c, "acme", "t1", ch, "2024", "03", day) for d, c, day, ch in rows]
    return spark.createDataFrame(data, SCHEMA)


def _expected_dau(rows):
    pairs = {(ch, day, c, d) for d, c, day, ch in rows if d not in (None, "", "device_id") and c not in (None, "")}
    return Counter((ch, day, c) for ch, day, c, _ in pairs)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=25), st.randoms())
def test_dau_ignores_repeats_and_order(spark, rows, rnd):
    doubled = rows + rows[: len(rows) // 2]
    rnd.shuffle(doubled)
    for data in (rows, doubled):
        got = {(r["channel"], r["day"], r["country"]): r["customer_count"]
               for r in dau_by_country(_frame(spark, data)).collect()}
        assert got == dict(_expected_dau(rows))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=25))
def test_coarser_groups_are_bounded_by_finer_ones(spark, rows):
    df = _frame(spark, rows)
    daily = {(r["channel"], r["day"], r["country"]): r["customer_count"] for r in dau_by_country(df).collect()}
    by_day = {(r["day"], r["country"]): r["customer_count"] for r in dau_by_country_day(df).collect()}
    for (day, c), n in by_day.items():
        parts = [v for (ch, d, cc), v in daily.items() if d == day and cc == c]
        assert max(parts) <= n <= sum(parts)
    monthly = {r["country"]: r["active_devices"] for r in monthly_active_devices(df).collect()}
    for c, n in monthly.items():
        days = [v for (d, cc), v in by_day.items() if cc == c]
        assert max(days) <= n <= sum(days)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=20))
def test_dedup_is_idempotent(spark, rows):
    df = _frame(spark, rows + rows)
    once = dedup_rows(df)
    assert Counter(map(tuple, dedup_rows(once).collect())) == Counter(map(tuple, once.collect()))
    assert once.count() == len(set(_frame(spark, rows).collect()))


POINT = st.tuples(st.floats(10, 40, allow_nan=False), st.floats(-40, -15, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(st.lists(POINT, max_size=30))
def test_grid_counts_sum_to_points(spark, points):
    df = spark.createDataFrame(points, "longitude double, latitude double")
    grid = point_density(mercator_project(df, 15.0, -35.0), 50_000.0).collect()
    assert sum(r["event_count"] for r in grid) == len(points)
    assert len({(r["cell_x"], r["cell_y"]) for r in grid}) == len(grid)
