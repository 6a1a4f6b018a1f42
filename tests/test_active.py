"""Day-over-day active devices: gap filling, the change columns and the ranking of moves."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.operators.active import dau_change_by_day

DEVICES = st.sampled_from([None, "", "device_id", "a", "b", "B", "c"])
COUNTRIES = st.sampled_from([None, "", "za", "gh"])
BRANDS = st.sampled_from(["acme", "other"])
DAYS = st.sampled_from(["01", "02", "03", "05", "31", "x"])

SCHEMA = "device_id string, country string, brand string, tracker string, channel string, year string, month string, day string"


def _frame(spark, rows):
    data = [(d, c, b, "t1", "android", "2024", "03", day) for d, c, b, day in rows]
    return spark.createDataFrame(data, SCHEMA)


def _result(df):
    return {
        (r["brand"], r["country"], r["date"].day): (
            r["active_devices"], r["previous_devices"], r["change"], r["change_ratio"], r["move_rank"],
        )
        for r in df.collect()
    }


def test_gap_days_count_zero_and_moves_rank_by_size(spark):
    rows = [
        ("a", "za", "acme", "01"), ("b", "za", "acme", "01"), ("a", "za", "acme", "01"),
        # Day 02 has no za device: an outage.
        ("a", "za", "acme", "03"), ("b", "za", "acme", "03"), ("c", "za", "acme", "03"),
        ("d", "gh", "acme", "02"),
        # Rows that never count: header-like and empty ids, an empty country.
        ("device_id", "za", "acme", "04"), ("", "za", "acme", "04"), ("e", "", "acme", "04"),
        # A folder day that names no real date.
        ("f", "za", "acme", "32"),
        ("x", "za", "other", "02"),
    ]
    got = _result(dau_change_by_day(_frame(spark, rows)))
    assert got == {
        ("acme", "za", 1): (2, None, None, None, 4),
        ("acme", "za", 2): (0, 2, -2, -1.0, 3),
        ("acme", "za", 3): (3, 0, 3, None, 1),
        ("acme", "za", 4): (0, 3, -3, -1.0, 2),
        ("acme", "gh", 2): (1, None, None, None, 3),
        ("acme", "gh", 3): (0, 1, -1, -1.0, 1),
        ("acme", "gh", 4): (0, 0, 0, None, 2),
        ("other", "za", 2): (1, None, None, None, 1),
    }


def _brute_force(rows):
    """The same report computed row by row in plain Python."""
    def date(day):
        return dt.date(2024, 3, int(day)) if day.isdigit() and 1 <= int(day) <= 31 else None

    last, devices = {}, {}
    for device, country, brand, day in rows:
        d = date(day)
        if d is None:
            continue
        last[brand] = max(last.get(brand, d), d)
        if device not in (None, "", "device_id") and country not in (None, ""):
            devices.setdefault((brand, country), {}).setdefault(d, set()).add(device)
    out = {}
    for (brand, country), by_day in devices.items():
        d, previous, report = min(by_day), None, []
        while d <= last[brand]:
            n = len(by_day.get(d, ()))
            change = None if previous is None else n - previous
            ratio = change / previous if previous else None
            report.append([d, n, previous, change, ratio])
            previous, d = n, d + dt.timedelta(days=1)
        order = sorted(report, key=lambda r: (r[3] is None, -abs(r[3] or 0), r[0]))
        for rank, r in enumerate(order, 1):
            out[(brand, country, r[0].day)] = (r[1], r[2], r[3], r[4], rank)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(DEVICES, COUNTRIES, BRANDS, DAYS), max_size=30))
def test_matches_brute_force(spark, rows):
    assert _result(dau_change_by_day(_frame(spark, rows))) == _brute_force(rows)
