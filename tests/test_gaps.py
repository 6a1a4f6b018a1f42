"""Gap histograms: counts per device and minute give the same gaps as a plain per-device scan."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.operators.gaps import GAP_BOUNDS_MINUTES, session_gaps

SCHEMA = (
    "brand string, tracker string, channel string, year string, month string, day string, "
    "device_id string, event_time timestamp"
)
START = dt.datetime(2024, 3, 9, 0, 0, 0)


def _frame(spark, rows):
    data = [
        (brand, "t1", "android", "2024", "03", "09", device, None if m is None else START + dt.timedelta(minutes=m))
        for brand, device, m in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def _bucket(minutes):
    return max(i for i, b in enumerate(GAP_BOUNDS_MINUTES) if minutes >= b)


def _brute_force(rows):
    """Sort each device's times in plain Python and count the gaps per bucket."""
    times = {}
    for brand, device, m in rows:
        if device in (None, "", "device_id") or m is None:
            continue
        times.setdefault((brand, device), []).append(m)
    out = Counter()
    for (brand, _), ts in times.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            out[(brand, _bucket(b - a))] += 1
    return dict(out)


def _result(df):
    got = {}
    for r in df.collect():
        i = GAP_BOUNDS_MINUTES.index(r["from_minutes"])
        nxt = GAP_BOUNDS_MINUTES[i + 1] if i + 1 < len(GAP_BOUNDS_MINUTES) else None
        assert r["to_minutes"] == nxt
        got[(r["brand"], i)] = r["gaps"]
    return got


def test_hot_device(spark):
    # One device holds most rows, several of them within one minute.
    rows = [("acme", "hot", m) for m in (0, 0, 0.5, 2, 3, 20, 50, 100, 500, 2000, 2000, 4000)]
    rows += [("acme", "cold", 7), ("acme", "cold", 8), (None, "hot", 1), (None, "hot", 40)]
    rows += [("acme", "device_id", 1), ("acme", "device_id", 2), ("acme", None, 3), ("acme", "lone", None)]
    rows += [("acme", "hot", m / 8) for m in range(90)]
    assert _result(session_gaps(_frame(spark, rows))) == _brute_force(rows)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["acme", None]),
            st.sampled_from(["a", "b", "", "device_id", None]),
            st.one_of(st.none(), st.integers(0, 3000), st.integers(0, 600).map(lambda n: n / 8)),
        ),
        max_size=40,
    ),
)
def test_matches_brute_force(spark, rows):
    assert _result(session_gaps(_frame(spark, rows))) == _brute_force(rows)
