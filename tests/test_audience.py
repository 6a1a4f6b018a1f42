"""Customers, profiles, cities, visits and DAU revisions, compared with plain Python over small made-up events."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from clickflow.operators import active, geo
from clickflow.operators.identities import customer_identities
from clickflow.operators.sessions import device_sessions
from clickflow.plans import audience
from clickflow.schemas import KEYS

KEY_VALUES = ("b1", "t1", "ios", "2024", "03", "09")
KEY_SCHEMA = ", ".join(f"{k} string" for k in KEYS)
START = dt.datetime(2024, 3, 9, 22, 0)


def by_union(rows):
    """Customers by joining the sets of both ends of every link."""
    sets = {}
    for brand, device, user in rows:
        if device is None or device == "device_id" or not set(device) - set("0- "):
            continue
        ends = [(brand, "device", device)] + ([(brand, "user", user)] if user else [])
        joined = set(ends).union(*(sets.get(x, {x}) for x in ends))
        for x in joined:
            sets[x] = joined
    return {x: min(name for _, kind, name in found if kind == "device") for x, found in sets.items()}


def test_customers_are_all_that_links_connect(spark):
    pick = random.Random(3)
    chain = [("b", f"c{i * 37 % 100:03}", f"u{j}") for i in range(99) for j in (i, i + 1)]
    common = [("b", f"x{i}", "everyone") for i in range(500)]
    loose = [(pick.choice("ab"), f"d{pick.randrange(200)}", pick.choice([None, "", f"v{pick.randrange(90)}"])) for _ in range(220)]
    odd = [("a", "0000-0000", "v1"), ("a", "device_id", "v2"), ("a", None, "v3"), ("a", "", "v3"), ("a", "same", "same"), ("a", " d1", "v1"), ("a", "d1", "V1")]
    rows = [*chain, *common, *loose, *odd, *odd]
    found = customer_identities(spark.createDataFrame(rows, "brand string, device_id string, user_id string").repartition(5)).collect()
    got = {(r.brand, r.kind, r.id): r.customer_id for r in found}
    assert len(got) == len(found) and got == by_union(rows)
    assert customer_identities(spark.createDataFrame([], "brand string, device_id string, user_id string")).count() == 0


def test_a_missing_profile_value_is_no_subtotal(spark):
    rows = [("b", "za", "d1", None, "en"), ("b", "za", "d1", "guest", "en"), ("b", "za", "d2", "", "EN"), ("b", "za", "d2", "", "EN"), ("b", "", "d3", "guest", "en"), ("b", "za", "device_id", "guest", "en")]
    found = active.audience_profile(spark.createDataFrame(rows, "brand string, country string, device_id string, user_type string, language string"))
    assert Counter(tuple(r)[2:] for r in found.collect() if r.level != "both") == Counter(
        [("user_type", None, None, 1), ("user_type", "guest", None, 1), ("user_type", "", None, 1), ("language", None, "en", 1), ("language", None, "EN", 1), ("total", None, None, 2)]
    )
    assert {tuple(r)[3:] for r in found.collect() if r.level == "both"} == {(None, "en", 1), ("guest", "en", 1), ("", "EN", 1)}


def great_circle(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    return math.acos(min(1, math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)))


def test_devices_count_at_the_nearest_city(spark):
    pick = random.Random(5)
    cities = (geo.City("za", "East", 20, -30), geo.City("za", "West", 10, -30), geo.City("za", "Also West", 10, -30), geo.City("gh", "North", 0, 10))
    points = [(f"d{i % 40}", pick.choice(["za", "gh", "ke", "ZA"]), pick.uniform(5, 25), pick.uniform(-40, -20)) for i in range(400)]
    points += [("edge", "za", 5.0, -20.0), ("out", "za", 4.999, -20.0), ("device_id", "za", 20.0, -30.0), (None, "za", 20.0, -30.0)]
    expected = defaultdict(set)
    for device, country, lon, lat in points:
        if device not in (None, "device_id") and country == "za" and 5 <= lon <= 25 and -40 <= lat <= -20:
            expected[country, min((great_circle((lon, lat), (c.longitude, c.latitude)), c.name) for c in cities if c.country == country)[1]].add(device)
    details = spark.createDataFrame([(d, c, repr(x), repr(y)) for d, c, x, y in points] + [("nan", "za", "NaN", "-30"), ("comma", "za", "20,0", "-30")], "device_id string, country string, longitude string, latitude string")
    boxes = spark.createDataFrame([("za", 5.0, -40.0, 25.0, -20.0), ("ke", 0.0, -50.0, 50.0, 0.0)], "country string, west double, south double, east double, north double")
    found = {(r.country, r.city): r.customer_count for r in geo.customers_by_city(details, boxes, cities).collect()}
    assert found == {key: len(devices) for key, devices in expected.items()} and ("za", "West") not in found


def test_sessions_end_before_long_pauses_only(spark):
    pick = random.Random(7)
    seconds = [(device, pick.choice([pick.randrange(40_000), 1800 * pick.randrange(20)])) for device in ("a", "b", "c") for _ in range(60)]
    rows = [(*KEY_VALUES[:5], pick.choice(["09", "10"]), device, START + dt.timedelta(seconds=s), "za", None, None, None) for device, s in seconds]
    rows += [*rows[:50], (*KEY_VALUES, "a", None, "za", None, None, None), (*KEY_VALUES, "0-0", START, "za", None, None, None)]
    expected = []
    times = defaultdict(list)
    for row in set(rows):
        if row[7] and row[6] != "0-0":
            times[row[6]].append(row[7])
    for device, own in times.items():
        own.sort()
        cuts = [0, *(i for i in range(1, len(own)) if own[i] - own[i - 1] > dt.timedelta(minutes=30)), len(own)]
        expected += [("b1", device, own[a], own[b - 1], b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    schema = f"{KEY_SCHEMA}, device_id string, event_time timestamp, country string, longitude string, latitude string, user_id string"
    assert sorted(tuple(r) for r in device_sessions(spark.createDataFrame(rows, schema)).collect()) == sorted(expected)


def test_revisions_hold_each_rise(spark):
    at = [START + dt.timedelta(hours=h) for h in range(4)]
    rows = [("d1", "za", at[0]), ("d2", "za", at[0]), ("d1", "za", at[1]), ("d3", "za", at[2]), ("d4", "za", at[2]), ("d1", "gh", at[3]), ("", "gh", at[0]), ("d5", None, at[0])]
    found = active.dau_revisions(spark.createDataFrame([(*KEY_VALUES, *row) for row in rows], f"{KEY_SCHEMA}, device_id string, country string, arrived_at timestamp"))
    assert sorted(tuple(r)[6:] for r in found.collect()) == [("gh", at[3], 1, 1), ("za", at[0], 2, 2), ("za", at[2], 4, 2)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["audience_profile", "device_sessions", "dau_revisions"])
def test_equals_sql(spark, data_dir, name, tables):
    root = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("app_events", "event_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")

    def plain(rows):
        return Counter(tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in row) for row in rows)

    found = plain(tuple(r) for r in getattr(audience, name)(spark, root).collect())
    assert found == plain(con.execute(getattr(audience, f"{name.upper()}_SQL")).fetchall()) and found
