"""Daily summaries on disk: reloads replace their own day only, and results equal a count over all events."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickflow.operators import register
from clickflow.plans import summaries

COLUMNS = ("device_id", "event_time", "country", "user_id", "brand", "tracker", "channel", "year", "month", "day")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def made_up_events(seed, days, size=300):
    pick = random.Random(seed)
    return [
        (pick.choice(["d1", "d2", "D2", "d3", "", "device_id", None]), str(pick.randrange(9)), pick.choice(["za", "ng", "", None]),
         pick.choice(["u1", "u2", "", None]), pick.choice("ab"), pick.choice(["t1", "t2"]), "ios", *pick.choice(days).split("-"))
        for _ in range(size)
    ]


def by_hand(rows):
    """The register by going through each device's days."""
    found = defaultdict(lambda: defaultdict(list))
    for r in set(rows):
        try:
            day = dt.datetime.strptime("-".join(r[7:]), "%Y-%m-%d").date()
        except ValueError:
            continue
        if r[0] not in (None, "", "device_id"):
            found[r[4], r[0]][day].append(r)

    def latest(days, column):
        for day in sorted(days, reverse=True):
            counts = Counter(r[column] for r in days[day] if r[column])
            if counts:
                return min(counts, key=lambda value: (-counts[value], value))
        return None

    return {(*key, min(days), max(days), len(days), latest(days, 2), latest(days, 3)) for key, days in found.items()}


def files(store):
    return {os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


def test_the_register_follows_loads_in_any_order(spark, tmp_path):
    store = str(tmp_path)
    late, early = made_up_events(1, ["2024-03-09", "2024-03-10"]), made_up_events(2, ["2023-12-31", "2024-02-30", "2024-03-01"])
    changed = [r for r in made_up_events(3, ["2024-03-10"], 40) if r[0] != "d1"]

    def load(rows, days=None):
        summaries.update_register(spark.createDataFrame(rows, SCHEMA), store, days)
        found = [tuple(r) for r in summaries.read_register(spark, store).collect()]
        assert len(found) == len(set(found))
        return set(found)

    assert load(late) == by_hand(late)
    assert load(early + early) == by_hand(late + early)
    before = files(f"{store}/days")
    kept = [r for r in late if r[-1] != "10"]
    assert load(changed) == by_hand(kept + early + changed)
    assert {name for name in before ^ files(f"{store}/days") if "part=2024-03-10" not in name} == set()
    assert load([], ["2024-03-10"]) == by_hand(kept + early)


def test_shares_of_a_day_are_shuffled_by_date_and_without_missing_users(spark):
    key = ("a", "t1", "ios", "2024", "03", "09")
    rows = [("d1", "1", "za", None, *key), ("d1", "2", None, "", *key), ("d2", "1", None, None, *key), ("d3", "1", "", "u1", *key)]
    days = register.device_days(spark.createDataFrame(rows, SCHEMA))
    found = sorted((r.device_id, r.country, r.user_id, r.part) for r in days.collect())
    assert found == [("d1", "za", None, "2024-03-09"), ("d2", None, None, "2024-03-09"), ("d3", None, "u1", "2024-03-09")]
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any(f" {key}#" in line for line in grouped for key in ("year", "month", "day"))
    assert "kind#" in plan[: plan.index("Generate")] and "Filter" in plan[: plan.index("Generate")]


def test_a_failed_update_keeps_the_register(spark, tmp_path):
    store, rows = str(tmp_path), made_up_events(4, ["2024-03-09"])
    summaries.update_register(spark.createDataFrame(rows, SCHEMA), store)
    broken = spark.createDataFrame(rows, SCHEMA).withColumn("country", F.when(F.col("device_id") == "d1", F.raise_error(F.lit("lost"))).otherwise("x"))
    with pytest.raises(Exception, match="lost"):
        summaries.update_register(broken, store, ["2024-03-09"])
    assert {tuple(r) for r in summaries.read_register(spark, store).collect()} == by_hand(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_register_equals_its_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW event_history AS SELECT * FROM '{root}/event_history.parquet'")
    found = Counter(tuple(r) for r in summaries.device_register(spark, root).collect())
    assert found == Counter(con.execute(summaries.DEVICE_REGISTER_SQL).fetchall()) and found


def test_months_are_estimated_from_stored_days(spark, tmp_path):
    store = str(tmp_path)

    def events(day, devices):
        rows = spark.createDataFrame([(f"d{i}",) for i in devices], "id string")
        keys = dict(zip(("brand", "tracker", "channel", "year", "month", "day"), ("b", "t", "ios", "2024", "03", day)))
        return rows.select(F.struct(F.col("id").alias("session_long")).alias("meta"), F.struct(F.lit("za").alias("cc")).alias("params"), *(F.lit(v).alias(k) for k, v in keys.items()))

    def load(day, devices, days=None):
        summaries.store_daily_sketches(events(day, devices), store, days)
        return [r.active_devices for r in summaries.monthly_devices(spark, store).collect()]

    assert load("01", range(10)) == [10]
    first = files(store)
    assert load("02", range(5, 20)) == [20]
    assert load("02", range(5, 12)) == [12]
    assert first <= files(store)
    assert load("02", [], ["2024-03-02"]) == [10]
