"""Partitioned writes: replace semantics, empty results, failed writes and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.schemas import EVENT_EXTRACT, KEYS, with_keys
from clickflow.sources import sinks
from clickflow.sources.extract_csv import read_extract

from conftest import rows

SCHEMA = with_keys(EVENT_EXTRACT)
DAY9 = ("acme", "t1", "android", "2017", "08", "09")
DAY10 = ("acme", "t1", "android", "2017", "08", "10")


def _df(spark, data):
    return spark.createDataFrame(data, "device_id string, event_time string, country string, "
                                 + ", ".join(f"{k} string" for k in KEYS))


def _spec(key):
    return dict(zip(KEYS, key))


def _read(spark, root, fmt="parquet"):
    return sinks.read_partitioned(spark, root, SCHEMA, fmt)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_rerun_and_neighbours(spark, tmp_path, fmt):
    root = str(tmp_path / fmt)
    day9 = _df(spark, [("a", "t", "za", *DAY9), ("b", "t", "gh", *DAY9)])
    day10 = _df(spark, [("c", "t", "za", *DAY10)])
    sinks.replace_partitions(day9, root, [_spec(DAY9)], fmt)
    sinks.replace_partitions(day10, root, [_spec(DAY10)], fmt)
    sinks.replace_partitions(day9, root, [_spec(DAY9)], fmt)
    got = rows(_read(spark, root, fmt), "device_id", "day")
    assert got == [("a", "09"), ("b", "09"), ("c", "10")]
    assert any(d.startswith("brand=acme") for d in os.listdir(root))


def test_empty_result_empties_its_partition(spark, tmp_path):
    root = str(tmp_path / "out")
    sinks.replace_partitions(_df(spark, [("a", "t", "za", *DAY9), ("c", "t", "za", *DAY10)]), root,
                             [_spec(DAY9), _spec(DAY10)])
    written = sinks.replace_partitions(_df(spark, []), root, [_spec(DAY9)])
    assert written == {DAY9: 0}
    assert rows(_read(spark, root), "device_id") == [("c",)]


def test_a_replace_computes_each_row_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    data = _df(spark, [("a", "t", "za", *DAY9), ("b", "t", "gh", *DAY9)])
    sinks.replace_partitions(data.mapInPandas(note, data.schema), str(tmp_path / "out"), [_spec(DAY9)])
    assert seen.value == 2


def test_failed_write_keeps_old_rows(spark, tmp_path):
    root = str(tmp_path / "out")
    sinks.replace_partitions(_df(spark, [("a", "t", "za", *DAY9)]), root, [_spec(DAY9)])
    failing = _df(spark, [("x", "t", "za", *DAY9)]).withColumn(
        "device_id", F.when(F.col("device_id") == "x", F.raise_error(F.lit("boom"))).otherwise(F.col("device_id"))
    )
    with pytest.raises(Exception):
        sinks.write_partitioned(failing, root)
    assert rows(_read(spark, root), "device_id") == [("a",)]


def test_rows_outside_specs_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        sinks.replace_partitions(_df(spark, [("a", "t", "za", *DAY10)]), str(tmp_path / "o"), [_spec(DAY9)])


def test_csv_round_trip_of_awkward_values(spark, tmp_path):
    root = str(tmp_path / "csv")
    awkward = [
        ("a,b", 'say "hi"', " za ", *DAY9),
        ("line\nbreak", "", "gh", *DAY9),
        ("ünïcode", None, "ZA", *DAY9),
    ]
    sinks.write_partitioned(_df(spark, awkward), root, "csv")
    header = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(root) for f in fs if f.endswith(".csv"))).readline()
    assert header.strip() == "device_id,event_time,country"
    got = rows(read_extract(spark, root, multi_line=True), "device_id", "event_time", "country", "month")
    assert got == sorted([("a,b", 'say "hi"', " za ", "08"), ("line\nbreak", None, "gh", "08"),
                          ("ünïcode", None, "ZA", "08")], key=repr)
