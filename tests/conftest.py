"""Shared fixtures: one local Spark session, the test tables and small landing folders."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


# Invented events for the tests: a full record and its copy without the profile, numbers in
# text fields, epoch times, an offset, junk time, missing and empty country and device, a
# header-like device, wrong-case keys and a truncated line.
EDGE_LINES = [
    '{"meta":{"session_long":"d1","date":"2017-08-09 10:00:00"},"params":{"cc":"za","long":"28.034088","lat":"-26.195246","user_id":"7","extra":{"user_type":"member","language":"en"}}}',
    '{"meta":{"session_long":"d1","date":"2017-08-09 10:00:00"},"params":{"cc":"za","long":"28.034088","lat":"-26.195246","user_id":"7"}}',
    '{"meta":{"session_long":"d1","date":1502272800},"params":{"cc":"gh","long":-0.140138,"lat":5.593222,"user_id":7}}',
    '{"meta":{"session_long":"d2","date":1502272800000},"params":{"cc":"za","long":"unknown","lat":"NaN","other":1}}',
    '{"meta":{"session_long":"d3","date":"2017-08-09T01:30:00+02:00"},"params":{"cc":"za","long":"15","lat":"-35"}}',
    '{"meta":{"session_long":"d4","date":"junk"},"params":{"cc":"ZA"}}',
    '{"meta":{"session_long":"d5"}}',
    '{"meta":{"session_long":"d6"},"params":{"cc":""}}',
    '{"params":{"cc":"ke"}}',
    '{"meta":{"session_long":""},"params":{"cc":"za"}}',
    '{"meta":{"session_long":"device_id"},"params":{"cc":"za"}}',
    '{"META":{"session_long":"d7"},"params":{"CC":"za"}}',
    '{"meta":{"session_long":',
]

EDGE_SPEC = {"brand": "acme", "tracker": "t1", "channel": "android", "year": "2017", "month": "08", "day": "09"}


def write_landing(root: str, spec: dict, lines: list[str], name: str = "part-0.json", mtime: float | None = None) -> str:
    folder = os.path.join(root, *[spec[k] for k in ("brand", "tracker", "channel", "year", "month", "day")])
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def landing_root(tmp_path) -> str:
    root = str(tmp_path / "landing")
    write_landing(root, EDGE_SPEC, EDGE_LINES)
    return root


@pytest.fixture()
def clean_landing(tmp_path) -> str:
    """The edge-case folder without its truncated line."""
    root = str(tmp_path / "clean")
    write_landing(root, EDGE_SPEC, EDGE_LINES[:-1])
    return root


def rows(df, *cols):
    """Sorted tuples of the given columns (all when none), for order-free comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def jsonl(obj) -> str:
    return json.dumps(obj, separators=(",", ":"))
