"""Lines that are nearly right: exact numbers, text after an object, repeated keys, open and inner quotes."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from clickflow.operators.quality import csv_line_problem, schema_drift
from clickflow.sources import catalog, landing
from clickflow.sources.extract_csv import read_extract
from clickflow.streaming import landing as streaming

from conftest import EDGE_LINES, EDGE_SPEC, write_landing


def test_numbers_keep_their_digits(spark):
    # Invented events.
    line = '{"meta":{"date":1502272800},"params":{"user_id":7,"long":0.0005,"lat":-5.50,"cc":"a: 5, \\"6","extra":{"user_type":"9"}}}'
    lines = spark.createDataFrame([("a/b/c/2024/03/09/f", 1, line)], "source_path string, line_no long, line string")
    row = landing.parse_lines(lines, wide=True).first()
    assert (row.meta.date, row.params.user_id, row.params.long, row.params.lat, row.params.cc) == ("1502272800", "7", "0.0005", "-5.50", 'a: 5, "6')


def test_one_object_per_line(spark):
    cases = {'{"a":1} xyz': True, '{"a":1}{"b":2}': True, '{"a":1},{"b":2}': True, '{"a":1,"a":2}': False, " {} ": False, "[1]": True, "": False, '{"a":': True}
    # Strict syntax: other quotes, raw control characters and numbers that JSON lacks are refused.
    cases |= {"{'a':1}": True, '{"a":"x\ty"}': True, '{"a":NaN}': True, "{a:1}": True, '{"a":1,}': True, '{"a":"\\t"}': False}
    lines = spark.createDataFrame([("a/b/c/2024/03/09/f", 1, x) for x in cases], "source_path string, line_no long, line string")
    assert {r.line: r.malformed for r in landing.parse_lines(lines).collect()} == cases


def test_failfast_count_fails(spark, landing_root):
    with pytest.raises(Exception, match="malformed landing line"):
        landing.scan_landing(spark, landing_root).count()


def test_csv_lines(spark, tmp_path):
    cases = {'a"b,c"d,e': None, '"a,b","c""d",': None, "a,b": "field_count", '"a,b,c': "bad_quote", " ": "blank", f'"{"x" * 20000}",b,c': None}
    found = spark.createDataFrame([(x,) for x in cases], "line string").select("line", csv_line_problem(F.col("line")).alias("why"))
    assert {r.line: r.why for r in found.collect()} == cases
    folder = tmp_path / "brand=b/tracker=t/channel=c/year=2024/month=03/day=09"
    os.makedirs(folder)
    (folder / "f.csv").write_text('"device_id","event_time","country"\n"open,t,za\n"d2","t","gh"\n"d3","t","za"\n')
    assert {r.device_id for r in read_extract(spark, str(tmp_path)).collect()} >= {"d2", "d3"}


def test_only_objects_have_keys(spark):
    # A text value that happens to hold JSON.
    line = '{"meta":"{\\"other\\":1}","params":{"extra":"{\\"x\\":2}","new":{"y":1}}}'
    lines = spark.createDataFrame([("a/b/c/2024/03/09/f", 1, line)], "source_path string, line_no long, line string")
    assert [(r.path, r.kind) for r in schema_drift(lines).collect()] == [("params.new", "unknown_key")]


def test_an_open_quote_spoils_one_line_of_the_table(spark, tmp_path):
    folder = tmp_path / "extract/brand=b/tracker=t/channel=c/year=2024/month=03/day=09"
    os.makedirs(folder)
    (folder / "f.csv").write_text('"device_id","event_time","country"\n"open,t,za\n"d2","t","gh"\n"d3","t","za"\n')
    prefix = f"q{uuid.uuid4().hex[:8]}_"
    catalog.register_tables(spark, str(tmp_path / "landing"), str(tmp_path / "extract"), prefix)
    catalog.discover_partitions(spark, prefix)
    rows = catalog.table(spark, catalog.EVENTS_FORMATTED, prefix).collect()
    assert len(rows) == 3 and {r.device_id for r in rows} >= {"d2", "d3"}


def test_very_late_files_count(spark, tmp_path):
    root, out, cp = (str(tmp_path / x) for x in ("l", "out", "cp"))
    write_landing(root, {**EDGE_SPEC, "day": "26"}, EDGE_LINES[:3], mtime=1_700_000_000)
    streaming.start_dau(spark, root, out, cp, available_now=True).awaitTermination()
    write_landing(root, {**EDGE_SPEC, "day": "05"}, EDGE_LINES[:3], mtime=1_600_000_000)
    streaming.start_dau(spark, root, out, cp, available_now=True).awaitTermination()
    assert {r.day for r in streaming.read_dau(spark, out).collect()} == {"05", "26"}
