"""The typed event table made from landing files."""

from __future__ import annotations

from clickflow.plans import raw
from clickflow.sources import landing

from conftest import EDGE_LINES, EDGE_SPEC, rows, write_landing


def test_positioned_lines_convert_like_numbered_ones(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_landing(root, EDGE_SPEC, EDGE_LINES)
    write_landing(root, EDGE_SPEC, ["", "[1]", *EDGE_LINES], name="part-1.json")
    found = []
    for name, lines in (("a", landing.read_positioned_lines(spark, root)), ("b", landing.read_landing_lines(spark, root))):
        raw.convert_landing(lines, str(tmp_path / name / "events"), str(tmp_path / name / "quarantine"))
        malformed = spark.read.parquet(str(tmp_path / name / "quarantine"))
        found.append((rows(raw.read_typed_table(spark, str(tmp_path / name / "events"))), rows(malformed, "source_path", "line_no", "line")))
    assert found[0] == found[1]
    last = len(EDGE_LINES)
    assert sorted((path[-6], no) for path, no, _ in found[0][1]) == [("0", last), ("1", 2), ("1", last + 2)]
