"""Tables that are stored between steps."""

from __future__ import annotations

import pyarrow.dataset as ds

from clickflow.llm.tables import stored


def test_large_values_are_stored_in_a_streamed_codec(spark):
    # Made-up values of half a megabyte or more, as blocks of texts have.
    rows = spark.range(0, 12, 1, 1).selectExpr("id", "cast(repeat(cast(id as string), 500000) as binary) as data")
    kept = stored(rows, "large")
    assert {(r["id"], len(r["data"])) for r in kept.collect()} == {(i, 500000 * len(str(i))) for i in range(12)}
    files = ds.dataset([f.removeprefix("file://") for f in kept.inputFiles()])
    assert {f.metadata.row_group(0).column(1).compression for f in files.get_fragments()} == {"ZSTD"}
