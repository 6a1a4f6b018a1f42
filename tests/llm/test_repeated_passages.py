"""Repeated passages are cut exactly: compared with a search over every window."""

import gc
import random
from collections import Counter

import pyarrow as pa

from clickflow.llm.repeated_passages import _cut_regions, remove_repeated_passages


def expected(rows, length):
    texts = [(key, (text or "").encode()) for key, text in rows]
    seen = Counter(data[i : i + length] for _, data in texts for i in range(len(data) - length + 1))
    out = []
    for key, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        out.append((key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


def test_equals_a_search_over_all_windows(spark):
    pick = random.Random(5)

    def fresh(n):
        return "".join(pick.choice("abcdé \n") for _ in range(n))

    shared = [fresh(n) for n in (39, 40, 41, 60, 90, 300)]
    rows = [(i, fresh(pick.randrange(80)) + "".join(pick.choice(shared)[pick.randrange(9) :] + fresh(pick.randrange(30)) for _ in range(pick.randrange(5)))) for i in range(120)]
    rows += [(200, None), (201, ""), (None, shared[5]), (202, "a" * 500), (203, "ab" * 100), (203, "ab" * 100), (204, fresh(5000)), (1, fresh(200))]
    table = spark.createDataFrame([(key, text, "x", 1) for key, text in rows], "doc_id long, text string, row string, start int")
    for length in (40, 60):
        got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(table, length).collect()), key=str)
        assert got == expected(rows, length)


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cutting_regions_keeps_no_memory():
    def views():
        gc.collect()
        return sum(isinstance(x, memoryview) for x in gc.get_objects())

    text = bytes(range(100))
    batch = pa.RecordBatch.from_pylist([{"row": 7, "start": 1000, "text": text, "spans": [{"start": 1000 + i, "count": 2} for i in range(50)]}])
    before = views()
    parts = [part for cut in _cut_regions(40)([batch]) for part in cut.to_pylist()]
    assert parts == [{"row": 7, "start": 1000 + i, "text": text[i : i + 41]} for i in range(50)]
    assert views() == before
