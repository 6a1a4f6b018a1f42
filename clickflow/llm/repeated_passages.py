"""Remove passages that occur more than once in a corpus, by a distributed sort of suffixes.

Sorting the suffix at every byte of a corpus would move each byte hundreds of times.  So the
suffixes start in runs: neighbouring starts whose windows of ``length`` bytes share their
smallest k-byte fingerprint at the same place.  That fingerprint leads the run's sort key, and the fingerprint of
all bytes under the run's windows follows.  Equal windows always lie in runs with the same
leading key, wherever they occur.  After the sort, a run

* without a neighbour of the same leading key holds no repeated window,
* with an equal neighbour is repeated as a whole,
* with another neighbour of the same leading key is undecided: it is cut into shorter runs by a
  longer fingerprint and sorted again, at last window by window.

Only the text around ends of repeated passages gets past the first sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.sorted_keys import with_neighbours
from clickflow.llm.tables import row_key, stored
from clickflow.llm.texts import Fingerprints, text_slices
from clickflow.llm.worker import tidy

RUNS = "core long, full long, row long, start long, count long"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(prints: Fingerprints, start: int, end: int, length: int, k: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts between two positions: leading key, full key, first start, number of starts."""
    grams = prints.windows(start, end, k)
    core = smallest(grams, length - k + 1)
    # A run also ends where its fingerprint leaves the window, so that windows of one run differ.
    first = np.flatnonzero(np.r_[True, (core[1:] != core[:-1]) | (grams[: len(core) - 1] == core[:-1])])
    count = np.diff(np.r_[first, len(core)])
    full = prints.of(start + first, start + first + count + length - 1)
    return core[first].view(np.int64), full.view(np.int64), first, count


def _runs_of(length: int, k: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            prints = Fingerprints(data)
            keys, shifts = rows.column("row").to_numpy(), rows.column("start").to_numpy()
            found = []
            for i in np.flatnonzero(np.diff(offsets) >= length):
                core, full, first, count = runs(prints, offsets[i], offsets[i + 1], length, k)
                found.append((core, full, np.full(len(core), keys[i]), first + shifts[i], count))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["core", "full", "row", "start", "count"])

    return work


def _cut_regions(length: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                # Parts are bytes: an Arrow array made of memory views never frees them.
                row, base, text, spans = (batch.column(name)[i].as_py() for name in ("row", "start", "text", "spans"))
                parts = [text[s["start"] - base : s["start"] - base + s["count"] + length - 1] for s in spans]
                yield pa.RecordBatch.from_pydict({"row": [row] * len(parts), "start": [s["start"] for s in spans], "text": pa.array(parts, pa.binary())})

    return work


def _regions(texts: DataFrame, undecided: DataFrame, length: int) -> DataFrame:
    """The bytes under the undecided runs, cut out of the texts that hold them."""
    spans = undecided.groupBy(F.col("row"), F.col("region")).agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    held = texts.withColumn("region", F.col("start")).join(spans, ["row", "region"])
    return held.select("row", "start", "text", "spans").mapInArrow(tidy(_cut_regions(length)), "row long, start long, text binary")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of window starts whose ``length`` bytes also start anywhere else.

    ``texts`` has row (a distinct long), start (0) and text (binary).  Returns row, start, count.
    """
    # About 1% of all positions begin a run; a second cut leaves runs of some 15 starts.
    steps = sorted({max(1, length // 4), max(1, length - 30), length})
    found = []
    for k in steps:
        rows = texts.mapInArrow(tidy(_runs_of(length, k)), RUNS)
        near = with_neighbours(rows)
        found.append(near.where("twin").select("row", "start", "count"))
        if k == length:
            break
        undecided = near.where("kin").select("row", "start", "count")
        if len(found) == 1:
            texts = stored(_regions(texts, undecided.withColumn("region", F.lit(0).cast("long")), length), "regions")
        else:
            whole = texts.select("row", F.col("start").alias("region"), (F.col("start") + F.octet_length("text") - length + 1).alias("stop"))
            inside = undecided.join(whole, "row").where("start >= region and start < stop")
            texts = stored(_regions(texts, inside, length), "regions")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def covered(size: int, spans: pa.ListScalar, length: int) -> np.ndarray:
    """Which bytes of a text lie under its repeated windows."""
    change = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        starts, counts = (spans.values.field(i).to_numpy() for i in (0, 1))
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Per row of (row, text) with repeated windows: the runs of their starts."""
    found = repeated_windows(texts.select("row", F.lit(0).cast("long").alias("start"), "text"), length)
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def _remove(length: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                gone = covered(len(data), spans, length)
                out["n_bytes"].append(len(data))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
                out["kept"].append(data[~gone].tobytes())
            rest = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "spans")}
            yield pa.RecordBatch.from_pydict(rest | out)

    return work


def remove_repeated_passages(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns one row per row of ``documents``: the id, n_bytes, n_removed, n_spans (removed runs)
    and kept (binary: the remaining bytes end to end).  Matches never cross documents; overlaps
    within one document count.  A null text counts as empty, and texts shorter than ``length``
    stay whole.  Rows that repeat an id and text lose whatever the other holds too.  Other
    columns are left out.
    """
    base = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).cast("binary").alias("text"))
    rows = base.join(repeated_spans(base, length), "row", "left").drop("row")
    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(tidy(_remove(length)), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def _shorten(text_column: str, length: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, whole = [], []
            for text, spans in zip(batch.column(text_column), batch.column("_spans"), strict=True):
                if spans.is_valid and text.is_valid:
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    texts.append(data[~covered(len(data), spans, length)].tobytes().decode("utf-8", "ignore"))
                    whole.append(bool(texts[-1].strip()))
                else:
                    texts.append(text.as_py())
                    whole.append(True)
            columns = [pa.array(texts, pa.string()) if name == text_column else batch.column(name) for name in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(whole, pa.bool_()))

    return work


def without_repeated_passages(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with all their columns, their texts without repeated passages.

    As in ``remove_repeated_passages``, but a character that a passage cuts in two goes as a whole, and
    so do rows of whose text nothing but white space is left.
    """
    keyed = documents.withColumn("_row", row_key(id_column, text_column))
    spans = repeated_spans(keyed.select(F.col("_row").alias("row"), F.col(text_column).cast("binary").alias("text")), length)
    rows = keyed.join(spans.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")
    return rows.select(*documents.columns, "_spans").mapInArrow(tidy(_shorten(text_column, length)), documents.schema)


def passage_report(spark, root: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in the corpus, and a digest of what remains."""
    cut = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
