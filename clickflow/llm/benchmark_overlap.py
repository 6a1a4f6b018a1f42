"""Find documents that contain passages of benchmark items, by a prefix-filtered containment join.

Every item is cut into windows of consecutive words.  A document contains a window only if it
contains each of the window's shingles, so one shingle is enough to find all candidates: the one
that is rarest in the documents.  Candidates then must fit inside the text at the place that the
shingle dictates, and equal the window word by word.

The windows lie in files of bounded size beside the documents; tasks go through them one file
at a time, so neither the benchmark nor the corpus has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import file_system, row_key, run_folder
from clickflow.llm.texts import Fingerprints, byte_set, lower_table, shingles, text_slices, words

#: Digits, letters and everything beyond ASCII; the rest separates words.
LETTERS = byte_set([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SHINGLE = 3
#: Windows in one file: some 15 MB in memory.
FILE_WINDOWS = 100_000


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words, and per text the range of its words."""
    folded = lower_table()[data]
    starts, ends, ranges = words(folded, offsets, LETTERS)
    return Fingerprints(folded).of(starts, ends), ranges


class Codes:
    """A sorted list of codes with a bitmap in front, as most lookups find nothing."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.seen = np.zeros(1 << 22, bool)
        self.seen[codes & np.uint64((1 << 22) - 1)] = True

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``values`` and a place in the list with the same code."""
        at = np.flatnonzero(self.seen[values & np.uint64((1 << 22) - 1)])
        low, high = (np.searchsorted(self.codes, values[at], side) for side in ("left", "right"))
        count = high - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(low, count) + steps


def _cut_windows(size: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            codes, ranges = word_codes(data, offsets)
            out: dict[str, list] = {name: [] for name in ("item", "length", "words", "shingles")}
            for i, item in enumerate(rows.column("item").to_pylist()):
                own = codes[ranges[i] : ranges[i + 1]]
                length = min(size, len(own))
                parts = shingles(own, min(SHINGLE, length)).view(np.int64)
                for at in range(len(own) - length + 1 if length else 0):
                    out["item"].append(item)
                    out["length"].append(length)
                    out["words"].append(own[at : at + length].tobytes())
                    out["shingles"].append(parts[at : at + length - min(SHINGLE, length) + 1].tolist())
            yield pa.RecordBatch.from_pydict({"item": pa.array(out["item"], pa.string()), "length": pa.array(out["length"], pa.int32()), "words": pa.array(out["words"], pa.binary()), "shingles": pa.array(out["shingles"], pa.list_(pa.int64()))})

    return work


class Files:
    """Reads a folder's Parquet files in turn; keeps the last one, which is the only one as a rule."""

    def __init__(self, folder: str, build) -> None:
        self.folder, self.build, self.names, self.last = folder, build, None, (None, None)

    def __iter__(self):
        system, path = file_system(self.folder)
        if self.names is None:
            self.names = sorted(x.path for x in system.get_file_info(FileSelector(path)) if x.path.endswith(".parquet"))
        for name in self.names:
            if self.last[0] != name:
                self.last = name, self.build(pq.read_table(name, filesystem=system))
            yield self.last[1]


def _count_shingles(folder: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files(folder, lambda table: (Codes(np.sort(table["shingle"].to_numpy().view(np.uint64))), set(table["words"].to_pylist())))
        for _, data, offsets in text_slices(batches):
            codes, _ = word_codes(data, offsets)
            for known, sizes in files:
                for size in sizes:
                    _, found = known.places(shingles(codes, size))
                    values, counts = np.unique(known.codes[found], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"shingle": values.view(np.int64), "n": counts})

    return work


class WindowIndex:
    def __init__(self, table: pa.Table) -> None:
        order = np.argsort(table["prefix"].to_numpy().view(np.uint64))
        table = table.take(pa.array(order))
        self.codes = Codes(table["prefix"].to_numpy().view(np.uint64))
        self.items, self.length, self.place = table["item"].to_pylist(), table["length"].to_numpy(), table["place"].to_numpy()
        self.words = np.zeros((table.num_rows, max([1, *self.length])), np.uint64)
        for row, words_, length in zip(self.words, table["words"], self.length, strict=True):
            row[:length] = np.frombuffer(words_.as_buffer(), np.uint64)

    def matches(self, codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of words and places of the windows that occur there."""
        for length in np.unique(self.length):
            at, window = self.codes.places(shingles(codes, min(SHINGLE, int(length))))
            start = at - self.place[window]
            fits = (self.length[window] == length) & (start >= 0) & (start + length <= len(codes))
            start, window = start[fits], window[fits]
            inside = text_of[start] == text_of[start + length - 1]
            start, window = start[inside], window[inside]
            same = (codes[start[:, None] + np.arange(length)] == self.words[window, :length]).all(axis=1)
            yield start[same], window[same]


def overlaps(files: Files, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Words, words inside benchmark passages, and the items of these, for each text."""
    codes, ranges = word_codes(data, offsets)
    text_of = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    change = np.zeros(len(codes) + 1, np.int64)
    items: list[set] = [set() for _ in range(len(ranges) - 1)]
    for index in files:
        for start, window in index.matches(codes, text_of):
            np.add.at(change, start, 1)
            np.add.at(change, start + index.length[window], -1)
            for text, at in set(zip(text_of[start].tolist(), window.tolist(), strict=True)):
                if index.items[at] is not None:
                    items[text].add(index.items[at])
    hit = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
    return np.diff(ranges), hit[ranges[1:]] - hit[ranges[:-1]], items


def _find(folder: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files(folder, WindowIndex)
        for rows, data, offsets in text_slices(batches):
            count, hit, items = overlaps(files, data, offsets)
            yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "row": rows.column("row"), "n_words": count, "n_hit": hit, "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})

    return work


def _keep_clean(folder: str, text_column: str, share: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files(folder, WindowIndex)
        for rows, data, offsets in text_slices(batches, text_column):
            count, hit, _ = overlaps(files, data, offsets)
            yield rows.filter(pa.array((hit == 0) | (share * hit < count)))

    return work


def index_windows(texts: DataFrame, benchmark: DataFrame, size: int, item_column: str = "item_id", item_text_column: str = "text") -> str:
    """Write the benchmark's windows, each under its rarest shingle in ``texts``; returns their folder."""
    spark = texts.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    folder = run_folder(spark, "benchmark")
    windows_type = "item string, length int, words binary, shingles array<long>"
    items.mapInArrow(_cut_windows(size), windows_type).write.parquet(f"{folder}/cut")
    cut = spark.read.schema(windows_type).parquet(f"{folder}/cut").select("*", F.xxhash64("item", "words").alias("window"))
    single = cut.select("window", "length", F.posexplode("shingles").alias("place", "shingle"))
    single.select("shingle", F.least("length", F.lit(SHINGLE)).alias("words")).distinct().write.option("maxRecordsPerFile", 10 * FILE_WINDOWS).parquet(f"{folder}/shingles")
    counts = texts.select("text").mapInArrow(_count_shingles(f"{folder}/shingles"), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has occurs nowhere.
    rarest = single.join(counts, "shingle", "left").groupBy("window").agg(F.min(F.struct("n", "shingle", "place")).alias("best")).where("best.n is not null")
    index = cut.dropDuplicates(["window"]).join(rarest, "window")
    index.select("item", "length", "words", F.col("best.shingle").alias("prefix"), F.col("best.place").alias("place")).write.option("maxRecordsPerFile", FILE_WINDOWS).parquet(f"{folder}/windows")
    return f"{folder}/windows"


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 13, share: int = 20, text_column: str = "text") -> DataFrame:
    """The rows with less than one word in ``share`` inside benchmark passages, with all their columns."""
    folder = index_windows(documents.select(F.col(text_column).alias("text")), benchmark, size)
    return documents.mapInArrow(_keep_clean(folder, text_column, share), documents.schema)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = 13, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How many words of each document lie in benchmark passages of ``size`` consecutive words.

    An item with fewer words is one shorter passage; items without words are left out.
    The passages of items without id count too, but only ids are listed.
    Case (A-Z), punctuation and spacing don't count.  Returns one row per row of ``documents``:
    row (its key by id and text), the id, n_words, n_hit and items (the sorted item ids, as
    text).  Null and empty texts have no words.  Other columns are left out.
    """
    texts = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    folder = index_windows(texts, benchmark, size, item_column, item_text_column)
    kind = documents.schema[id_column].dataType.simpleString()
    found = texts.mapInArrow(_find(folder), f"id {kind}, row long, n_words long, n_hit long, items array<string>")
    return found.withColumnRenamed("id", id_column)


def contaminated(share: int = 20) -> Column:
    """True for documents with at least one word in ``share`` inside benchmark passages."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark, root: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark, and whether it is contaminated."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
