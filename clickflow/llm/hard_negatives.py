"""Mine hard negatives: rows that are nearly as like an anchor as its positives, but have another label.

Scores are exact integer inner products, found by the method of the Four Russians.  Eight
dimensions of an anchor have only 256 possible subset sums; these are computed once.  A candidate's
whole numbers are cut into bit planes, so that eight dimensions of a plane are one byte, and this byte
picks a sum from the anchor's table.  Shifting and adding the planes gives the score.

Anchors lie in files beside the candidates.  Tasks go through these block by block, first for
the best rows with an anchor's own label, then for those with others; each task hands on a few rows for
each anchor, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import file_system, run_folder, stored

#: Anchors whose tables are in memory at a time, candidates scored against them at a time, and candidates that a task holds.
ANCHORS, ROWS, HELD = 256, 2048, 1 << 18
#: Components are held to this size, so that keys of scores fit in 64 bits.
LARGEST = 1 << 20
NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as whole numbers, floor(scale * x), and which of them are usable; missing dimensions are 0."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    whole = np.zeros((len(lengths), dims))
    whole[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(whole).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    whole[~usable] = 0
    return np.clip(np.floor(scale * whole), -LARGEST, LARGEST - 1).astype(np.int64), usable


def bit_planes(whole: np.ndarray) -> np.ndarray:
    """Planes x groups x rows: the bits of eight dimensions as one byte; the last plane holds the signs."""
    planes = int(np.abs(whole).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((whole >> p & 1).astype(bool), axis=1, bitorder="little").T for p in range(planes)])


def subset_sums(whole: np.ndarray) -> np.ndarray:
    """Groups x 256 x anchors: for each group of eight dimensions the sums of all its subsets."""
    groups = -(-whole.shape[1] // 8)
    padded = np.zeros((8 * groups, len(whole)), np.int64)
    padded[: whole.shape[1]] = whole.T
    sums = np.zeros((groups, 256, len(whole)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[bit::8, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products, candidates x anchors."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for at in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, places in zip(sums, planes[at], strict=True):
            total += table[places]
        if at == len(planes) - 1:
            np.negative(total, out=total)
    return total


class Anchors:
    """A block of anchors with one label each, and what is known of their positives."""

    def __init__(self, table: pa.Table, dims: int, scale: int) -> None:
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        whole, _ = whole_vectors(table["vector"].combine_chunks(), dims, scale)
        self.sums, self.largest = subset_sums(whole), int(np.abs(whole).max(initial=1))
        self.positives = [x or [] for x in table["positives"].to_pylist()] if "positives" in table.column_names else []


class Candidates:
    """Rows that a task holds, by id, packed into bit planes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, whole: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.planes = ids[order], labels[order], bit_planes(whole[order])

    def ranked(self, anchors: Anchors, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some candidates and anchors at a time: the anchors' places, the candidates' places and keys.

        Keys grow with the score and, for equal ones, towards smaller ids; ``NONE`` marks a row that doesn't count.
        """
        fits = anchors.sums.shape[0] * 8 * anchors.largest << len(self.planes) < 1 << 31
        sums = anchors.sums.astype(np.int32) if fits else anchors.sums
        for label in np.unique(anchors.labels):
            block = np.flatnonzero(anchors.labels == label)
            own = np.ascontiguousarray(sums[:, :, block])
            rows = np.flatnonzero((self.labels == label) == same_label)
            for first in range(0, len(rows), ROWS):
                some = rows[first : first + ROWS]
                keys = scores(self.planes[:, :, some], own).T.astype(np.int64) * ROWS + np.arange(ROWS - 1, ROWS - 1 - len(some), -1)
                if same_label:
                    keys[anchors.ids[block][:, None] == self.ids[some]] = NONE
                yield block, some, keys


def _best_of_label(count: int):
    """The ``count`` best candidates with each anchor's label."""

    def find(anchors: Anchors, rows: Candidates) -> Iterator[dict]:
        for block, some, keys in rows.ranked(anchors, same_label=True):
            if keys.shape[1] > count:
                keys = np.partition(keys, keys.shape[1] - count, axis=1)[:, -count:]
            at, place = np.nonzero(keys != NONE)
            best = keys[at, place]
            yield {"anchor": anchors.ids[block[at]], "id": rows.ids[some[ROWS - 1 - best % ROWS]], "score": best // ROWS}

    return find


def _best_of_others(count: int, low: int, high: int):
    """For each anchor and positive, the ``count`` best candidates of other labels inside the range of scores."""

    def find(anchors: Anchors, rows: Candidates) -> Iterator[dict]:
        for block, some, keys in rows.ranked(anchors, same_label=False):
            keys.sort(axis=1)
            for at, ranked in zip(block.tolist(), keys, strict=True):
                for place, positive in enumerate(anchors.positives[at]):
                    # low * positive <= 100 * negative <= high * positive
                    ends = (-(-low * positive["score"] // 100) * ROWS, (high * positive["score"] // 100 + 1) * ROWS)
                    first, stop = np.searchsorted(ranked, ends)
                    best = ranked[max(first, stop - count) : stop]
                    if len(best):
                        yield {"anchor": np.repeat(anchors.ids[at], len(best)), "place": np.repeat(place, len(best)), "id": rows.ids[some[ROWS - 1 - best % ROWS]], "score": best // ROWS}

    return find


def _against(folder: str, dims: int, scale: int, find: Callable, columns: list[str]):
    def blocks() -> Iterator[Anchors]:
        system, path = file_system(folder)
        for file in sorted(x.path for x in system.get_file_info(FileSelector(path)) if x.path.endswith(".parquet")):
            with system.open_input_file(file) as source:
                for batch in pq.ParquetFile(source).iter_batches(ANCHORS):
                    yield Anchors(pa.Table.from_batches([batch]), dims, scale)

    def search(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = Candidates(*(np.concatenate(x) for x in zip(*held, strict=True)))
        for anchors in blocks():
            found = list(find(anchors, rows))
            if found:
                yield pa.RecordBatch.from_pydict({name: pa.array(np.concatenate([x[name] for x in found]), pa.int64()) for name in columns})

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            whole, usable = whole_vectors(batch.column("vector"), dims, scale)
            held.append((batch.column("id").to_numpy()[usable], batch.column("label").to_numpy()[usable], whole[usable].astype(np.int32)))
            if sum(len(x[0]) for x in held) >= HELD:
                yield from search(held)
                held = []
        if held:
            yield from search(held)

    return work


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` rows of other labels.

    Components count as floor(``scale`` * x), held to 20 bits and a sign; a score is the inner product with
    the anchor.  Positives are the highest scores among other rows of the anchor's label; negatives
    score from ``low`` to ``high`` % of the positive.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Shorter vectors are filled up with zeros.  Rows that repeat an id count each, but are one
    anchor, and no positive of it.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; other columns are left out.  Ids and labels are whole numbers.
    """

    def usable(table: DataFrame) -> DataFrame:
        found = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
        return found.where("id is not null and label is not null and vector is not null")

    rows = usable(vectors)
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    chosen = stored(usable(anchors).where(finite).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").orderBy("label", "id"), "anchors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    dims = max(dims, chosen.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def search(table: DataFrame, find: Callable, columns: list[str]) -> DataFrame:
        folder = run_folder(table.sparkSession, "anchor-blocks")
        table.write.parquet(folder)
        return rows.mapInArrow(_against(folder, dims, scale, find, columns), ", ".join(f"{name} long" for name in columns))

    order = [F.col("score").desc(), F.col("id")]
    like = search(chosen, _best_of_label(positives), ["anchor", "id", "score"])
    like = like.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("place") <= positives)
    like = like.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "id", "score"))), lambda x: F.struct(x["id"].alias("id"), x["score"].alias("score"))).alias("positives"))
    known = stored(chosen.join(like, chosen["id"] == like["anchor"]).drop("anchor").orderBy("label", "id"), "positives")
    unlike = search(known, _best_of_others(negatives, low, high), ["anchor", "place", "id", "score"])
    unlike = unlike.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*order))).where(F.col("rank") <= negatives)
    pairs = known.select(F.col("id").alias("anchor"), F.posexplode("positives").alias("place", "positive"))
    return unlike.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
