"""Connected groups of links between 64-bit ids, by repeated joins; no link or group passes the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import discard, stored
from clickflow.llm.worker import tidy

LINKS = "node long, hub long"


class Sets:
    """Union-find over any hashable ids; the root of a set is its smallest id."""

    def __init__(self) -> None:
        self.up: dict = {}

    def root(self, x):
        top = x
        while (above := self.up.get(top, top)) != top:
            top = above
        while x != top:
            self.up[x], x = top, self.up.get(x, x)
        return top

    def join(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[max(a, b)] = min(a, b)


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars: at most one link for each id seen."""
    sets = Sets()
    for batch in batches:
        for a, b in zip(batch.column("node").to_pylist(), batch.column("hub").to_pylist(), strict=True):
            sets.join(a, b)
    nodes = list(sets.up)
    yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "hub": pa.array([sets.root(x) for x in nodes], pa.int64())})


def connected(links: DataFrame) -> DataFrame:
    """Each linked id (node) with the smallest id that links lead to (hub), itself left out.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its
    smallest one, then all its smaller neighbours.  The rounds grow with the logarithm of the
    longest path, and the links never become more.
    """
    now = stored(links.mapInArrow(tidy(_contract), LINKS).where("node != hub").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        both = now.unionByName(now.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
        lowest = both.groupBy("node").agg(F.min("hub").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("hub > node").select(F.col("hub").alias("node"), F.col("low").alias("hub")).distinct()
        lowest = large.groupBy("node").agg(F.min("hub").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("hub")), F.struct(F.col("hub").alias("node"), F.col("low").alias("hub")))).alias("x")).select("x.*")
        after = stored(small.where("node != hub").distinct(), "links")
        discard(now)
        now = after


def _shared_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    key, node = table["key"].to_numpy(), table["node"].to_numpy()
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
    key, node = key[new], node[new]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    count = np.diff(np.r_[first, len(key)])
    n = np.repeat(count, count)
    edge = (key == key[0]) | (key == key[-1])
    some = (n > 1) | edge
    yield pa.RecordBatch.from_pydict({"key": key[some], "node": node[some], "n": n[some], "edge": pa.array(edge[some])})


def shared_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows whose key has several nodes, and how many (n).

    A key of any size may fill many tasks.  So the first and last key of a task are marked as ``edge``:
    their rows are all there, but their ``n`` counts only those of one task.
    """
    dealt = rows.select("key", "node").repartitionByRange("key", "node")
    return stored(dealt.mapInArrow(tidy(_shared_in_task), "key long, node long, n long, edge boolean"), "shared")


def _link_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    key, node = table["key"].to_numpy(), table["node"].to_numpy()
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    hub = np.repeat(node[first], np.diff(np.r_[first, len(key)]))
    pairs = np.unique(np.stack([node, hub])[:, node != hub], axis=1)
    ends = np.array([0, len(key) - 1])
    yield pa.RecordBatch.from_pydict({
        "node": np.r_[pairs[0], node[ends]], "hub": np.r_[pairs[1], hub[ends]],
        "key": pa.array([None] * pairs.shape[1] + key[ends].tolist(), pa.int64()),
    })


def linked_by_key(rows: DataFrame) -> DataFrame:
    """Links that connect all ids (node) which share a key, as few as one for each id and key.

    Rows are dealt by ranges of (key, node), so a key of any size may fill many tasks; its parts
    are linked afterwards through the first and last row of each task.
    """
    found = stored(rows.select("key", "node").repartitionByRange("key", "node").mapInArrow(tidy(_link_bucket), LINKS + ", key long"), "shared")
    ends = found.where("key is not null").toPandas().sort_values(["key", "node"], ignore_index=True)
    same = ends["key"].eq(ends["key"].shift())
    across = ends.assign(hub=ends["node"].shift().fillna(0).astype("int64"))[same][["node", "hub"]]
    inner = found.select("node", "hub").where("node != hub")
    return inner.unionByName(rows.sparkSession.createDataFrame(across, LINKS)) if len(across) else inner
