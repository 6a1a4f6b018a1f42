"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every document becomes a set of shingle codes; equal sets are one set from here on.
2. A set is cut into parts by shingle code.  Sets that are similar enough differ in at most d
   shingles, so with d + 1 + m parts at least m + 1 parts are equal in both; less a set's empty
   parts, that is the least number of parts that it needs to share.  A set that shares fewer with all others
   together has no link.  Of the rest, each set may leave out its most common parts, one fewer than it
   needs, and still shares one with every set that is similar enough.  So passages that many texts
   have don't bring these together.  Sets that still share a part, directly or through
   others, form a cluster; every link lies inside one cluster.
3. A cluster is split by a bound on how much its sets have in common.  The sets of each piece,
   ordered by one global order, are stored in a prefix tree.  A set
   walks down the tree, sharing its overlap with all sets behind a node, and turns back where
   the shingles that remain can't reach the similarity any more.
4. Links become groups, named by their smallest document id.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.groups import LINKS, Sets, connected, linked_by_key, shared_keys
from clickflow.llm.tables import discard, row_key, stored
from clickflow.llm.texts import SPACES, Fingerprints, byte_set, lower_table, mix, shingles, text_slices, words
from clickflow.llm.worker import tidy

#: Sets of one cluster that meet in one task; larger clusters are compared block by block.
BLOCK_SETS = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle codes of each text, ascending."""
    folded = lower_table()[data]
    starts, ends, ranges = words(folded, offsets, ~byte_set(SPACES))
    codes = Fingerprints(folded).of(starts, ends)
    for first, last in zip(ranges[:-1], ranges[1:], strict=True):
        yield np.unique(shingles(codes[first:last], max(1, min(size, last - first))))


class Parts:
    """How sets of similar sizes are cut into parts, for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int) -> None:
        self.percent, self.bounds = percent, [1, 2]

    def count(self, level: int) -> tuple[int, int]:
        """Parts for sets of size class ``level`` and the next one, and how many of these are spare."""
        self.grow(level + 2)
        differ = (self.bounds[level + 1] + self.bounds[level + 2] - 2) * (100 - self.percent) // (100 + self.percent)
        spare = differ // 16 + 3
        return differ + 1 + spare, spare

    def grow(self, levels: int) -> None:
        while len(self.bounds) <= levels:
            self.bounds.append(max(self.bounds[-1] + 1, (self.bounds[-1] - 1) * 100 // self.percent + 1))

    def codes(self, items: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Codes for the parts of a set, in its own size class and the one below.

        Empty parts have none, unless there are more of them than spare parts.  The lowest bit of a code
        tells even size classes from odd ones.  The second result is how many codes the set
        shares at least with every similar one, for even and odd classes.
        """
        while self.bounds[-1] <= len(items):
            self.grow(len(self.bounds))
        level = bisect_right(self.bounds, len(items)) - 1
        found, needed = [], [1, 1]
        for at in range(max(0, level - 1), level + 1):
            count, spare = self.count(at)
            part = ((items >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            sums = np.r_[np.uint64(0), np.cumsum(mix(items[order]))]
            cuts = np.searchsorted(part[order], np.arange(count + 1))
            codes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(count, dtype=np.uint64) + np.uint64(at << 32)))
            codes = codes & ~np.uint64(1) | np.uint64(at & 1)
            filled = cuts[1:] > cuts[:-1]
            empty = count - int(filled.sum())
            found.append(codes[filled] if empty <= spare else codes)
            needed[at & 1] = spare + 1 - empty if empty <= spare else spare + 1
        return np.concatenate(found), needed


def _describe(size: int, percent: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for rows, data, offsets in text_slices(batches):
            counts, names, codes, needed = [], [], [], []
            for items in shingle_sets(data, offsets, size):
                counts.append(len(items))
                names.append(set_name(items) if len(items) else None)
                own, least = parts.codes(items) if len(items) else (np.zeros(0, np.uint64), [1, 1])
                codes.append(own.view(np.int64))
                needed.append(least)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, codes)]), pa.int32()), pa.array(np.concatenate(codes)))
            yield pa.RecordBatch.from_pydict({"row": rows.column("row"), "id": rows.column("id"), "n_shingles": pa.array(counts, pa.int64()), "name": pa.array(names, pa.int64()), "needed": pa.array(needed, pa.list_(pa.int32())), "parts": lists})

    return work


def set_name(items: np.ndarray) -> int:
    return int(mix(np.array([mix(items).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _sets_of_rows(size: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            held = [items.tobytes() for items in shingle_sets(data, offsets, size)]
            yield pa.RecordBatch.from_pydict({"cluster": rows.column("cluster"), "name": rows.column("name"), "blocks": rows.column("blocks"), "items": pa.array(held, pa.binary())})

    return work


class Node:
    """Shingles that all sets behind this node share after those of the nodes above it."""

    __slots__ = ("below", "ends", "group", "high", "low", "path")

    def __init__(self, path: list[int], below: dict, ends: int | None, low: int, high: int, group: int | None) -> None:
        self.path, self.below, self.ends, self.low, self.high, self.group = path, below, ends, low, high, group


class PrefixTree:
    """Sets of ascending shingle ranks; finds the groups that a further set belongs to."""

    def __init__(self, percent: int) -> None:
        self.percent, self.groups, self.top = percent, Sets(), Node([], {}, None, 1 << 60, 0, None)

    def enough(self, overlap: int, sizes: int) -> bool:
        return overlap * (100 + self.percent) >= self.percent * sizes

    def link(self, name: int, items: list[int]) -> None:
        """Join ``name`` with the group of every stored set that is similar enough."""
        inside, size = set(items), len(items)
        stack = [(node, 0, 0) for node in self.top.below.values()]
        while stack:
            node, depth, overlap = stack.pop()
            if node.group is not None and self.groups.root(node.group) == self.groups.root(name):
                continue  # all sets behind it are in this group already
            overlap += sum(map(inside.__contains__, node.path))
            depth += len(node.path)
            left = size - bisect_right(items, node.path[-1])
            best = min(max(depth + left, node.low), node.high)
            if not self.enough(overlap + min(best - depth, left), best + size):
                continue
            if node.ends is not None and self.enough(overlap, depth + size):
                self.groups.join(node.ends, name)
            stack += [(child, depth, overlap) for child in node.below.values()]

    def add(self, name: int, items: list[int]) -> None:
        node, at, size = self.top, 0, len(items)
        while True:
            node.low, node.high = min(node.low, size), max(node.high, size)
            if node.group is not None and self.groups.root(node.group) != self.groups.root(name):
                node.group = None
            if at == size:
                node.ends = name
                return
            child = node.below.get(items[at])
            if child is None:
                node.below[items[at]] = Node(items[at:], {}, name, size, size, name)
                return
            path, shared = child.path, 1
            while shared < len(path) and at + shared < size and path[shared] == items[at + shared]:
                shared += 1
            if shared < len(path):
                upper = Node(path[:shared], {path[shared]: child}, None, child.low, child.high, child.group)
                child.path = path[shared:]
                node.below[items[at]] = child = upper
            node, at = child, at + shared


def likely_pieces(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Places of sets that may be similar to others, in pieces without links between them.

    Counted by 128 ranges of codes, two sets differ in at least as many shingles as their counts do.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    counts = np.stack([np.bincount((sets[i] >> np.uint64(57)).astype(np.int64), minlength=128) for i in order]).astype(np.int32)
    piece = np.arange(len(sets))
    for i in range(1, len(sets)):
        first = int(np.searchsorted(sizes[:i] * 100, sizes[i] * percent))
        apart = np.abs(counts[first:i] - counts[i]).sum(axis=1)
        near = np.unique(piece[first:i][apart * (100 + percent) <= (100 - percent) * (sizes[first:i] + sizes[i])])
        if len(near) > 1:
            piece[np.isin(piece, near)] = near[0]
        if len(near):
            piece[i] = near[0]
    by_piece = np.argsort(piece, kind="stable")
    return [order[x] for x in np.split(by_piece, np.flatnonzero(np.diff(piece[by_piece])) + 1) if len(x) > 1]


def join_sets(names: list[int], sets: list[np.ndarray], percent: int) -> Sets:
    """The groups of similar sets, by one prefix tree; smaller sets come first."""
    # One order for all: shingles of many sets first, so that sets share long beginnings.
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranks, cuts = rank[at], np.cumsum([0, *map(len, sets)])
    tree = PrefixTree(percent)
    for i, name in enumerate(names):
        items = np.sort(ranks[cuts[i] : cuts[i + 1]]).tolist()
        tree.link(name, items)
        tree.add(name, items)
    return tree.groups


def _join_cluster(percent: int):
    def work(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["items"]]
        nodes, hubs = [], []
        for piece in likely_pieces(sets, percent):
            groups = join_sets(names[piece].tolist(), [sets[i] for i in piece], percent)
            nodes += groups.up
            hubs += map(groups.root, groups.up)
        return pa.table({"node": pa.array(nodes, pa.int64()), "hub": pa.array(hubs, pa.int64())})

    return work


def telling_parts(shared: DataFrame, needed: DataFrame) -> DataFrame:
    """For each set (node) its shared parts (key) without the most common ones, one fewer left out than it needs."""
    edges = shared.where("edge").groupBy("key").agg(F.count("*").alias("all"))
    # Two keys for each task at most.
    counted = shared.join(F.broadcast(edges), "key", "left").select("key", "node", F.coalesce("all", "n").alias("n")).where("n > 1")
    kind = F.col("key").bitwiseAND(F.lit(1))
    place = F.row_number().over(Window.partitionBy("node", kind).orderBy(F.col("n").desc(), F.col("key").desc()))
    return counted.withColumn("place", place).join(needed, "node").where(F.col("place") >= F.get("needed", kind.cast("int"))).select("key", "node")


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of fewer
    than ``size`` words is one shingle.  Returns one row per row of ``documents``: row (its key
    by id and text), the id, n_shingles, group, and component_id, the smallest id in the group.
    Texts without words, null ones too, are linked with nothing and have no group.  Other columns
    are left out.
    """
    base = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    described = stored(base.mapInArrow(tidy(_describe(size, percent)), f"row long, id {kind}, n_shingles long, name long, needed array<int>, parts array<long>"), "shingles")
    facts = stored(described.drop("parts"), "sets")

    parts = described.where("name is not null").select(F.explode("parts").alias("key"), F.col("name").alias("node"))
    shared = shared_keys(parts)
    discard(described)
    telling = stored(telling_parts(shared, facts.where("name is not null").select(F.col("name").alias("node"), "needed").distinct()), "parts")
    discard(shared)
    clusters = connected(linked_by_key(telling))
    discard(telling)
    clusters = clusters.unionByName(clusters.select("hub", F.col("hub").alias("node")).distinct())
    blocks = clusters.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    clusters = clusters.join(blocks, "hub").select(F.col("node").alias("name"), F.col("hub").alias("cluster"), "blocks")
    chosen = facts.where("name is not null").groupBy("name").agg(F.min("row").alias("row")).join(clusters, "name")
    held = base.select("row", "text").join(chosen, "row").dropDuplicates(["name"])
    sets = held.select("cluster", "name", "blocks", "text").mapInArrow(tidy(_sets_of_rows(size)), "cluster long, name long, blocks int, items binary")
    own = F.pmod(F.col("name"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    links = dealt.groupBy("cluster", "low", "high").applyInArrow(_join_cluster(percent), LINKS)

    groups = connected(links).select(F.col("node").alias("name"), "hub")
    placed = facts.join(groups, "name", "left").withColumn("hub", F.coalesce("hub", "name"))
    smallest = placed.where("hub is not null").groupBy("hub").agg(F.min("id").alias("first"), F.count("*").alias("held")).where("held > 1").drop("held")
    return placed.join(smallest, "hub", "left").select("row", F.col("id").alias(id_column), "n_shingles", F.col("hub").alias("group"), F.coalesce("first", "id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with all their columns; of each group only the row with the smallest id stays.

    Texts without words all stay.
    """
    groups = near_duplicate_groups(documents, size, percent, id_column, text_column).where("group is not null")
    first = groups.groupBy("group").agg(F.min(F.struct(id_column, "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    judged = groups.join(first, "group").select(F.col("row").alias("_row"), (F.col("row") == F.col("first.row")).alias("_stays")).distinct()
    keyed = documents.withColumn("_row", row_key(id_column, text_column)).join(judged, "_row", "left")
    # Rows that repeat both id and text have one key, and one of them stays.
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_stays"))
    return keyed.where("_stays is null or _stays").withColumn("_place", place).where("_stays is null or _place = 1").select(*documents.columns)


def copy_groups(spark, root: str) -> DataFrame:
    """Per document, its number of three-word shingles and its group at 90 % similarity."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(documents, size=3, percent=90).select("doc_id", "n_shingles", "component_id")
