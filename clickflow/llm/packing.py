"""Pack tokenized documents into as few sequences of fixed length as possible.

Pieces are dealt to groups, and each group packs its own by best-fit decreasing.  A lower bound
from dual feasible functions tells how many sequences any packing of the group needs.  What a
group uses beyond its bound is its gap; it gives up a few times as many of its emptiest sequences.
Their pieces meet those of other groups, in fewer groups, and are packed again, until one group
holds what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import row_key, stored
from clickflow.llm.texts import text_slices
from clickflow.llm.tokens import TEXT_BYTES, encoder, ids_crc32, tokenizer_file
from clickflow.llm.worker import tidy

#: Pieces that one task packs at a time.
GROUP_PIECES = 50_000
PIECE = "row long, piece int, start long, length long, ids_crc32 long"


def lower_bound(counts: np.ndarray, size: int) -> Fraction:
    """The least number of sequences that pieces need, before rounding up.

    ``counts`` has the number of pieces for each length up to ``size``.  Each function below maps
    lengths so that no sequence can hold more than 1 in total; so their sum is a bound.
    """
    lengths = np.arange(size + 1)
    best = Fraction(int(counts @ lengths), size)
    above = np.cumsum(counts[::-1])[::-1]
    weight = np.cumsum(counts * lengths)
    for least in range(1, size // 2 + 1):
        # Lengths over size - least count as whole sequences, those under least as nothing.
        whole = int(above[size - least + 1])
        best = max(best, whole + Fraction(int(weight[size - least] - weight[least - 1]), size))
    for k in range(1, 21):
        # A length counts as the number of (k + 1)-ths it fills, in k-ths; exact (k + 1)-ths stay.
        exact = (k + 1) * lengths % size == 0
        best = max(best, Fraction(int(counts[exact] @ lengths[exact]), size) + Fraction(int(counts[~exact] @ ((k + 1) * lengths[~exact] // size)), k))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: per piece its sequence and place there, and the room left per sequence."""
    sequence, offset, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set while a sequence has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            at = with_room[left].pop()
            if not with_room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, at = size, len(room)
            room.append(size)
        sequence[i], offset[i] = at, size - left
        room[at] = left - length
        if room[at]:
            with_room[room[at]].append(at)
            open_rooms |= 1 << room[at]
    return sequence, offset, np.array(room, np.int64)


def _pack(size: int, turn: int, last: bool):
    def work(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, size)
        gap = len(room) - lower_bound(np.bincount(lengths, minlength=size + 1), size)
        given = np.zeros(len(room), bool)
        if gap and not last:
            given[np.argsort(-room, kind="stable")[: int(4 * gap) + 2]] = True
            given &= room > 0
        number = (turn << 56) + (key[0].as_py() << 28) + sequence
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).append_column("again", pa.array(given[sequence]))

    return work


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece (a row with a ``length`` from 1 to ``size``) a sequence_id and an offset in it."""
    columns, done, turn = pieces.columns, [], 0
    schema = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema)
    groups = -(-pieces.count() // GROUP_PIECES)
    while True:
        last = groups <= 1
        dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(max(1, groups))))
        packed = stored(dealt.groupBy("part").applyInArrow(_pack(size, turn, last), f"{schema}, sequence_id long, offset long, again boolean"), "packed")
        done.append(packed.where("not again").drop("again"))
        if last:
            return reduce(DataFrame.unionByName, done)
        pieces, turn = packed.where("again").select(columns), turn + 1
        groups = min(-(-pieces.count() // GROUP_PIECES), groups - 1)


def _cut(tokenizer: str, end: int, size: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for rows, data, places in text_slices(batches, size=TEXT_BYTES):
            ids, offsets = encode.encode(data, places, end)
            own, piece, start, stop = [], [], [], []
            for i, total in enumerate(np.diff(offsets).tolist()):
                cuts = [0, *range(total % size or size, total + 1, size)]
                own += [i] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                start += cuts[:-1]
                stop += cuts[1:]
            sums = [ids_crc32(ids[offsets[i] + a : offsets[i] + b]) for i, a, b in zip(own, start, stop, strict=True)]
            taken = rows.select(["id", "row"]).take(pa.array(own))
            yield pa.RecordBatch.from_pydict({
                "id": taken["id"], "row": taken["row"], "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": np.subtract(stop, start), "ids_crc32": pa.array(sums, pa.int64()),
            })

    return work


def pack_documents(documents: DataFrame, tokenizer: str, end: int, size: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize documents and place them in sequences of at most ``size`` tokens.

    ``end`` follows every document, so even a null or empty text is one token.  Only longer
    documents are cut, into pieces of ``size`` tokens but for the first.  Returns one row per piece:
    row (the document's key by id and text), the id, piece, start, length, ids_crc32, sequence_id
    and offset.  Other columns are left out.
    """
    rows = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    pieces = stored(rows.mapInArrow(tidy(_cut(tokenizer, end, size)), f"id {kind}, {PIECE}"), "pieces")
    return pack_pieces(pieces, size).withColumnRenamed("id", id_column)


def packed_sequences(spark, root: str) -> DataFrame:
    """The corpus in sequences of 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), end=2)
    return packed.drop("row")
