"""Score texts by a word-pair model of the corpus with deleted interpolation.

A word's probability after another one mixes three estimates: its share after that word, its share
in the corpus, and one over the number of known words.  The weights depend on how often the word
before was seen.  They are learned by expectation-maximisation on a held-out part of the training
texts, whose own counts are deleted from the estimates for that purpose.

Texts are kept as blocks of about a quarter of a million words.  A block asks for the counts of its distinct
words and pairs, sorted by 64-bit code and cut into code ranges; each range is added up in one task
and answered in the same order.  So every distinct word or pair of a block is shuffled once, packed,
however common it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.texts import SPACES, Fingerprints, byte_set, lower_table, mix, text_slices, words

BLOCK_WORDS = 1 << 18
#: Distinct codes that are added up in one task, about.
RANGE_CODES = 1_000_000
#: Roles of texts: counted; counted and held out for the weights; scored only.
COUNTED, WEIGHING, UNSEEN = 0, 1, 2
END = np.uint64(0x5851F42D4C957F2C)
LEVELS = 64


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """Integers of ``width`` bytes, byte by byte: all first bytes, then all second ones; small values compress well."""
    return np.ascontiguousarray(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T).tobytes()


def unpack(data, width: int = 8) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _make_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {role: [] for role in (COUNTED, WEIGHING, UNSEEN)}

    def block(role: int) -> pa.RecordBatch:
        ids = pa.concat_arrays([x for x, _, _ in held[role]])
        lengths = np.concatenate([x for _, x, _ in held[role]])
        known, places = np.unique(np.concatenate([x for _, _, x in held[role]]), return_inverse=True)
        # Frequent words get small numbers, which pack better.
        rank = np.empty(len(known), np.int64)
        order = np.argsort(-np.bincount(places), kind="stable")
        rank[order] = np.arange(len(known))
        held[role] = []
        return pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().int >> 65], "role": pa.array([role], pa.int32()), "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": pa.array([lengths.tolist()], pa.list_(pa.int64())), "words": pa.array([pack(known[order])], pa.binary()), "places": pa.array([pack(rank[places], 4)], pa.binary()),
        })

    for rows, data, offsets in text_slices(batches):
        folded = lower_table()[data]
        starts, ends, ranges = words(folded, offsets, ~byte_set(SPACES))
        codes = np.insert(Fingerprints(folded).of(starts, ends), ranges[1:], END)
        lengths = np.diff(ranges) + 1
        cuts, roles = np.r_[0, np.cumsum(lengths)], rows.column("role").to_numpy()
        for role in np.unique(roles).tolist():
            own = roles == role
            held[role].append((rows.column("id").filter(pa.array(own)), lengths[own], codes[np.repeat(own, np.diff(cuts))]))
            if sum(len(x) for _, _, x in held[role]) >= BLOCK_WORDS:
                yield block(role)
    yield from (block(role) for role in held if held[role])


def codes_of(words_: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every word of a block, of the word before it, and of both; END stands before a text."""
    word = unpack(words_)[unpack(places, 4)]
    before = np.r_[END, word[:-1]]
    one = np.uint64(1)
    return word & ~one, before & ~one, mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | one


def _ask(ranges: int):
    """Rows of a block's distinct codes, cut by code range."""
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, role, words_, places in zip(*(batch.column(x) for x in ("block", "role", "words", "places")), strict=True):
                word, _, pair = codes_of(words_.as_buffer(), places.as_buffer())
                codes, counts = np.unique(np.r_[word, pair], return_counts=True)
                cuts = np.r_[0, np.searchsorted(codes, borders), len(codes)]
                own = np.flatnonzero(np.diff(cuts)).tolist()
                yield pa.RecordBatch.from_pydict({
                    "part": own, "block": [block.as_py()] * len(own), "role": pa.array([role.as_py()] * len(own), pa.int32()),
                    "codes": pa.array([pack_sorted(codes[cuts[i] : cuts[i + 1]]) for i in own], pa.binary()), "counts": pa.array([pack(counts[cuts[i] : cuts[i + 1]]) for i in own], pa.binary()),
                })

    return work


ANSWERS = "part long, block long, counted binary, held binary, n_words long, n_held long, n_known long"


def _add_up(table: pa.Table) -> pa.Table:
    """For every asking block, how often the training texts have each code; and one row of totals."""
    asked = [unpack_sorted(x.as_buffer()) for x in table["codes"]]
    counts, roles = np.concatenate([unpack(x.as_buffer()) for x in table["counts"]]).astype(float), table["role"].to_numpy()
    codes, places = np.unique(np.concatenate(asked), return_inverse=True)
    role = np.repeat(roles, [len(x) for x in asked])
    held = np.bincount(places, counts * (role == WEIGHING), len(codes)).astype(np.uint64)
    counted = np.bincount(places, counts * (role == COUNTED), len(codes)).astype(np.uint64) + held
    cuts = np.cumsum([0, *map(len, asked)])
    spans = [places[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    single = codes & np.uint64(1) == 0
    part, more = table["part"][0].as_py(), len(spans)
    return pa.table({
        "part": [part] * (more + 1), "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
        "counted": pa.array([*(pack(counted[x]) for x in spans), None], pa.binary()),
        "held": pa.array([*(pack(held[x]) if kind == WEIGHING else None for x, kind in zip(spans, roles, strict=True)), None], pa.binary()),
        "n_words": pa.array([None] * more + [int(counted[single].sum())], pa.int64()), "n_held": pa.array([None] * more + [int(held[single].sum())], pa.int64()),
        "n_known": pa.array([None] * more + [int((single & (counted > 0)).sum())], pa.int64()),
    })


@dataclass
class Totals:
    """Words in the training texts, those held out for the weights, and distinct ones."""

    words: int
    held: int
    known: int


def counts_of(block: pa.Table, answers: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a block, the counts of it, of the word before and of both together."""
    parts = sorted(zip(answers["part"].to_pylist(), answers[kind], strict=True), key=lambda x: x[0])
    counts = np.concatenate([unpack(x.as_buffer()) for _, x in parts]).astype(float)
    word, before, pair = codes_of(block["words"][0].as_buffer(), block["places"][0].as_buffer())
    codes = np.unique(np.r_[word, pair])
    places = np.searchsorted(codes, word)
    first = np.searchsorted(codes, END & ~np.uint64(1))
    return counts[places], counts[np.r_[first, places[:-1]]], counts[np.searchsorted(codes, pair)]


def level(before: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more for each doubling of its count."""
    return np.minimum(np.frexp(before)[1], LEVELS - 1)


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), word / max(total, 1)


NEVER = -10_000


def _weigh(totals: Totals):
    def work(block: pa.Table, answers: pa.Table) -> pa.Table:
        word, before, pair = (a - b for a, b in zip(counts_of(block, answers, "counted"), counts_of(block, answers, "held"), strict=True))
        found = [np.where(p > 0, np.round(2 * np.log2(np.maximum(p, 1e-300))), NEVER) for p in estimates(word, before, pair, totals.words - totals.held)]
        cells, counts = np.unique(np.stack([level(before), *found]).astype(np.int64), axis=1, return_counts=True)
        return pa.table({"level": cells[0], "pair": cells[1], "word": cells[2], "n": counts})

    return work


def learn_weights(cells: pd.DataFrame, known: int, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates for each level of the word before.

    ``cells`` counts held-out words by level and by the two estimates, in half powers of two.
    Levels without held-out words take the weights of the next lower one.
    """
    weights = np.tile([0.4, 0.4, 0.2], (LEVELS, 1))
    cells = cells.sort_values(["level", "pair", "word"])
    for at in range(LEVELS):
        own = cells[cells["level"] == at]
        if own.empty:
            weights[at] = weights[max(at - 1, 1 if at > 1 else 0)]
        else:
            p = np.stack([np.where(own[x] == NEVER, 0, 2.0 ** (own[x] / 2)) for x in ("pair", "word")] + [np.full(len(own), 1 / (known + 1))])
            n = own["n"].to_numpy(float)
            for _ in range(rounds):
                share = weights[at][:, None] * p
                weights[at] = (share / share.sum(axis=0)) @ n + 0.01
                weights[at] /= weights[at].sum()
    weights[0, 0] = 0  # nothing follows a word never seen
    return weights / weights.sum(axis=1, keepdims=True)


def _score(totals: Totals, weights: np.ndarray):
    def work(block: pa.Table, answers: pa.Table) -> pa.Table:
        word, before, pair = counts_of(block, answers, "counted")
        mixed = weights[level(before)]
        after, alone = estimates(word, before, pair, totals.words)
        model = np.log10(mixed[:, 0] * after + mixed[:, 1] * alone + mixed[:, 2] / (totals.known + 1))
        base = np.log10((word + 0.5) / (totals.words + 0.5 * (totals.known + 1)))
        lengths = block["lengths"].combine_chunks().values.to_numpy()
        first = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, first) for x in ((word > 0).astype(np.int64), base, model)]
        return pa.table({"id": block["ids"].combine_chunks().values, "n_tokens": lengths, "n_known": sums[0], "train_tokens": np.full(len(lengths), totals.words), "base_score": sums[1], "score": sums[2]})

    return work


def score_texts(documents: DataFrame, learn_from: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model of the texts marked by ``learn_from``.

    Words are runs of anything but ASCII white space, with A-Z in lower case; each text has one more
    token, its end.  ``learn_from`` names a boolean column; null is false.  Returns per row the id,
    that column, n_tokens, n_known (tokens that the training texts have), train_tokens, base_score
    (by smoothed word counts alone) and score.  A null text is empty.  Other columns are left out.
    """
    role = F.when(~F.coalesce(F.col(learn_from), F.lit(False)), UNSEEN).when(F.pmod(F.xxhash64(F.col(text_column)), F.lit(16)) == 0, WEIGHING).otherwise(COUNTED)
    rows = documents.select(F.struct(F.col(id_column).alias("id"), F.col(learn_from).alias("learned")).alias("id"), role.alias("role"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(_make_blocks, f"block long, role int, ids array<{kind}>, lengths array<long>, words binary, places binary"), "blocks")
    size = blocks.agg(F.coalesce(F.sum(F.octet_length("places")), F.lit(0))).first()[0] // 4
    asked = blocks.select("block", "role", "words", "places").mapInArrow(_ask(max(1, -(-size // RANGE_CODES))), "part long, block long, role int, codes binary, counts binary")
    answers = stored(asked.groupBy("part").applyInArrow(_add_up, ANSWERS), "answers")
    found = answers.where("block is null").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n_words", "n_held", "n_known"))).first()
    totals, answers = Totals(*found), answers.where("block is not null").select("part", "block", "counted", "held")

    weighing = blocks.where(F.col("role") == WEIGHING).groupBy("block").cogroup(answers.where("held is not null").groupBy("block"))
    cells = weighing.applyInArrow(_weigh(totals), "level long, pair long, word long, n long").groupBy("level", "pair", "word").agg(F.sum("n").alias("n"))
    weights = learn_weights(cells.toPandas(), totals.known)  # as many rows as there are cells at most

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(totals, weights), f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.select(F.col("id.id").alias(id_column), F.col("id.learned").alias(learn_from), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark, root: str) -> DataFrame:
    """Scores of all documents by a model that never saw a fixed fifth of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_texts(documents.withColumn("learned", F.crc32(F.col("doc_id").cast("string")) % 5 != 1), "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
