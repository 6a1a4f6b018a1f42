"""Tell the language of texts by unigram models over the pieces of a fixed public vocabulary.

For every language, each piece of the vocabulary has a probability.  A word's probability is the
sum over all ways to cut it into pieces, found by the forward algorithm; a text's is the product
over its words.  The piece probabilities are learned by expectation-maximisation over the words of
a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import row_key
from clickflow.llm.texts import text_slices
from clickflow.llm.tokens import tokenizer_file
from clickflow.llm.worker import kept, release

WORDS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Longer words are learned and scored in stretches of this many letters.
STRETCH = 40
#: About the inverse probability of a letter; keeps products in range and cancels between languages.
PER_LETTER = 16.0
KNOWN_WORDS = 300_000


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model that are all lower-case letters, "▁" for a word's beginning."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    return sorted(x for x in pieces if x.lstrip("▁").isalpha() and "▁" not in x[1:])


class Lattice:
    """All ways to cut words into pieces, as edges sorted for passes over all words at once.

    A letter that is no piece gets the piece ``unknown``.
    """

    def __init__(self, words: list[str], pieces: dict[str, int], begins: set[str], unknown: int) -> None:
        word, start, end, piece = [], [], [], []
        for number, text in enumerate(words):
            text = "▁" + text
            for i in range(len(text)):
                for j in range(i + 1, len(text) + 1):
                    part = text[i:j]
                    found = pieces.get(part)
                    if found is None and j == i + 1:
                        found = unknown
                    if found is not None:
                        word.append(number)
                        start.append(i)
                        end.append(j)
                        piece.append(found)
                    if part not in begins:
                        break
        self.count, self.lengths = len(words), np.array([len(x) + 1 for x in words], np.int64)
        self.word, self.start, self.end, self.piece = (np.array(x, np.int64) for x in (word, start, end, piece))

    def steps(self, by: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each position: the edges there, in word order, and where each word's edges begin."""
        order = np.lexsort((self.word, by))
        cuts = np.searchsorted(by[order], np.arange(by.max(initial=0) + 2))
        for at, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if b > a:
                own = order[a:b]
                yield at, own, np.flatnonzero(np.r_[True, np.diff(self.word[own]) > 0])

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Sums over all cuts of each word's beginnings: (word, position, language)."""
        sums = np.zeros((self.count, int(self.lengths.max(initial=0)) + 1, weights.shape[1]))
        sums[:, 0] = 1
        for at, own, first in self.steps(self.end):
            sums[self.word[own][first], at] = np.add.reduceat(sums[self.word[own], self.start[own]] * weights[self.piece[own]], first)
        return sums

    def backward(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.count, int(self.lengths.max(initial=0)) + 1, weights.shape[1]))
        sums[np.arange(self.count), self.lengths] = 1
        for at, own, first in reversed(list(self.steps(self.start))):
            sums[self.word[own][first], at] = np.add.reduceat(sums[self.word[own], self.end[own]] * weights[self.piece[own]], first)
        return sums


def stretches(word: str) -> list[str]:
    return [word[a : a + STRETCH] for a in range(0, len(word), STRETCH)]


def prefixes(pieces: Iterable[str]) -> set[str]:
    return {x[:i] for x in pieces for i in range(1, len(x))} | {"▁"}


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    #: Per piece and language, its probability times PER_LETTER for each letter; the last is for unknown letters.
    weights: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def begins(self) -> set[str]:
        return prefixes(self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The logarithm of each word's weight per language."""
        scores = np.zeros((len(words), len(self.languages)))
        parts = [(i, part) for i, word in enumerate(words) for part in stretches(word)]
        for a in range(0, len(parts), 4000):
            some = parts[a : a + 4000]
            lattice = Lattice([x for _, x in some], self.pieces, self.begins, len(self.pieces))
            total = lattice.forward(self.weights)[np.arange(len(some)), lattice.lengths]
            np.add.at(scores, [i for i, _ in some], np.log(total))
        return scores


def learn(counts: pd.DataFrame, vocabulary: list[str], rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities to a table of lang, word and n."""
    counts = counts.assign(word=counts["word"].map(stretches)).explode("word", ignore_index=True)
    letters = {x for word in counts["word"] for x in word}
    pieces = {x: i for i, x in enumerate(sorted({*vocabulary, *letters, "▁"}))}
    languages = sorted(counts["lang"].unique())
    scale = np.array([PER_LETTER ** len(x) for x in pieces] + [PER_LETTER])[:, None]
    weights = np.ones((len(pieces) + 1, len(languages)))
    begins = prefixes(pieces)
    for column, language in enumerate(languages):
        own = counts[counts["lang"] == language].groupby("word", as_index=False)["n"].sum()
        lattices = [(Lattice(part["word"].tolist(), pieces, begins, len(pieces)), part["n"].to_numpy(float)) for part in (own[i : i + 20_000] for i in range(0, len(own), 20_000))]
        probability = np.full((len(pieces) + 1, 1), 1 / len(pieces))
        for _ in range(rounds):
            expected = np.full(len(pieces) + 1, 0.1)
            for lattice, n in lattices:
                used = probability * scale
                ahead, behind = lattice.forward(used)[..., 0], lattice.backward(used)[..., 0]
                share = ahead[lattice.word, lattice.start] * used[lattice.piece, 0] * behind[lattice.word, lattice.end] / behind[lattice.word, 0]
                expected += np.bincount(lattice.piece, share * n[lattice.word], len(expected))
            probability = (expected / expected.sum())[:, None]
        weights[:, column] = (probability * scale)[:, 0]
    # A letter that no training text has says nothing about the language.
    weights[-1] = weights[-1].min()
    return LanguageModel(languages, pieces, weights)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches):
        counts: Counter = Counter()
        for language, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist(), strict=True):
            counts.update((language, word) for word in WORDS.findall(text.lower()))
        yield pa.RecordBatch.from_pydict({"lang": pa.array([x for x, _ in counts], pa.string()), "word": pa.array([x for _, x in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})


def train_language_model(labelled: DataFrame, vocabulary_file: str, sample_rows: int = 4000, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from about ``sample_rows`` labelled texts, as many of each language as there are.

    Rows are chosen by a hash of their text.  Null texts and languages are left out; without any
    labelled text the model has no languages.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((1, 0)))
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_rows / len(sizes) / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = chosen.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return learn(counts.toPandas(), vocabulary(vocabulary_file))


class KnownWords:
    """Scores of the words that a worker process has seen so far."""

    def __init__(self, languages: int) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, languages), np.float32)


def score_words(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the returned table of word scores, one for each word."""
    known = kept(("words", model.name), lambda: KnownWords(len(model.languages)))
    if len(known.rows) > KNOWN_WORDS:
        known.__init__(len(model.languages))
    rows = known.rows
    if new := [x for x in dict.fromkeys(words) if x not in rows]:
        first, last = len(rows), len(rows) + len(new)
        if last > len(known.scores):
            known.scores = np.vstack([known.scores[:first], np.zeros((first // 2 + 2 * len(new), len(model.languages)), np.float32)])
        known.scores[first:last] = model.word_scores(new)
        rows.update(zip(new, range(first, last), strict=True))
    return np.fromiter(map(rows.__getitem__, words), np.int64, len(words)), known.scores


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its share of the text's probability."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    found = [WORDS.findall((text or "").lower()) for text in texts]
    at, scores = score_words(model, [word for words in found for word in words])
    sums = np.vstack([np.zeros((1, scores.shape[1])), np.cumsum(scores[at], axis=0, dtype=np.float64)])
    cuts = np.cumsum([0, *map(len, found)])
    total = sums[cuts[1:]] - sums[cuts[:-1]]
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    empty = cuts[1:] == cuts[:-1]
    return [UNDETERMINED if none else model.languages[i] for i, none in zip(total.argmax(axis=1), empty, strict=True)], np.where(empty, 0.0, share)


def _predict(model: LanguageModel):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            languages, scores = predict(model, rows.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "row": rows.column("row"), "lang_pred": pa.array(languages, pa.string()), "score": scores})

    return work


def _keep(model: LanguageModel, text_column: str, least_score: float):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, text_column):
            languages, scores = predict(model, rows.column(text_column).to_pylist())
            yield rows.filter(pa.array([x != UNDETERMINED for x in languages] & (scores >= least_score)))
        release()  # workers live on, and later steps need the memory

    return work


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows whose text has a language with at least ``least_score``, with all their columns.

    Null texts and those without letters go.  A model without languages can't judge: all rows stay.
    """
    return documents.mapInArrow(_keep(model, text_column, least_score), documents.schema) if model.languages else documents


def identify_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of every whole text: row (key by id and text), the id, lang_pred, score.

    ``score`` is the language's share of the probability of the text.  Texts that are null or have
    no letter are ``und`` with a score of 0.  Other columns are left out.
    """
    rows = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"id {kind}, row long, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark, root: str) -> DataFrame:
    """The language of all documents, by a model that never saw a fixed quarter of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
