"""Find secrets in texts: by rules, and by the likeness of other strings to the credentials that the rules find.

The rules label credentials by kind.  From a sample of each kind, a prefix tree of their
characters is built, and states whose next characters are distributed alike are merged
(Hoeffding's bound decides), which leaves a small probabilistic automaton for the format.
Ordinary long strings get an automaton of their own.  Every other long string is then scored by all
automata; one that fits a credential format as well as the known credentials do, and isn't
clearly an ordinary string, is reported too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import discard, stored
from clickflow.llm.texts import byte_set, text_slices, words

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"

#: A name for a secret, an assignment and its value.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_STARTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
SHORTEST = {"assign": 6, "access": 20, "hex": 24}

#: Characters of a credential, and the least number of them for a string that is scored.
CREDENTIAL = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
HEX = byte_set(b"0123456789abcdef")
LONG = 20

#: Distinct strings of each kind that an automaton is learned from.
SAMPLE = 1000
#: Bytes of these that it learns; longer strings are still scored whole.
LEARNED = 256
#: Chance that two states with equal distributions are kept apart, for each comparison.
DOUBT = 0.01
#: Bits for each character by which ordinary strings may be the better fit, as some of them are unlabelled credentials.
MARGIN = 0.25

SPANS = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.string(), "end": pa.int64(), "by_rule": pa.bool_()}))


class Automaton:
    """A probabilistic automaton: per state, how many strings pass, end, and go on with each character."""

    def __init__(self, strings: Iterable[bytes]) -> None:
        """The prefix tree of the strings, with compatible states merged."""
        self.passed, self.ended, self.after = [0], [0], [{}]
        self.counts: list[Counter] = [Counter()]
        for string in sorted(strings):
            state = 0
            self.passed[0] += 1
            for char in string:
                self.counts[state][char] += 1
                if char not in self.after[state]:
                    self.after[state][char] = len(self.passed)
                    self.passed.append(0)
                    self.ended.append(0)
                    self.after.append({})
                    self.counts.append(Counter())
                state = self.after[state][char]
                self.passed[state] += 1
            self.ended[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Compare every state next to the finished ones with these; merge it or finish it."""
        finished = [0]
        while border := [(state, char) for state in finished for char, behind in sorted(self.after[state].items()) if behind not in finished]:
            for before, char in border:
                state = self.after[before][char]
                if state in finished:
                    continue
                twin = next((x for x in finished if self._alike(x, state)), None)
                if twin is None:
                    finished.append(state)
                else:
                    self.after[before][char] = twin
                    self._fold(twin, state)

    def _alike(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.passed[a], self.passed[b]
            bound = sqrt(log(2 / DOUBT) / 2) * (1 / sqrt(n) + 1 / sqrt(m))
            if bound >= 1:
                continue  # too few strings to tell, here and behind
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for char in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][char] / n - self.counts[b][char] / m) > bound:
                    return False
                if char in self.after[a] and char in self.after[b]:
                    waiting.append((self.after[a][char], self.after[b][char]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree behind ``state`` to the states that its strings reach from ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.passed[into] += self.passed[state]
            self.ended[into] += self.ended[state]
            self.counts[into] += self.counts[state]
            for char, behind in self.after[state].items():
                if char in self.after[into]:
                    waiting.append((self.after[into][char], behind))
                else:
                    self.after[into][char] = behind

    def bits(self, string: bytes) -> float:
        """The mean log2 likelihood of a character; unseen ones count as half a string."""
        state, total = 0, 0.0
        for char in string:
            seen = self.counts[state][char]
            total += log2((seen + 0.5 * (not seen)) / (self.passed[state] + 1))
            state = self.after[state].get(char, 0)
        return total / max(1, len(string))


class Formats:
    """Automata of the credential kinds, each with the score that most known credentials reach."""

    def __init__(self, strings: dict[str, list[bytes]]) -> None:
        self.automata = {kind: Automaton(found) for kind, found in strings.items() if found}
        self.least = {kind: float(np.quantile([self.automata[kind].bits(x) for x in strings[kind]], 0.01)) for kind in self.automata}

    def kind(self, string: bytes) -> str | None:
        """The credential kind that the string fits best, unless it is an ordinary string."""
        ordinary = self.automata[ORDINARY].bits(string) if ORDINARY in self.automata else -8.0
        fits = [(bits, kind) for kind in KINDS if kind in self.automata and (bits := self.automata[kind].bits(string)) >= self.least[kind] and bits > ordinary - MARGIN]
        return max(fits)[1] if fits else None


def rule_spans(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    """Per text, what the rules find: start, place in ``KINDS``, end, and start of the value, in bytes."""
    raw, folded = data.tobytes(), data.tobytes().lower()
    found: list[list] = [[] for _ in range(len(offsets) - 1)]
    starts = []
    for name in ASSIGN_STARTS:
        at = folded.find(name)
        while at >= 0:
            starts.append(at)
            at = folded.find(name, at + 1)
    stop = 0
    for at in sorted(starts):
        text = int(np.searchsorted(offsets, at, "right")) - 1
        match = ASSIGN.match(raw, at, int(offsets[text + 1])) if at >= stop else None
        if match:
            stop = match.end()
            if stop - match.start(1) >= SHORTEST["assign"]:
                found[text].append((at, 0, stop, match.start(1)))
    at = raw.find(b"AKIA")
    while at >= 0:
        text = int(np.searchsorted(offsets, at, "right")) - 1
        match = ACCESS.match(raw, at, int(offsets[text + 1]))
        if match and match.end() - at >= SHORTEST["access"]:
            found[text].append((at, 1, match.end(), at))
        at = raw.find(b"AKIA", match.end() if match else at + 1)
    first, last, ranges = words(data, offsets, HEX)
    for i in np.flatnonzero(last - first >= SHORTEST["hex"]).tolist():
        found[int(np.searchsorted(ranges, i, "right")) - 1].append((int(first[i]), 2, int(last[i]), int(first[i])))
    return [sorted(x) for x in found]


def other_strings(data: np.ndarray, offsets: np.ndarray, found: list[list]) -> Iterator[tuple[int, int, int]]:
    """Text, start and end of long strings of credential characters that overlap nothing found."""
    first, last, ranges = words(data, offsets, CREDENTIAL)
    for i in np.flatnonzero(last - first >= LONG).tolist():
        text, start, end = int(np.searchsorted(ranges, i, "right")) - 1, int(first[i]), int(last[i])
        if all(end <= a or b <= start for a, _, b, _ in found[text]):
            yield text, start, end


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_slices(batches):
        found = rule_spans(data, offsets)
        strings = {(KINDS[kind], data[value:end].tobytes()) for spans in found for _, kind, end, value in spans}
        strings |= {(ORDINARY, data[start:end].tobytes()) for _, start, end in other_strings(data, offsets, found)}
        yield pa.RecordBatch.from_pydict({"kind": pa.array([x for x, _ in strings], pa.string()), "string": pa.array([x[:LEARNED] for _, x in strings], pa.binary())})


def learn_formats(texts: DataFrame) -> Formats:
    """Learn from at most ``SAMPLE`` distinct strings of each kind, chosen by their hashes from all texts."""
    found = texts.select("text").mapInArrow(_strings, "kind string, string binary").distinct()
    strings = stored(found.withColumn("hash", F.xxhash64("string")), "strings")
    chosen = {kind: strings.where(F.col("kind") == kind).orderBy("hash", "string").limit(SAMPLE).collect() for kind in (*KINDS, ORDINARY)}
    discard(strings)
    return Formats({kind: [bytes(row.string) for row in rows] for kind, rows in chosen.items()})


def _find(formats: Formats):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = rule_spans(data, offsets)
            spans = [[(*x[:3], True) for x in own] for own in found]
            for text, start, end in other_strings(data, offsets, found):
                kind = formats.kind(data[start:end].tobytes())
                if kind is not None:
                    spans[text].append((start, KINDS.index(kind), end, False))
            out = []
            for own, first, stop in zip(spans, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                # Characters before a byte: all bytes but those that continue a character.
                before = np.r_[0, np.cumsum((data[first:stop] & 0xC0) != 0x80)].tolist() if own else []
                out.append([{"start": before[a - first], "kind": KINDS[kind], "end": before[b - first], "by_rule": rule} for a, kind, b, rule in sorted(own)])
            yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "spans": pa.array(out, SPANS)})

    return work


def find_secrets(texts: DataFrame, formats: Formats | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``texts``, its id and the ``spans`` of its secrets.

    A span has start and end in characters (end exclusive), a kind, and ``by_rule``: whether a rule
    found it.  Rules find assignments to secret names (``assign``), access key ids (``access``) and
    long hexadecimal numbers (``hex``), which may overlap; another likely secret has the kind whose format it fits,
    and overlaps nothing.  Spans are sorted by start, then kind in this order.  Formats are learned from
    ``texts`` unless given.  Null and empty texts have no secrets; repeated rows stay, and other
    columns are left out.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema[id_column].dataType.simpleString()
    found = rows.mapInArrow(_find(formats or learn_formats(rows)), f"id {kind}, spans array<struct<start: long, kind: string, end: long, by_rule: boolean>>")
    return found.withColumnRenamed("id", id_column)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets of each kind that the rules find, a digest of these, and the spans of all secrets."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet")).withColumn("rules", F.filter("spans", lambda x: x["by_rule"]))
    counts = [F.expr(f"size(filter(rules, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("rules")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
