"""Counts and scores equal those of plain counting, and the model beats word counts on unseen texts."""

import math
import random
import re
from collections import Counter

import pytest

from clickflow.llm import ngram_model
from clickflow.llm.ngram_model import document_scores, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_probabilities(spark, monkeypatch):
    seen = {}
    learn = ngram_model.learn_weights

    def kept(*args):
        seen["weights"] = learn(*args)
        return seen["weights"]

    monkeypatch.setattr(ngram_model, "learn_weights", kept)
    monkeypatch.setattr(ngram_model, "RANGE_CODES", 200)
    pick = random.Random(6)
    vocabulary = ["The", "the", "Ähre", "of", "x y"] + [f"w{i}" for i in range(30)]
    rows = [(i, i % 5 > 0, pick.choice([" ", "\n "]).join(pick.choices(vocabulary, k=pick.randrange(40)))) for i in range(200)]
    rows += [(300, True, None), (301, False, ""), (None, None, "never seen before"), (302, True, "of of"), (302, True, "of of"), (303, False, "long text " * 5000)]
    table = spark.createDataFrame([(*row, 1, "b") for row in rows], "doc_id long, learn boolean, text string, role int, block string")
    found = sorted(score_texts(table, "learn").collect(), key=str)

    words, pairs = Counter(), Counter()
    for _, learned, text in rows:
        if learned:
            own = tokens(text)
            words.update(own)
            pairs.update(zip([None, *own], own, strict=False))
    total = sum(words.values())
    expected = []
    for key, learned, text in rows:
        own, base, score = tokens(text), 0.0, 0.0
        for before, word in zip([None, *own], own, strict=False):
            base += math.log10((words[word] + 0.5) / (total + 0.5 * (len(words) + 1)))
            a, b, c = seen["weights"][words[before].bit_length()]
            score += math.log10(a * pairs[before, word] / max(1, words[before]) + b * words[word] / total + c / (len(words) + 1))
        expected.append((key, learned, len(own), sum(w in words for w in own), total, base, score))
    for row, right in zip(found, sorted(expected, key=lambda x: str(spark_row(found[0], x))), strict=True):
        assert tuple(row)[:5] == right[:5]
        assert tuple(row)[5:] == pytest.approx(right[5:])


def spark_row(like, values):
    return type(like)(**dict(zip(like.asDict(), values, strict=True)))


def test_better_than_word_counts_on_unseen_texts(spark, small_tables):
    found = [r for r in document_scores(spark, small_tables).collect() if r.held_out]
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, learn boolean, text string")
    assert score_texts(none, "learn").count() == 0
    unlearned = spark.createDataFrame([(1, False, "a b")], none.schema)
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in score_texts(unlearned, "learn").collect()] == [(3, 0, 0, 0.0)]
