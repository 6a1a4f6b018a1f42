"""Languages are told right on texts that the model has not seen, and sums over cuts are exact."""

import numpy as np
import pandas as pd
import pytest

from clickflow.llm.language import PER_LETTER, LanguageModel, identify_language, keep_identified, learn, train_language_model
from clickflow.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(documents.where("doc_id % 3 > 0"), tokenizer_file("piece_bpe_32k.model"), sample_rows=400)


def test_unseen_texts(documents, model):
    found = identify_language(documents, model).join(documents.select("doc_id", "lang"), "doc_id").where("doc_id % 3 = 0 and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_all_cuts_count():
    pick = np.random.default_rng(1)
    pieces = {x: i for i, x in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "bab"])}
    weights = pick.random((len(pieces) + 1, 2))

    def total(text):
        if not text:
            return np.ones(2)
        found = [weights[pieces[text[:i]]] * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in pieces]
        return sum(found) if text[0] in pieces else weights[-1] * total(text[1:])

    words = ["a", "abab", "babbab", "aéb", "bababababa"]
    model = LanguageModel(["x", "y"], pieces, weights)
    assert np.allclose(model.word_scores(words), [np.log(total("▁" + word)) for word in words])
    assert PER_LETTER > 1


def test_long_words_are_learned_to_their_end():
    counts = pd.DataFrame({"lang": ["x", "y"], "word": ["a" * 40 + "b" * 10, "a" * 40 + "c" * 10], "n": [5, 5]})
    scores = learn(counts, ["a", "b", "c"]).word_scores(["bbb", "ccc"])
    assert scores[0, 0] > scores[0, 1]
    assert scores[1, 1] > scores[1, 0]


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 34 _"), (4, "日本語"), (5, "the and of " * 20_000), (6, "X" * 5000), (6, "X" * 5000), (None, "the of and with that")]
    table = spark.createDataFrame([(*row, "de", 1.0) for row in rows], "doc_id long, text string, lang_pred string, score double")
    found = identify_language(table, model).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3
    assert found[4].lang_pred == found[7].lang_pred == "en"
    assert len(found) == len(rows)
    assert identify_language(table.limit(0), model).count() == 0
    kept = keep_identified(table, model)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} >= {5, None}
    assert not {r.doc_id for r in kept.collect()} & {1, 2, 3}


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    model = train_language_model(table, tokenizer_file("piece_bpe_32k.model"))
    assert [(r.lang_pred, r.score) for r in identify_language(table, model).collect()] == [("und", 0.0)]
    assert keep_identified(table, model).count() == 1
