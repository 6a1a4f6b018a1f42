"""Benchmark passages in documents are found exactly as by a search at every word."""

import random
import re

from clickflow.llm import benchmark_overlap as module
from clickflow.llm.benchmark_overlap import benchmark_overlap, without_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, size):
    out = []
    for key, text in rows:
        found, hit, names = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            length = min(size, len(own))
            for at in range(len(own) - length + 1 if length else 0):
                for start in range(len(found) - length + 1):
                    if found[start : start + length] == own[at : at + length]:
                        hit |= set(range(start, start + length))
                        names |= {str(item)} - {"None"}
        out.append((key, len(found), len(hit), sorted(names)))
    return sorted(out, key=str)


def test_equals_a_search_at_every_word(spark, monkeypatch):
    monkeypatch.setattr(module, "FILE_WINDOWS", 20)
    pick = random.Random(3)
    vocabulary = ["der", "Ähre", "tot", "x1", "of", "éa"] + [f"v{i}" for i in range(9)]

    def fresh(n):
        return "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, fresh(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 14, 20, 20, 30])]
    items += [(11, None), (12, "..."), (7, "v1 v2 v3 v4 v5"), (None, "v1 v1"), (13, items[8][1])]
    rows = [(i, fresh(pick.randrange(12)) + pick.choice(items[5:11])[1][pick.randrange(9) :].upper().replace("É", "é").replace("Ä", "Ä") + fresh(pick.randrange(9))) for i in range(60)]
    rows += [(100, None), (101, ""), (101, ""), (102, "?!"), (None, items[9][1])]
    documents = spark.createDataFrame([(*row, 1, "n") for row in rows], "doc_id long, text string, item int, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (13, 5):
        found = benchmark_overlap(documents, benchmark, size)
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == expected(rows, items, size)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_overlap(none, benchmark).count() == 0
    clean = benchmark_overlap(none.unionByName(spark.createDataFrame([(1, "a b c")], none.schema)), benchmark.limit(0)).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in clean] == [(3, 0, [])]


def test_passages_of_items_without_id_count(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    documents = spark.createDataFrame([(1, f"a b {passage}"), (2, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage)], "item_id long, text string")
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in benchmark_overlap(documents, benchmark).collect()) == [(1, 20, []), (2, 0, [])]
    assert [r.doc_id for r in without_contaminated(documents, benchmark).collect()] == [2]
