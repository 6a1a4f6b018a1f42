"""Near-duplicate groups equal those of a comparison of all pairs."""

import random
import re

import pytest

from clickflow.llm import shingle_join
from clickflow.llm.groups import connected
from clickflow.llm.shingle_join import near_duplicate_groups


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def expected(rows, size, percent):
    sets, group = [shingle_set(text, size) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [[rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None] for g in group]
    return sorted(((key, len(s), min(found, default=None)) for (key, _), s, found in zip(rows, sets, ids, strict=True)), key=str)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 7)
    pick = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "THE", "the"]
    rows = []
    for _ in range(25):
        words = pick.choices(vocabulary, k=pick.choice([1, 2, 4, 9, 12, 20, 60, 150]))
        for _ in range(pick.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(copy))
                copy[at : at + pick.randrange(2)] = [pick.choice(vocabulary)]
            rows.append((len(rows) * 7 % 1000, pick.choice([" ", "\n", " \t"]).join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "same text here"), (2003, "same text here"), (2004, "Same  TEXT here"), (5, "other words"), (None, "no id at all here")]
    table = spark.createDataFrame([(*row, 3, "x") for row in rows], "doc_id long, text string, row int, name string")
    found = near_duplicate_groups(table, size, percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == expected(rows, size, percent)


def test_common_passages_bring_nothing_together(spark, monkeypatch):
    """A long chain of texts that share passages with their neighbours, and one passage with all, has no candidates."""
    met = []
    whole = shingle_join.linked_by_key
    monkeypatch.setattr(shingle_join, "linked_by_key", lambda rows: met.append(rows.count()) or whole(rows))
    pick = random.Random(1)
    passages = [" ".join(pick.choices([f"w{i}" for i in range(5000)], k=40)) for _ in range(401)]
    own = [" ".join(pick.choices([f"v{i}" for i in range(5000)], k=150)) for _ in range(400)]
    rows = [(i, f"{passages[i]} {own[i]} {passages[400]} {passages[(i + 1) % 400]}") for i in range(400)]
    found = near_duplicate_groups(spark.createDataFrame([*rows, (400, rows[7][1] + " x")], "doc_id long, text string"))
    assert {r.component_id for r in found.where("doc_id in (7, 400)").collect()} == {7}
    assert found.select("component_id").distinct().count() == 400
    assert met[0] < len(rows)


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_paths_become_one_group(spark):
    links = spark.range(1, 300).selectExpr("id * 37 % 300 as node", "(id - 1) * 37 % 300 as hub").repartition(8)
    assert {(r.node, r.hub) for r in connected(links).collect()} == {(i, 0) for i in range(1, 300)}
