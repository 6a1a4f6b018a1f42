"""Hard negatives equal those of a direct search, and the looked-up scores are the inner products."""

import math
import random

import numpy as np

from clickflow.llm import hard_negatives as module
from clickflow.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def directly(rows, anchor_ids, positives=5, negatives=10):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out, done = set(), set()
    for anchor, label, vector in usable:
        if anchor not in anchor_ids or anchor in done:
            continue
        done.add(anchor)
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, other, v in usable)
        for score, positive, _ in [x for x in ranked if x[2] == label and x[1] != anchor][:positives]:
            near = [x for x in ranked if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score]
            out |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(near[:negatives], 1)}
    return out


def test_scores_are_inner_products():
    pick = np.random.default_rng(3)
    for dims, size in [(1, 3), (8, 300), (13, 5), (64, 1 << 23)]:
        a, b = (pick.integers(-size, size, (n, dims)) for n in (7, 11))
        assert (scores(bit_planes(b), subset_sums(a)) == b @ a.T).all()


def made_up(count, dims, values):
    pick = random.Random(count)
    rows = [(i, pick.choice([0, 1, 1, 1, 5]), [float(np.float32(pick.choice(values))) for _ in range(dims)], "x") for i in range(count)]
    return [*rows, (count, None, [1.0] * dims, "x"), (None, 1, [1.0] * dims, "x"), (count + 1, 1, None, "x"), (count + 2, 1, [float("nan")] * dims, "x"), (count + 3, 1, [None] * dims, "x"), (count + 4, 0, [float("inf")] * dims, "x"), (count + 5, 0, [], "x"), (count + 6, 1, [0.5], "x")]


def test_equals_a_direct_search(spark):
    for rows in (made_up(300, 9, [-0.3, 0.1, 0.2, 0.4]), made_up(200, 4, [0.25, 0.5]), made_up(120, 64, [0.0, 3.7, 1.1])):
        table = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = hard_negatives(table, table.where("vec_id % 20 = 0 or vec_id is null or vec_id > 200"))
        got = [tuple(r) for r in found.collect()]
        want = directly(rows, {r[0] for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] > 200)})
        assert len(got) == len(set(got)) and set(got) == want and want


def test_blocks_change_nothing(monkeypatch):
    """The same rows in small slices give every anchor the same best rows."""
    pick = np.random.default_rng(5)
    whole, labels = pick.integers(-50, 50, (500, 16)), pick.integers(0, 3, 500)
    rows = module.Candidates(np.arange(500), labels, whole)
    anchors = object.__new__(module.Anchors)
    anchors.ids, anchors.labels, anchors.sums, anchors.largest = np.arange(20), labels[:20], subset_sums(whole[:20]), 50

    def best():
        found = {}
        for part in module._best_of_label(4)(anchors, rows):
            for anchor, name, score in zip(*(part[x].tolist() for x in ("anchor", "id", "score")), strict=True):
                found.setdefault(anchor, []).append((-score, name))
        return {anchor: sorted(x)[:4] for anchor, x in found.items()}

    whole_slice = best()
    monkeypatch.setattr(module, "ROWS", 64)
    assert best() == whole_slice


def test_repeated_and_missing_rows(spark):
    rows = [(1, 0, [1.0, 1.0], "x"), (1, 0, [1.0, 1.0], "x"), (2, 0, [1.0, 1.0], "x"), (3, 1, [0.5, 0.5], "x"), (3, 1, [0.5, 0.5], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in hard_negatives(table, table.where("vec_id = 1")).collect())
    assert found == [(1, 2, 1, 3, 131072, 65536), (1, 2, 2, 3, 131072, 65536)]
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
