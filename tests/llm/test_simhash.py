"""Fingerprints follow the vote of all terms, and the search finds every near pair."""

import random

from pyspark.sql import functions as F

from clickflow.llm.simhash import as_text, fingerprints, near_fingerprints, neighbours


def test_near_texts_have_near_fingerprints(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(40):
        text = pick.choices(words, k=200)
        rows += [(i, "a", " ".join(text)), (i, "b", " ".join(text[:180] + pick.choices(words, k=20))), (i, "c", " ".join(pick.choices(words, k=200)))]
    table = spark.createDataFrame([(*row, 1) for row in rows], "id int, kind string, text string, fingerprint int")
    found = {(r.id, r.kind): r.fingerprint & (1 << 64) - 1 for r in fingerprints(table, ["id", "kind"]).collect()}
    near = [(found[i, "a"] ^ found[i, "b"]).bit_count() for i in range(40)]
    far = [(found[i, "a"] ^ found[i, "c"]).bit_count() for i in range(40)]
    assert max(near) < min(far)


def test_the_majority_of_terms_decides(spark):
    rows = [(1, "a b c d e f g"), (2, "A  b c\nd e f g"), (2, "A  b c\nd e f g"), (3, None), (4, ""), (5, "one two"), (None, "x")]
    table = spark.createDataFrame(rows, "id int, text string")
    found = {r.id: r for r in fingerprints(table, ["id"]).select("id", "fingerprint", as_text(F.col("fingerprint")).alias("hex")).collect()}
    terms = ["a b c d e", "b c d e f", "c d e f g"]
    hashes = spark.createDataFrame([t.split() for t in terms]).select(F.xxhash64("*").alias("h")).collect()
    expected = sum(1 << i for i in range(64) if 2 * sum(r.h >> i & 1 for r in hashes) > 3)
    assert found[1].fingerprint == found[2].fingerprint
    assert found[1].hex == f"{expected:016x}"
    assert found[3].fingerprint == found[4].fingerprint
    assert set(found) == {1, 2, 3, 4, 5, None}
    assert fingerprints(table.limit(0), ["id"]).count() == 0


def test_search_equals_all_pairs(spark):
    pick = random.Random(8)
    base = [pick.getrandbits(64) for _ in range(60)]
    base += [x ^ sum(1 << b for b in pick.sample(range(64), k=pick.randrange(14))) for x in base for _ in range(4)]
    signed = [x - (1 << 64) if x >> 63 else x for x in base]
    table = spark.createDataFrame([(x,) for x in [*signed, *signed[:5], None]], "fingerprint long")
    queries = signed[::5]
    for radius in (0, 3, 5, 11):
        rows = near_fingerprints(spark.createDataFrame([(x,) for x in queries], "fingerprint long"), table, radius).collect()
        found = {(r.query, r.fingerprint, r.distance) for r in rows}
        assert len(found) == len(rows)
        pairs = {(a, b, ((a ^ b) & (1 << 64) - 1).bit_count()) for a in queries for b in signed}
        assert found == {x for x in pairs if x[2] <= radius}


def test_neighbours_count_copies_and_name_the_nearest(spark):
    rows = [(5, 0), (3, 0), (9, 0b111), (8, 0b111), (7, 0b1110000), (2, -1), (None, 1 << 40), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    found = {r.fingerprint: (r.n_near, r.near_id) for r in neighbours(table.where("doc_id in (2, 4, 5, 7)"), table, radius=4).collect()}
    assert found == {0: (6, None), -1: (1, None), 0b1110000: (4, 3)}
    assert neighbours(table.limit(0), table).count() == 0


def test_near_copies_are_found(spark):
    """At least nine tenths of copies that share 0.8 or more of all five-word runs, and no other texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(100):
        text = pick.choices(words, k=pick.randrange(100, 400))
        cut = pick.randint(1, len(text) // 12)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:-cut] + pick.choices(words, k=cut)))]
    prints = fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    queries = prints.where("doc_id % 2 = 0")
    near = neighbours(queries, prints).join(queries, "fingerprint").where("near_id is not null").collect()
    assert all(r.near_id == r.doc_id + 1 for r in near)
    assert len(near) >= 90
