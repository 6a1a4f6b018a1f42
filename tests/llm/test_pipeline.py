"""Each stage of the corpus pipeline does its part and leaves clean documents alone."""

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, small_tables, tmp_path):
    pick = random.Random(1)

    def fresh(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))

    clean, copied, passage = [fresh(150) for _ in range(10)], fresh(200), fresh(60)
    item = fresh(30)
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(20, copied), (21, copied), (21, copied), (22, copied + " end"), (30, f"{fresh(80)} {passage} {fresh(80)}"), (31, f"{fresh(90)} {passage}"), (40, f"{fresh(100)} {item} {fresh(20)}"), (50, None), (51, "12 34"), (None, fresh(90))]
    docs = spark.createDataFrame([(key, text, "xx", "s", len(text or "")) for key, text in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert {key: texts.get(key) for key in range(10)} == dict(enumerate(clean))
    assert set(texts) == {*range(10), 20, 30, 31, None}
    assert texts[20] == copied
    assert passage not in texts[30] + texts[31]
    assert found.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, found, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(texts)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2, [(1, "", None, "s", 0), (1, "a b", None, None, 3), (1, "a b", None, None, 3)]])
def test_odd_tables(spark, small_tables, rows):
    found = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, small_tables)
        found.collect()


def test_whole_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = corpus_pipeline.run(spark, root)
    assert found.count() > 0
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
