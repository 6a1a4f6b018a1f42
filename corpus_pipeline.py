"""Prepare a document corpus for language-model training, from raw texts to packed token sequences.

Each stage takes what the one before has kept, written as Parquet in between, so that a lost
executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.benchmark_overlap import without_contaminated
from clickflow.llm.language import keep_identified, train_language_model
from clickflow.llm.packing import pack_documents
from clickflow.llm.repeated_passages import without_repeated_passages
from clickflow.llm.shingle_join import without_near_duplicates
from clickflow.llm.tables import stored
from clickflow.llm.tokens import tokenizer_file

#: Bytes that a passage must share with another to be cut out: some forty words.
PASSAGE_BYTES = 240
#: Rows that go to Python at a time; whole texts make long rows, and each task holds several copies of a batch.
BATCH_ROWS = 1000


def send_short_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS``, to bound the memory of the stages' tasks."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    send_short_batches(spark)
    return keep_identified(docs, train_language_model(docs, tokenizer_file("piece_bpe_32k.model")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    send_short_batches(spark)
    return without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once out of all texts."""
    send_short_batches(spark)
    return without_repeated_passages(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    send_short_batches(spark)
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    send_short_batches(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=2)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("benchmark passages", no_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
