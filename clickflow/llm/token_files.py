"""Write a corpus as flat token-id files with 64-bit document offsets, and read them by memory map.

A folder holds for each shard ``NAME.ids`` (token ids end to end, unsigned 16-bit where the
vocabulary allows it, else 32-bit), ``NAME.offsets`` (where each document begins in the shard, and
the shard's length) and ``NAME.documents`` (their ids), the latter two as little-endian 64-bit
integers.  The table ``shards`` names the shards that count, in order, with the number of ids before
each.  A shard that a lost or repeated task left behind isn't in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import file_system, row_key, run_folder
from clickflow.llm.texts import text_slices
from clickflow.llm.tokens import TEXT_BYTES, encoder, ids_crc32, tokenizer_file

#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min
READ_IDS = 1 << 22


def _write_shard(folder: str, tokenizer: str, end: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        system, path = file_system(folder)
        system.create_dir(path)
        name, total, lengths, documents = uuid.uuid4().hex, 0, [np.zeros(1, np.int64)], []
        with system.open_output_stream(f"{path}/{name}.ids") as out:
            for rows, data, places in text_slices(batches, size=TEXT_BYTES):
                ids, offsets = encode.encode(data, places, end)
                out.write(ids.astype(ids.dtype.newbyteorder("<")).tobytes())
                lengths.append(total + offsets[1:])
                documents.append(rows.column("id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
                total += len(ids)
        if not documents:
            return
        for kind, parts in (("offsets", lengths), ("documents", documents)):
            with system.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(np.concatenate(parts).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"place": [TaskContext.get().partitionId()], "name": [name], "n_ids": [total], "width": pa.array([encode.id_type().itemsize], pa.int32())})

    return work


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts in ascending order of their (integer) id and write them to ``folder``.

    ``end`` follows every document.  A null text is empty; null ids come first; rows that repeat
    an id follow each other.  Other columns are left out.
    """
    rows = documents.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id", "row").select("id", "text")
    dealt.mapInArrow(_write_shard(f"{folder}/files", tokenizer, end), "place long, name string, n_ids long, width int").write.parquet(f"{folder}/sizes")
    sizes = documents.sparkSession.read.parquet(f"{folder}/sizes")
    # One row for each shard: its base is the sum of all shards before it.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/shards")


def _read_shard(folder: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)

        def held(name: str, kind: str) -> np.ndarray:
            with system.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read_buffer(), kind)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, documents = (held(f"{shard['name']}.{x}", kind) for x, kind in (("ids", f"<u{shard['width']}"), ("offsets", "<i8"), ("documents", "<i8")))
            first = 0
            while first < len(documents):
                stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS)) - 1)
                own = range(first, min(stop, len(documents)))
                keys = pa.array(documents[own.start : own.stop], mask=documents[own.start : own.stop] == NO_ID)
                yield pa.RecordBatch.from_pydict({
                    "id": keys, "start": offsets[own.start : own.stop] + shard["base"], "n_tokens": np.diff(offsets[own.start : own.stop + 1]),
                    "ids_crc32": pa.array([ids_crc32(ids[offsets[i] : offsets[i + 1]]) for i in own], pa.int64()),
                })
                first = own.stop

    return work


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in token files: doc_id, start (ids before it), n_tokens, ids_crc32."""
    shards = spark.read.parquet(f"{folder}/shards")
    dealt = shards.repartition(max(1, shards.count()), "name")
    return dealt.mapInArrow(_read_shard(f"{folder}/files"), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", "doc_id")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list what they hold for each document."""
    folder = run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file("word_bpe_49k.json"), end=1)
    return read_token_files(spark, folder)
