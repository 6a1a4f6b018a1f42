"""Web archives (WARC 1.1) of pages, written once per payload and read as a table of chunks.

A page whose payload equals that of another page is kept as a revisit record: it names the record
that holds the payload, and repeats its length and digest.  Reading never holds a whole record:
each chunk is a row with the digest of the payload up to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import file_system, run_folder

CHUNK_BYTES = 1 << 18
CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(state) -> str:
    return base64.b32encode(state.digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The parts of one record: headers, HTTP headers and, but for revisits, the payload."""
    digest = base32_sha1(hashlib.sha1(payload))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kept = payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}:{digest}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + len(kept)),
    }
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()
    yield http
    yield from (kept[i : i + CHUNK_BYTES] for i in range(0, len(kept), CHUNK_BYTES))
    yield b"\r\n\r\n"


def _write_archive(folder: str, date: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, refers_to in zip(*(batch.column(x) for x in ("id", "url", "payload", "refers_to")), strict=True):
                    member = zlib.compressobj(1, wbits=31)  # each record is a gzip member of its own
                    for part in record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date):
                        out.write(member.compress(part))
                    out.write(member.flush())
                    count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    return work


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per row of ``pages``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with the largest (integer)
    id is a response record and the others revisit it.  A null payload is empty; rows without id
    never stand for others.  The table ``archives`` in the folder names the files that count: a
    file that a lost or repeated task left behind isn't in it.  Other columns are left out.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("n")).where("n > 1 and newest is not null").drop("n")
    dealt = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dealt.select("id", "url", "payload", "refers_to").mapInArrow(_write_archive(f"{folder}/files", date), "name string, records long").write.parquet(f"{folder}/archives")


def page_of(record_id: str | None) -> int | None:
    """The page id in ``<urn:page:ID:DIGEST>``."""
    number = record_id.split(":")[2] if record_id else ""
    return int(number) if number else None


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, by their name in lower case; none at the end of the file."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, colon, value = line.decode("utf-8").partition(":")
        found[name.strip().lower() if colon else ""] = value.strip() if colon else name.strip()
    return found


def chunks(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The rows of ``CHUNKS`` for every record in a stream."""
    while fields := headers(stream):
        held = io.BytesIO()
        left = int(fields["content-length"])
        while (line := stream.readline()) not in (b"\r\n", b""):
            held.write(line)
            left -= len(line)
        left -= 2
        http = headers(io.BytesIO(held.getvalue()))
        base = {"page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": page_of(fields.get("warc-refers-to"))}
        if fields["warc-type"] == "revisit":
            yield base | {"chunk": 0, "data": b"", "bytes_so_far": int(http["content-length"]), "digest_so_far": fields["warc-payload-digest"].removeprefix("sha1:"), "last": True}
        else:
            state, size, number = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"record {fields['warc-record-id']} is cut short")
                left -= len(data)
                size += len(data)
                state.update(data)
                yield base | {"chunk": number, "data": data, "bytes_so_far": size, "digest_so_far": base32_sha1(state), "last": not left}
                number += 1
                if not left:
                    break
        stream.read(4)


def _read_archives(folder: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])
        for name in (x for batch in batches for x in batch.column("name").to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as members:
                rows, held = [], 0
                for row in chunks(io.BufferedReader(members, 1 << 16)):
                    rows.append(row)
                    held += len(row["data"]) + 200
                    if held > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    return work


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder as chunks: see ``CHUNKS``.

    bytes_so_far and digest_so_far (base-32 SHA-1) cover the payload up to the end of the chunk; in
    the row marked ``last`` they are those of the whole payload, for revisits too.
    """
    names = spark.read.parquet(f"{folder}/archives").where("records > 0").select("name")
    return names.repartition(max(1, names.count()), "name").mapInArrow(_read_archives(f"{folder}/files"), CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold for each."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    ends = read_archives(spark, folder).where("last")
    return ends.select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")
