"""Archives give back every payload, chunk by chunk."""

import base64
import gzip
import hashlib
import io
from collections import defaultdict

from clickflow.llm.tables import file_system, run_folder
from clickflow.llm.warc import CHUNK_BYTES, chunks, read_archives, write_archives


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark):
    long_page = "é\r\n\r\nWARC/1.1\r\n" * 60_000
    rows = [(1, "http://a/", "one"), (2, None, "one"), (9, "http://b/\r\nX: y", "one"), (3, "u", None), (4, "u", ""), (5, "", long_page), (6, "v", long_page), (7, "w", "\r\n\r\n"), (7, "w", "\r\n\r\n"), (None, "x", "no id"), (None, "x", "one"), (8, "y", "alone\r\n")]
    pages = spark.createDataFrame([(*row, "p") for row in rows], "page_id long, url string, html string, payload string")
    for least in (0, 4):
        folder = run_folder(spark, "test")
        write_archives(pages, folder, least_bytes=least)
        found = defaultdict(list)
        for r in read_archives(spark, folder).collect():
            assert len(r.data) <= CHUNK_BYTES
            found[r.page_id, r.digest_so_far if r.record_type == "revisit" else None].append(r)
        ends = [r for rs in found.values() for r in rs if r["last"]]
        expected = []
        for page, _, html in rows:
            payload = (html or "").encode()
            newest = max((p for p, _, h in rows if p is not None and (h or "") == (html or "")), default=None)
            refers = newest if newest is not None and newest != page and len(payload) >= least else None
            expected.append((str(page), len(payload), sha1(payload), "response" if refers is None else "revisit", refers))
        assert sorted((str(r.page_id), r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to) for r in ends) == sorted(expected)
        parts = sorted((r for rs in found.values() for r in rs if r.page_id == 6), key=lambda r: r.chunk)
        assert len(parts) > 2
        assert b"".join(bytes(r.data) for r in parts).decode() == long_page


def test_files_are_plain_gzip_members(spark):
    folder = run_folder(spark, "test")
    write_archives(spark.createDataFrame([(1, "http://a/", "x")], "page_id long, url string, html string"), folder)
    name = spark.read.parquet(f"{folder}/archives").where("records > 0").first().name
    system, path = file_system(f"{folder}/files/{name}")
    with system.open_input_file(path) as file:
        text = gzip.decompress(file.read())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert [row["data"] for row in chunks(io.BytesIO(text))] == [b"x"]


def test_no_rows(spark):
    folder = run_folder(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
