"""Token files and packed sequences hold exactly the ids that the tokenizer gives for whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickflow.llm import packing
from clickflow.llm.packing import best_fit, lower_bound, pack_documents
from clickflow.llm.tables import run_folder
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.texts import text_slices
from clickflow.llm.tokens import Encoder, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def texts(n, seed=1):
    pick = random.Random(seed)
    parts = ["a", "The", "It's", "'re", "ÄÖ", "é", "́", "日本", "12", "3.5", "!?", "<|endoftext|>", " ", " ", "\u000b", "\x1c", "​", "😀", "word", "x" * 40]
    spaces = ["", " ", " ", " ", "\n", "  ", "\n\n", " \n", "\t", "\r\n", "   "]
    return ["".join(pick.choice(parts) + pick.choice(spaces) for _ in range(pick.randrange(30))) for _ in range(n)] + ["", " ", "\n  ", "  a", "a  "]


def whole(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", FILES)
def test_words_encode_as_in_their_text(name):
    encoder, expected = Encoder(tokenizer_file(name)), whole(name)
    for seed in range(3):
        found = texts(1500, seed)
        [(_, data, places)] = text_slices([pa.record_batch({"text": found})])
        ids, offsets = encoder.encode(data, places, 7)
        for i, text in enumerate(found):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == expected(text, 7), repr(text)


@pytest.mark.parametrize("name", FILES)
def test_special_tokens_count_where_they_are_written_out(name):
    """Texts with a special token lie among others, which are cut into pieces."""
    encoder, expected = Encoder(tokenizer_file(name)), whole(name)
    found = ["a <|endoftext|> b", "plain words", "<|endoftext|>", "<|EndOfText|> x", "a<|end", "oftext|> b", "a <|startoftext|>", "", "end <|endoftext|><|endoftext|>"]
    [(_, data, places)] = text_slices([pa.record_batch({"text": found})])
    ids, offsets = encoder.encode(data, places, 7)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [expected(text, 7) for text in found]
    assert len(expected("<|endoftext|>", 7)) == 2


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def odd_rows(spark, special="<|endoftext|>"):
    rows = [(i * 7 % 211, text.replace("<|endoftext|>", special)) for i, text in enumerate(texts(200))] + [(300, None), (None, "no id"), (301, "twice"), (301, "twice"), (302, "long text " * 3000)]
    return rows, spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, id int, row string")


def test_token_files_round_trip(spark):
    rows, table = odd_rows(spark)
    folder, expected = run_folder(spark, "test"), whole(FILES[0])
    write_token_files(table, folder, tokenizer_file(FILES[0]), end=1)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((key for key, _ in rows), key=lambda x: -1 if x is None else x)
    assert np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist() == [r.start for r in found]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted((str(key), len(ids), crc(ids)) for key, text in rows for ids in [expected(text, 1)])


@pytest.mark.parametrize("group", [50_000, 30])
def test_packing_holds_every_piece_once(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    rows, table = odd_rows(spark, special="<|endofpage|>")
    expected, size = whole(FILES[1]), 64
    found = pack_documents(table, tokenizer_file(FILES[1]), end=2, size=size).collect()
    pieces = []
    for key, text in rows:
        ids = expected(text, 2)
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        pieces += [(str(key), i, a, b - a, crc(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(pieces)
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0] + [b for _, b in parts])[:-1].tolist()
        assert sum(b for _, b in parts) <= size
    least = -(-sum(x[3] for x in pieces) // size)
    assert len(held) <= least + 1


def test_bound_is_never_above_a_packing():
    pick = np.random.default_rng(4)
    for low, high in ((1, 100), (34, 40), (51, 100), (20, 60), (25, 26)):
        lengths = pick.integers(low, high, 60)
        _, _, room = best_fit(lengths, 100)
        bound = lower_bound(np.bincount(lengths, minlength=101), 100)
        assert lengths.sum() / 100 <= bound <= len(room)
    assert lower_bound(np.bincount([60] * 5, minlength=101), 100) == 5


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = run_folder(spark, "test")
    write_token_files(none, folder, tokenizer_file(FILES[0]), end=1)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(none, tokenizer_file(FILES[1]), end=2).count() == 0
