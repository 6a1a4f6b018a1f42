"""Encode many texts with a tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable
from itertools import chain

import numpy as np

from clickflow.llm.texts import Fingerprints, byte_set
from clickflow.llm.worker import kept

BLANKS = b" \t\n\r"
LETTERS = string.ascii_letters.encode()
#: Other white space, at which tokenizers may split in other ways: such texts are encoded whole.
RARE_SPACES = re.compile("[\v\f\x1c-\x1f\x85\xa0 ᠎ -​    ⁠　﻿]")
#: The first bytes of these in UTF-8.
RARE_BYTES = sorted({x.encode()[0] for x in map(chr, range(1 << 16)) if RARE_SPACES.match(x)})
KNOWN_PIECES = 2_000_000
KNOWN_IDS = 16_000_000
#: Bytes of text to encode at a time.
TEXT_BYTES = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, offsets: np.ndarray, added: Iterable[bytes] = ()) -> np.ndarray:
    """Where to cut texts (end to end in ``data``) so that their pieces have the ids they have in the text.

    A piece is a word with the blank before it, or all but the last blank of several; what follows
    an ASCII letter and is no letter begins a piece too.  Byte-pair tokenizers that split texts at
    white space and between letters and other characters never merge across these borders.
    A text that holds one of the tokenizer's ``added`` tokens, in any case, is one piece.
    """
    blank, letter = byte_set(BLANKS)[data], byte_set(LETTERS)[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (blank[1:] & ~blank[:-1]) | (letter[:-1] & ~letter[1:] & (data[1:] < 128))
    last = blank[:-1] & ~blank[1:]
    inner = offsets[1:-1]
    last[inner[(inner > 0) & (inner < len(data))] - 1] = False
    begins[: len(last)] |= last
    odd = np.flatnonzero(byte_set(RARE_BYTES)[data])
    for text in np.unique(np.searchsorted(offsets, odd, "right") - 1).tolist():
        start, end = offsets[text], offsets[text + 1]
        if RARE_SPACES.search(data[start:end].tobytes().decode()):
            begins[start:end] = False
    folded = data.tobytes().lower()
    for token in added:
        at = folded.find(token)
        while at >= 0:
            text = int(np.searchsorted(offsets, at, "right")) - 1
            begins[offsets[text] : offsets[text + 1]] = False
            at = folded.find(token, int(offsets[text + 1]))
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    """Token ids of texts, with the ids of pieces seen before kept in memory under their fingerprints.

    No special tokens are added; those written out in a text count as such, as by the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = sorted({x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()} - {b""})
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        # Ascending codes; the last one is no piece, so that every search ends inside.
        self.codes = np.array([~np.uint64(0)])
        self.first, self.count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids, self.used = np.zeros(1 << 16, self.id_type), 0

    def learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        """Keep the ids of new pieces, which come in the order of their codes."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(count)
        if ends[-1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * ends[-1])
        self.ids[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), self.id_type, ends[-1] - self.used)
        at = np.searchsorted(self.codes, codes)
        self.codes, self.first, self.count = (np.insert(a, at, b) for a, b in ((self.codes, codes), (self.first, ends - count), (self.count, count)))
        self.used = int(ends[-1])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that lie end to end in ``data``, ``end`` after each, and the texts' offsets in them."""
        if len(self.codes) > KNOWN_PIECES or self.used > KNOWN_IDS:
            self.forget()
        starts = piece_starts(data, offsets, self.added)
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        codes, example, which = np.unique(Fingerprints(data).of(starts, ends), return_index=True, return_inverse=True)
        new = self.codes[np.searchsorted(self.codes, codes)] != codes
        if new.any():
            self.learn(codes[new], [data[a:b].tobytes().decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)])
        at = np.searchsorted(self.codes, codes)[which]
        first, count = self.first[at], self.count[at]
        total = np.r_[0, np.cumsum(count)]
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], count)]
        cuts = total[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, cuts, end), np.r_[0, cuts + np.arange(1, len(offsets))]


def encoder(path: str) -> Encoder:
    """The worker process's encoder for a file."""
    return kept(("encoder", path), lambda: Encoder(path))


def ids_crc32(ids: np.ndarray) -> int:
    """The CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
