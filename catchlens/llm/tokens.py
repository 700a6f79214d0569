"""Token ids of many texts, with the public tokenizer file that the caller names.

A byte-level tokenizer cuts a text before every space that a visible character
follows, between a letter and a stop, and on both sides of a line end before a
visible character. So the pieces between such cuts can be encoded on their own. Each
worker looks up the pieces it has met before, which most of a corpus is, and
encodes the others. A new piece takes the place of an older one with the same
leading bits of its hash, so the memory stays bounded however many words there
are, and frequent words come back at once. New pieces that start with such a
space are strung together again, because the tokenizer handles a few longer
texts in less time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from catchlens.llm.rolling import Texts, slices

# A worker has this power of two of places for pieces, and starts afresh once it holds so many ids; both bound its memory.
PLACES = 21
REMEMBERED = 8_000_000

SLICE_BYTES = 1_000_000

# First bytes of characters that can be white space beyond ASCII, and the ASCII controls that some definitions count.
_BLANKS = np.zeros(256, dtype=bool)
_BLANKS[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(x) for x in ".,;:!?)\n"]] = True


class Encoder:
    """Encodes texts, remembering the ids of their pieces by hash."""

    def __init__(self, tokenizer_file: str):
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)  # byte-level tokens are written with one character for each byte
        self.forget()

    def forget(self) -> None:
        # For each place the hash of its piece, where the piece's ids begin, and how many they are: none in an empty place.
        self.hashes = np.zeros(1 << PLACES, dtype=np.uint64)
        self.begin = np.zeros(1 << PLACES, dtype=np.int64)
        self.count = np.zeros(1 << PLACES, dtype=np.int64)
        self.ids, self.held = np.zeros(1 << 20, dtype=np.uint32), 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and where each text's begin (one entry more than texts)."""
        data, n = texts.data, len(texts.data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(n + 1, dtype=bool)
        visible = ~_BLANKS[data[1:]]
        visible[texts.offsets[(texts.offsets > 0) & (texts.offsets < n)] - 1] = False  # nothing follows the end of a text
        # A special token ends the text before it, too.
        special = [x.start() for x in re.finditer(b"|".join(self.special), data.tobytes())] if self.special else []
        visible[[at - 1 for at in special if at]] = False
        line_end = (data[:-1] == 0x0A) & visible
        cut[: n - 1] = ((data[:-1] == 0x20) & visible) | line_end
        cut[1:n] |= (_LETTERS[data[:-1]] & _STOPS[data[1:]]) | line_end
        cut[texts.offsets] = True
        cut[n] = False
        start = np.flatnonzero(cut)
        end = np.r_[start[1:], n]
        if self.held > REMEMBERED:
            self.forget()
        hashes = texts.bytes_prefix().spans(start, end)
        place = (hashes >> np.uint64(64 - PLACES)).astype(np.int64)
        begin, count = self.begin[place], self.count[place]
        missing = np.flatnonzero((self.hashes[place] != hashes) | (count == 0))
        if len(missing):
            _, first, piece = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            ends = self._remember(*self._encoded(data, start[new], end[new]))
            begin[missing], count[missing] = ends[piece], np.diff(ends)[piece]
            self.hashes[place[new]], self.begin[place[new]], self.count[place[new]] = hashes[new], begin[new], count[new]
        to = np.cumsum(count)
        ids = self.ids[np.arange(to[-1]) + np.repeat(begin - to + count, count)]
        return ids, np.r_[0, to][np.searchsorted(start, texts.offsets)]

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``data`` from ``start`` to ``end``, and where each piece's end among them."""
        spaced = (end - start > 1) & (data[start] == 0x20) & ~_BLANKS[data[np.minimum(start + 1, len(data) - 1)]]
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        cuts = [0, *(np.flatnonzero(~spaced[1:]) + 1).tolist(), len(pieces)]
        texts = [b"".join(pieces[a:b]).decode() for a, b in pairwise(cuts)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in encoded), dtype=np.uint32)
        return ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(end - start)) + 1

    def _remember(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keeps the ids of new pieces; returns where each piece's begin (one entry more than pieces)."""
        begin, self.held = self.held, self.held + len(ids)
        while self.held > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[begin : self.held] = ids
        return begin + np.r_[0, ends]


encoder = lru_cache(maxsize=1)(Encoder)


def encoded(column: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """Slices of a string column with the ids of their texts, each closed by ``end_id``, and where each text's begin."""
    for texts in slices(column, SLICE_BYTES):
        ids, first = encoder(tokenizer_file).encode(texts)
        yield texts, np.insert(ids, first[1:], end_id).astype(np.uint32), first + np.arange(len(first))
