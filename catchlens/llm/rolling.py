"""Hashes of words, word windows and byte windows of many texts at once.

The helpers run inside Spark tasks on Arrow batches. A batch's texts lie in
one byte buffer; prefix sums over it give the hash of any span in constant
time, so windows of every length cost the same. Spans never cross a text.

Hashes are 64-bit: polynomials with random odd bases, finished by a mixer.
Two different spans agree with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a
# task's memory; a longer text forms a slice of its own.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

# A fixed random 64-bit value for each byte value.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept and grown by each worker."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective mixer that spreads every bit of ``h`` over all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Prefix:
    """Prefix sums over ``values`` that give the hash of any span of them."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, n), out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 1 << 64), n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Texts:
    """Some texts of an Arrow batch: their bytes, and where each text starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data = data
        self.offsets = offsets  # one more than there are texts
        self.first = first  # row of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and each text's first word (one entry more than texts).

        A word is a run of bytes other than the space and the control
        characters from tab to carriage return.
        """
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~_SPACES[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        starts[cuts] |= inside[1:-1][cuts]
        ends[cuts - 1] |= inside[1:-1][cuts - 1]
        start = np.flatnonzero(starts)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word, and each text's first word (one entry more than texts)."""
        start, end, first = self.words()
        data = _LOWER[self.data] if lower else self.data
        return Prefix(_BYTE_VALUES[data], _BASE).spans(start, end), first

    def spaced(self, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words from ``start`` to ``end`` of each text joined by one space: the bytes, and where each text starts.

        ``first`` is each text's first of these words, with one entry more
        than texts.
        """
        lengths = end - start + 1
        to = np.cumsum(lengths)
        source = np.arange(to[-1] if len(to) else 0) + np.repeat(start - to + lengths, lengths)
        data = np.append(self.data, np.uint8(0x20))[source]
        data[to - 1] = 0x20
        full = np.diff(first) > 0
        last = to[first[1:][full] - 1] - 1  # the space after a text's last word
        offsets = np.r_[0, to][first] - np.r_[0, np.cumsum(full)]
        return np.delete(data, last), offsets

    def bytes_prefix(self) -> Prefix:
        """Prefix sums over the bytes, for hashes of byte windows."""
        return Prefix(_BYTE_VALUES[self.data], _BASE)


def word_prefix(words: np.ndarray) -> Prefix:
    """Prefix sums over word hashes, for hashes of word windows."""
    return Prefix(words, _WORD_BASE)


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every start of a window of ``length`` items that stays in its text, and its text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][text] + within, text


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``most`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    raw = column.buffers()
    offsets = np.frombuffer(raw[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw[2], dtype=np.uint8) if raw[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over UTF-8 bytes."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers[1:], None).cast(pa.string())


def joined(arrays: list[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype=dtype)
