"""Finds windows of text that occur more than once in a corpus.

Documents are dealt into chunks, and hashes into parts. Each chunk posts the
hashes of its windows, packed by part; whoever gathers a part tells each chunk
which of its hashes occur again anywhere. A chunk posts a hash at most twice, however often
it holds it, so a passage that a third of all documents share costs no more
than one row per chunk.

Long windows are searched level by level. A window can only be repeated if its
parts are, so at half the length each window is represented by its part with
the smallest hash. Equal windows choose equal parts, and neighbours mostly
share theirs, so few hashes travel. Only windows whose part is repeated are
posted at the next, doubled length.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlens.llm.rolling import Prefix, joined, mixed, sliding_min

# Text in a chunk, and text whose hashes one part gathers. Together they bound what a task holds at once.
CHUNK_BYTES = 12_000_000
PART_BYTES = 24_000_000

POSTS = "chunk int, part int, hashes binary"
# The shortest length at which a search starts: shorter parts are repeated by chance.
SHORTEST_PART = 16

Windows = Callable[[pa.Table], "list[tuple[Prefix, np.ndarray]]"]


def levels(window: int) -> list[int]:
    """The lengths searched, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST_PART and len(lengths) < 2:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class Dealing:
    """Documents dealt into chunks, and their hashes into parts, as many of each as the amount of text asks for."""

    def __init__(self, docs: DataFrame):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.n_chunks, self.parts = 1 + size // CHUNK_BYTES, 1 + size // PART_BYTES
        chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.n_chunks)).cast("int")
        self.chunks = docs.select("doc_id", "text", chunk.alias("chunk"))


def parts_of_windows(prefix: Prefix, starts: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the windows at ``starts``: the hash of each one's smallest part, and the hashes of all parts so chosen."""
    n = len(prefix.sums) - 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(n - length + 1)
    parts = prefix.spans(at, at + length)
    width = window - length + 1
    if width == 1:
        return parts[starts], parts[starts]
    smallest = sliding_min(parts, width)
    # A part is chosen if the largest of the minima around it equals it.
    around = np.full(len(parts) + width - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    around[starts + width - 1] = ~smallest[starts]
    chosen = ~sliding_min(around, width) == parts
    return smallest[starts], parts[chosen]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that gathers each hash. Chosen hashes are small ones, so they are mixed anew to spread evenly."""
    return ((mixed(hashes) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def packed(chunk: int, hashes: np.ndarray, parts: int) -> pa.Table:
    """One row for each part that gathers hashes; a hash is kept twice at most."""
    hashes = np.sort(hashes)
    if len(hashes) > 2:
        hashes = hashes[np.r_[True, True, hashes[2:] != hashes[:-2]]]
    part = part_of(hashes, parts)
    order = np.argsort(part, kind="stable")
    hashes, part = hashes[order], part[order]
    found, first = np.unique(part, return_index=True)
    blobs = [x.tobytes() for x in np.split(hashes, first[1:])] if len(found) else []
    return posts([chunk] * len(found), found, blobs)


def posts(chunks: object, parts: object, blobs: list[bytes]) -> pa.Table:
    return pa.table({"chunk": pa.array(chunks, pa.int32()), "part": pa.array(parts, pa.int32()), "hashes": pa.array(blobs, pa.binary())})


def repeated_in_part(table: pa.Table) -> pa.Table:
    """Of the hashes of one part: those posted more than once, for each chunk that has them."""
    blobs = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    hashes = joined(blobs)
    row = np.repeat(np.arange(len(blobs)), [len(x) for x in blobs])
    order = np.argsort(hashes, kind="stable")
    hashes, row = hashes[order], row[order]
    same = hashes[1:] == hashes[:-1]
    again = np.r_[False, same] | np.r_[same, False] if len(hashes) else np.zeros(0, bool)
    again[1:] &= ~(same & (row[1:] == row[:-1]))
    hashes, row = hashes[again], row[again]
    order = np.argsort(row, kind="stable")
    found, first = np.unique(row[order], return_index=True)
    blobs = [x.tobytes() for x in np.split(hashes[order], first[1:])] if len(found) else []
    return posts(np.asarray(table["chunk"])[found], np.asarray(table["part"])[found], blobs)


def told(table: pa.Table) -> np.ndarray:
    """The repeated hashes that a chunk was told of, in ascending order."""
    return np.sort(joined([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]))


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in the ascending array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def repeated_hashes(dealing: Dealing, windows: Windows, window: int, lengths: list[int]) -> DataFrame:
    """For each chunk, the hashes at the last of ``lengths`` that occur more than once.

    ``windows`` gives the hash prefixes of a chunk's texts and the starts of
    their windows.
    """
    chunks, parts, known = dealing.chunks, dealing.parts, None
    for part, length in pairwise([0, *lengths]):
        first, later = _posting(windows, window, part, length, parts)
        if known is None:
            posted = chunks.groupBy("chunk").applyInArrow(first, POSTS)
        else:
            posted = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(later, POSTS)
        known = posted.groupBy("part").applyInArrow(repeated_in_part, POSTS)
    return known


def _posting(windows: Windows, window: int, part: int, length: int, parts: int) -> tuple[Callable, Callable]:
    """What a chunk does at the first level, and at a later one that knows the repeated hashes of length ``part``."""

    def first(table: pa.Table) -> pa.Table:
        found = [parts_of_windows(prefix, starts, window, length)[1] for prefix, starts in windows(table)]
        return packed(table["chunk"][0].as_py(), joined(found), parts)

    def later(table: pa.Table, before: pa.Table) -> pa.Table:
        if not len(before):
            return posts([], [], [])
        repeated, found = told(before), []
        for prefix, starts in windows(table):
            starts = starts[among(parts_of_windows(prefix, starts, window, part)[0], repeated)]
            found.append(parts_of_windows(prefix, starts, window, length)[1])
        return packed(table["chunk"][0].as_py(), joined(found), parts)

    return first, later
