"""Removes long byte strings that documents repeat, from each other or from themselves.

Sorting every suffix of a corpus would move each byte many times over. Only
windows whose most telling part is repeated can be repeated themselves; their
surroundings meet where that part's hash sends them, and there their suffixes
are sorted. Equal strings end up as neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.repeats import Dealing, among, part_of, parts_of_windows, repeated_hashes, told
from catchlens.llm.rolling import Prefix, joined, mixed, slices, window_starts
from catchlens.llm.suffixes import sorted_suffixes

LENGTH = 200
# The lengths at which a window's part must be repeated before its surroundings are gathered.
PARTS = (64, 128)

# Suffixes that are sorted in one go.
SORTED = 500_000

STRETCHES = "chunk int, part int, hashes binary, names binary, counts binary, copies binary, content binary"
HITS = "chunk int, part int, hits binary"


def _places(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All starts of windows in stretches that begin at ``begin`` and hold ``counts`` of them."""
    return np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)


def _in_batches(data: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The windows of some stretches, dealt by their first bytes if they are many, so that equal ones stay together."""
    batches = 1 + int(counts.sum()) // (2 * SORTED)
    if batches == 1:
        yield _places(begin, counts)
        return
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    dealt: list[list[np.ndarray]] = [[] for _ in range(batches)]
    step = max(1, SORTED // int(counts.max()))
    for at in range(0, len(begin), step):
        starts = _places(begin[at : at + step], counts[at : at + step])
        batch = mixed(words[starts].astype(np.uint64)) % np.uint64(batches)
        order = np.argsort(batch, kind="stable")
        for own, some in zip(dealt, np.split(starts[order].astype(np.int32), np.searchsorted(batch[order], np.arange(1, batches))), strict=True):
            own.append(some)
    while dealt:
        yield np.concatenate(dealt.pop()).astype(np.int64)


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop every byte that lies in a repeated string of ``length`` bytes.

    Texts are taken as UTF-8. A string is repeated if it also starts anywhere
    else, in the same document or another, overlaps included; strings never
    cross documents and are judged on the input. ``length`` is a multiple of
    eight above 128.

    Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (the removed runs) and ``kept``, the remaining bytes; a cut may split a
    character. Null and empty texts have no bytes. Rows with the same
    ``doc_id`` are documents of their own; a repeated row is a repeated text.
    Other columns are ignored.
    """
    dealing = Dealing(docs)
    chunks, parts = dealing.chunks, dealing.parts
    id_type = dict(docs.dtypes)["doc_id"]
    width = length - PARTS[-1] + 1

    def windows(table: pa.Table) -> list[tuple[Prefix, np.ndarray]]:
        return ((texts.bytes_prefix(), window_starts(texts.offsets, length)[0]) for texts in slices(table["text"]))

    def stretches(table: pa.Table, repeated: np.ndarray) -> list[tuple]:
        """Runs of neighbouring windows with the same repeated part: texts, starts, counts, parts' hashes, content hashes."""
        found = []
        for texts in slices(table["text"]):
            prefix, starts = texts.bytes_prefix(), window_starts(texts.offsets, length)[0]
            hashes = parts_of_windows(prefix, starts, length, PARTS[-1])[0]
            hit = among(hashes, repeated)
            starts, hashes = starts[hit], hashes[hit]
            new = np.ones(len(starts), dtype=bool)
            new[1:] = (starts[1:] != starts[:-1] + 1) | (hashes[1:] != hashes[:-1])
            run = np.flatnonzero(new)
            within = np.arange(len(starts)) - np.repeat(run, np.diff(np.r_[run, len(starts)]))
            first = np.flatnonzero(within % width == 0)
            counts = np.diff(np.r_[first, len(starts)])
            start = starts[first]
            content = mixed(prefix.spans(start, start + counts + length - 1) + counts.astype(np.uint64))
            found.append((texts, start, counts, hashes[first], content))
        return found

    def distinct(found: list[tuple]) -> tuple[np.ndarray, ...]:
        """Of all stretches of a chunk: the first of each content, by part; each one's place there; copies, parts and names."""
        part = joined([x[3] for x in found])
        content, index, inverse, copies = np.unique(
            mixed(part) ^ joined([x[4] for x in found]), return_index=True, return_inverse=True, return_counts=True
        )
        order = np.argsort(mixed(part[index]), kind="stable")  # in the order of the tasks that gather them
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        return index[order], place[inverse], copies[order], part[index[order]], content[order]

    def post(table: pa.Table, known: pa.Table) -> pa.Table:
        found = stretches(table, told(known))
        index, _, copies, hashes, names = distinct(found)
        counts = joined([x[2] for x in found], np.int64)[index]
        ends = np.cumsum([0, *(len(x[1]) for x in found)])
        content = np.empty(len(index), dtype=object)
        for k, (texts, start, count, _, _) in enumerate(found):
            own = np.flatnonzero((index >= ends[k]) & (index < ends[k + 1]))
            data, at = texts.data.tobytes(), index[own] - ends[k]
            for i, a, b in zip(own.tolist(), start[at].tolist(), (start[at] + count[at] + length - 1).tolist(), strict=True):
                content[i] = data[a:b]
        to = part_of(hashes, parts)
        part, first = np.unique(to, return_index=True)
        cuts = list(pairwise([*first.tolist(), len(to)]))
        binary = lambda values: pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())
        return pa.table(
            {
                "chunk": pa.array([known["chunk"][0].as_py()] * len(part) if len(part) else [], pa.int32()),
                "part": pa.array(part, pa.int32()),
                "hashes": binary(hashes),
                "names": binary(names),
                "counts": binary(counts.astype(np.uint16)),
                "copies": binary(np.minimum(copies, 2).astype(np.uint8)),
                "content": pa.array([b"".join(content[a:b]) for a, b in cuts], pa.binary()),
            }
        )

    def match(table: pa.Table) -> pa.Table:
        """For every window of the stretches that met here: whether it occurs again."""
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        each = read("counts", np.uint16)
        counts, hashes = np.concatenate(each).astype(np.int64), np.concatenate(read("hashes", np.uint64))
        copies, data = np.concatenate(read("copies", np.uint8)), np.concatenate(read("content", np.uint8))
        sizes = counts + length - 1
        begin = np.cumsum(sizes) - sizes
        _, index, inverse = np.unique(np.concatenate(read("names", np.uint64)), return_index=True, return_inverse=True)
        again = np.bincount(inverse, copies) > 1
        # Where every stretch is repeated whole, nothing is left to find out.
        _, member = np.unique(hashes[index], return_inverse=True)
        open_part = np.bincount(member, ~again) > 0
        chosen = index[open_part[member]]
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        found = np.zeros(len(data), dtype=bool)
        # Equal strings share their part, so cuts between parts separate none.
        cuts = np.flatnonzero(np.diff(hashes[chosen])) + 1
        total = np.r_[0, np.cumsum(counts[chosen])]
        cuts = cuts[np.flatnonzero(np.diff(total[np.r_[0, cuts]] // SORTED))]
        for some in np.split(chosen, cuts) if len(chosen) else []:
            for starts in _in_batches(data, begin[some], counts[some]):
                order, same = sorted_suffixes(data, starts, length)
                found[order[same | np.r_[same[1:], False]]] = True
        # What holds for a stretch holds for its copies.
        first, blobs = index[inverse], []
        for a, b in pairwise(np.cumsum([0, *map(len, each)]).tolist()):
            hits = found[_places(begin[first[a:b]], counts[a:b])] | np.repeat(again[inverse[a:b]], counts[a:b])
            blobs.append(np.packbits(hits).tobytes())
        return pa.table({"chunk": table["chunk"], "part": table["part"], "hits": pa.array(blobs, pa.binary())})

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        replies = known.filter(known["hits"].is_valid()).sort_by("part") if len(known) else known
        found = stretches(table, told(known.filter(known["hashes"].is_valid())))
        index, place, _, hashes, _ = distinct(found)
        counts = joined([x[2] for x in found], np.int64)[index]
        to = part_of(hashes, parts)
        sizes = np.bincount(np.unique(to, return_inverse=True)[1], counts).astype(np.int64) if len(to) else []
        hits = joined(
            [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(replies["hits"].to_pylist(), sizes, strict=True)],
            np.uint8,
        )
        begin, at, out = np.cumsum(counts) - counts, 0, []
        for texts, start, count, _, _ in found:
            own = place[at : at + len(start)]
            at += len(start)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hit = (np.repeat(start, count) + within)[hits[np.repeat(begin[own], count) + within] > 0]
            change = np.zeros(len(texts.data) + 1, dtype=np.int32)
            change[hit] += 1
            change[hit + length] -= 1
            removed = np.cumsum(change[:-1]) > 0
            sums = np.r_[0, np.cumsum(removed)][texts.offsets]
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edge = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            begins[edge] = removed[edge]
            kept = texts.data[~removed].tobytes()
            bounds = (texts.offsets - sums).tolist()
            out.append(
                pa.table(
                    {
                        "doc_id": table["doc_id"].slice(texts.first, len(texts)).combine_chunks(),
                        "n_bytes": np.diff(texts.offsets),
                        "n_removed": np.diff(sums),
                        "n_spans": np.diff(np.r_[0, np.cumsum(begins)][texts.offsets]),
                        "kept": pa.array([kept[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    }
                )
            )
        return pa.concat_tables(out)

    known = repeated_hashes(dealing, windows, length, list(PARTS))
    sent = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(post, STRETCHES)
    hits = sent.groupBy("part").applyInArrow(match, HITS)
    both = known.withColumn("hits", F.lit(None).cast("binary")).unionByName(hits, allowMissingColumns=True)
    return (
        chunks.groupBy("chunk")
        .cogroup(both.groupBy("chunk"))
        .applyInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte counts and a digest of what remains of each document without repeated strings."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
