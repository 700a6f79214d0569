"""Packs tokenized documents into training sequences of one length.

Documents longer than a sequence are cut; nothing else is. How pieces combine
is decided once for the whole corpus from the histogram of their lengths.
Every piece then finds its own place from its rank among the pieces of its
length, so no piece meets another one on the way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.llm.configurations import configurations
from catchlens.llm.storage import stored
from catchlens.llm.tokens import encoded
from catchlens.sources.tables import checked_broadcast

CAPACITY = 1024
DOCUMENT_END = 2

RANKS = "_task int, _rank long"


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, ids, first in encoded(batch["text"], tokenizer_file, end_id):
            sizes = np.diff(first)
            pieces = -(-sizes // capacity)
            text = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = sizes - (pieces - 1) * capacity
            start = np.where(piece > 0, short[text] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, short[text])
            raw, at = ids.astype("<u4").tobytes(), 4 * (first[text] + start)
            blobs = [raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(text + texts.first)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": start,
                    "length": length,
                    "ids": pa.array(blobs, pa.binary()),
                }
            )


def _ranked(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Adds the task and each piece's rank among the task's pieces of its length."""
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
    for batch in batches:
        length = np.asarray(batch["length"])
        order = np.argsort(length, kind="stable")
        found, first, count = np.unique(length[order], return_index=True, return_counts=True)
        rank = np.empty(len(length), dtype=np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(first - seen[found], count)
        seen[found] += count
        tasks = pa.array(np.full(len(length), task), pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(rank)], [*batch.schema.names, "_task", "_rank"])


def _piece_fields(docs: DataFrame) -> str:
    return f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = DOCUMENT_END) -> DataFrame:
    """The token ids of every document, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. All pieces but the first are full. Null and empty texts hold
    ``end_id`` alone; other columns are ignored.
    """
    cut = lambda batches: _cut(batches, tokenizer_file, capacity, end_id)
    return docs.select("doc_id", "text").mapInArrow(cut, _piece_fields(docs))


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` there.

    ``length`` says how much room a row takes, from 1 to ``capacity``. Each
    sequence is filled without gaps from offset 0. All columns are kept; the
    two new ones must not be among them.
    """

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return _placed(pieces.mapInArrow(lambda batches: _ranked(batches, capacity), f"{fields}, {RANKS}"), capacity)


def _placed(ranked: DataFrame, capacity: int) -> DataFrame:
    """The places of pieces that carry their task and rank."""
    rows = stored(ranked, "pieces", compression="zstd")
    columns = [name for name in rows.columns if name not in ("_task", "_rank")]
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.select(columns).dtypes)
    counts = stored(rows.groupBy("_task", "length").agg(F.count("*").alias("n")), "piece_counts")
    histogram, n_counts = np.zeros(capacity + 1, dtype=np.int64), 0
    for row in counts.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).collect():  # a row for each length
        histogram[row["length"]] = row["n"]
        n_counts += row["tasks"]
    plan = rows.sparkSession.sparkContext.broadcast(_places(histogram))  # bounded by the capacity

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_from, rank_from, each, sequence_from, offset_from = plan.value
        for batch in batches:
            length, rank = np.asarray(batch["length"]), np.asarray(batch["_rank"])
            entry = np.empty(len(length), dtype=np.int64)
            for own in np.unique(length):
                low, high = np.searchsorted(length_from, [own, own + 1])
                rows = length == own
                entry[rows] = low + np.searchsorted(rank_from[low:high], rank[rows], side="right") - 1
            within = rank - rank_from[entry]
            sequence = sequence_from[entry] + within // each[entry]
            offset = offset_from[entry] + within % each[entry] * length
            kept = [batch[name] for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("_task", "length", F.coalesce(before, F.lit(0)).alias("_before"))
    # Left to the planner, this join would soon send the ids of every piece to another task.
    rows = rows.join(checked_broadcast(earlier, n_counts), ["_task", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    return rows.select(*columns, "_rank").mapInArrow(placed, f"{fields}, sequence_id long, offset long")


def _places(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, by rank: entries in order of length and first rank."""
    entries, taken, sequence = [], np.zeros(len(histogram), dtype=np.int64), 0
    for configuration, times in configurations(histogram).items():
        offset = 0
        for length, n in configuration:
            entries.append((length, int(taken[length]), n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    columns = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5).T
    return tuple(np.ascontiguousarray(x) for x in columns)


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences that packed pieces with their ``ids`` make up.

    Returns ``sequence_id``, ``length``, ``ids`` and ``pieces``: the offset,
    document, piece, start and length of everything in the sequence, in order.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return whole.select("sequence_id", "length", joined.alias("ids"), F.transform("parts", lambda x: x.dropFields("ids")).alias("pieces"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its ids and its place in the training sequences."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Cut and ranked in one go, so that a task needs one Python worker at a time and few of them hold a tokenizer.
    cut = lambda batches: _ranked(_cut(batches, tokenizer_file, CAPACITY, DOCUMENT_END), CAPACITY)
    return _placed(docs.select("doc_id", "text").mapInArrow(cut, f"{_piece_fields(docs)}, {RANKS}"), CAPACITY)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a source folder, packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
