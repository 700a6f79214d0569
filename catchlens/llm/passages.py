"""Removes passages of words that documents repeat, from each other or from themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.repeats import Dealing, among, levels, repeated_hashes, told
from catchlens.llm.rolling import Prefix, slices, string_array, window_starts, word_prefix

WINDOW = 35


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a repeated window of ``window`` words.

    A word is a run of characters other than the space and tab to carriage
    return. A window is repeated if its words also start anywhere else, in the
    same document or another; windows are judged on the input. Lengths are
    searched by doubling: only windows that hold a repeated half are looked at
    in full.

    Returns for each row ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space. Null and empty
    texts have no words. Rows with the same ``doc_id`` are documents of their
    own; a repeated row is a repeated text. Other columns are ignored.
    """
    dealing = Dealing(docs)
    chunks = dealing.chunks
    id_type = dict(docs.dtypes)["doc_id"]

    def windows(table: pa.Table) -> list[tuple[Prefix, np.ndarray]]:
        found = []
        for texts in slices(table["text"]):
            words, first = texts.word_hashes()
            found.append((word_prefix(words), window_starts(first, window)[0]))
        return found

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        repeated, out = told(known), []
        for texts in slices(table["text"]):
            start, end, first = texts.words()
            starts = window_starts(first, window)[0]
            removed = np.zeros(len(start) + 1, dtype=np.int64)
            if len(starts) and len(repeated):
                hashes = word_prefix(texts.word_hashes()[0]).spans(starts, starts + window)
                hit = starts[among(hashes, repeated)]
                np.add.at(removed, hit, 1)
                np.add.at(removed, hit + window, -1)
            kept = np.cumsum(removed[:-1]) == 0
            count = np.r_[0, np.cumsum(kept)][first]
            data, offsets = texts.spaced(start[kept], end[kept], count)
            ids = table["doc_id"].slice(texts.first, len(texts)).combine_chunks()
            n_words = np.diff(first)
            out.append(
                pa.table(
                    {
                        "doc_id": ids,
                        "n_words": n_words,
                        "n_removed": n_words - np.diff(count),
                        "kept_text": string_array(data, offsets),
                    }
                )
            )
        return pa.concat_tables(out)

    known = repeated_hashes(dealing, windows, window, levels(window))
    return (
        chunks.groupBy("chunk")
        .cogroup(known.groupBy("chunk"))
        .applyInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a digest of what remains of each document without repeated passages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )
