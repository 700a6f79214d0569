"""Token ids of a corpus as Parquet files, laid out for selective reads.

A row holds one document: ``doc_id``, ``part``, ``start``, ``n_tokens`` and the
list ``ids``. Ids are dictionary-encoded: few distinct ones occur in a row
group, so each takes about two bytes. Counts and starts are delta-encoded.
Small pages with page indexes let a reader fetch single documents by
``doc_id``, and the lengths without any ids. Files and rows are in ascending
order of ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.llm.tokens import encoded
from catchlens.session import fresh_work_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
LAYOUT = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
    "parquet.dictionary.page.size": 1 << 20,
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every document, close it with ``end_id`` and write the ids to ``path``.

    Null and empty texts hold ``end_id`` alone. Rows that share a ``doc_id``
    stay rows of their own, next to each other; those without one come first.
    Other columns are ignored. ``tokenizer_file`` must be readable on every
    executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts, ids, first in encoded(batch["text"], tokenizer_file, end_id):
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first, len(texts)),
                        "part": pa.array(np.full(len(texts), part), pa.int32()),
                        "start": first[:-1] + before,
                        "n_tokens": np.diff(first),
                        "ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32))),
                    }
                )
                before += int(first[-1])

    id_type = dict(docs.dtypes)["doc_id"]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, start long, n_tokens long, ids array<int>")
    rows.write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files, with ``start`` counted over the whole corpus."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))  # one row for each file
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """The crc32 of each row's ``ids`` as little-endian unsigned 32-bit integers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids, bounds = np.ascontiguousarray(lists.values, dtype="<i4"), np.asarray(lists.offsets).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch[name] for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = dict(tokens.dtypes)["doc_id"]
    return tokens.mapInArrow(check, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids and return where each lies, with a checksum of what was read back."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_work_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_file, end_id=0)
    return checksums(read_tokens(spark, path))
