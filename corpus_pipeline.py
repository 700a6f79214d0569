"""Turns a folder of web documents into packed training sequences.

Each stage works on everything that the one before it kept:

1. ``quality`` drops documents that the classifier rejects;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``decontamination`` drops documents that hold benchmark items;
4. ``secrets`` replaces passwords, keys and tokens by a mark;
5. ``packing`` tokenizes what is left and packs it into sequences.

Stages take the session, the documents and the source folder, which also holds
``labels`` and ``benchmark``. All but the last return documents with the
columns they came with; the last returns a row for each sequence, with its
token ids and what it holds of which document. Documents without a ``doc_id``
pass the filters, since nothing can be told about them; so do empty results.
Without labels to learn from, ``quality`` keeps all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.benchmark_leaks import leaks
from catchlens.llm.near_duplicates import near_duplicate_groups
from catchlens.llm.packing import pack_documents, sequences
from catchlens.llm.quality import scored
from catchlens.llm.secrets import without_secrets
from catchlens.llm.storage import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return _without(docs, scored(docs, labels).where("fitted AND predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return _without(docs, near_duplicate_groups(docs).where("NOT kept"))


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return _without(docs, leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    redacted = without_secrets(docs)
    if "n_chars" in docs.columns:
        counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn("n_chars", F.coalesce(counted, "n_chars"))
    return redacted


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return sequences(pack_documents(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_clear_of_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; each result is written before the next one starts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
