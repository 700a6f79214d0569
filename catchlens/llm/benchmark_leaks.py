"""Finds benchmark items inside documents, however long those are.

The MinHash coordinates of an item name some of its shingles. A document that
holds the item holds those shingles too, wherever they stand, so the share of
coordinates found in a document estimates how much of the item it contains.
Documents need no signature for that, and their length doesn't matter. Items
are partitioned by size: the longer they are, the more coordinates they post.
What passes is compared on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.shingles import shingles
from catchlens.llm.storage import stored

CONTAINED = 0.75
# Coordinates of items up to each number of shingles. Longer items take the last row.
SIZE_PARTITIONS = ((16, 12), (64, 16), (256, 24), (None, 32))
# Share of coordinates that must be found: three quarters less four standard deviations of the smallest partition's estimate.
FOUND = 0.25


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles it holds at least three quarters.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Shingles are five words in lower
    case. Items of fewer words are found only in documents that consist of
    them. Null and blank texts match nothing, and rows without an id are left
    out. A repeated row counts once.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found``
    of them, and ``containment``.
    """
    items = items.where("item_id IS NOT NULL").select("item_id", F.explode(shingles("text")).alias("shingle")).distinct()
    items = stored(items.join(items.groupBy("item_id").agg(F.count("*").alias("n_shingles")), "item_id"), "items")

    coordinates = F.lit(SIZE_PARTITIONS[-1][1])
    for size, number in reversed(SIZE_PARTITIONS[:-1]):
        coordinates = F.when(F.col("n_shingles") <= size, number).otherwise(coordinates)
    drawn = items.select("*", F.explode(F.sequence(F.lit(1), coordinates)).alias("coordinate"))
    signatures = (
        drawn.groupBy("item_id", "coordinate", "n_shingles")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "coordinate")).alias("shingle"))
        .groupBy("item_id", "shingle", "n_shingles")
        .agg(F.count("*").alias("weight"))
        .withColumn("coordinates", coordinates)
    )
    signatures = stored(signatures, "item_signatures")

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    posted = lambda rows: rows.select("doc_id", F.explode(shingles("text")).alias("shingle"))
    candidates = (
        posted(texts)
        .join(signatures, "shingle")
        .groupBy("doc_id", "item_id", "shingle", "coordinates")
        .agg(F.first("weight").alias("weight"))
        .groupBy("doc_id", "item_id", "coordinates")
        .agg(F.sum("weight").alias("found"))
        .where(F.col("found") >= FOUND * F.col("coordinates"))
        .select("doc_id", "item_id")
    )
    candidates = stored(candidates, "candidates")
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        posted(suspects)
        .join(items, "shingle")
        .distinct()
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= CONTAINED)
        .join(candidates, ["doc_id", "item_id"], "left_semi")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document of a source folder gives away."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return leaks(read("documents"), read("benchmark"))
