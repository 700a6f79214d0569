"""Groups documents that share at least three quarters of their word shingles.

Every document posts itself under some coordinates of its MinHash signature,
together with the value there. Documents that meet in a posting list count on
how many of all coordinates they agree, and those above a threshold are
compared on their full shingle sets.

Documents with equal sets count once throughout. Long lists mostly hold many
copies of one text. So each document is first compared within its longest list
only, which joins nearly all of such a group; afterwards a list matters only
where it still holds documents of several groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.components import components
from catchlens.llm.rolling import Texts, joined, mixed, slices, window_starts, word_prefix
from catchlens.llm.storage import stored
from catchlens.session import shuffle_partitions

SHINGLE = 5
PERCENT = 75

# Signature length. At a similarity of 0.75 the matches have mean 96 and deviation 4.9,
# so fewer than 66 have a chance of about one in a thousand million.
COORDINATES = 128
MATCHES = 66
# Coordinates under which documents are posted: 0.25**12 is the chance that a pair at 0.75 never meets.
POSTED = 12
# Members of a posting list that are compared in one go; longer lists are compared block by block.
BLOCK = 2000

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and where each text's begin (one entry more than texts).

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    words, first = texts.word_hashes(lower=True)
    prefix = word_prefix(words)
    starts, text = window_starts(first, SHINGLE)
    n = np.diff(first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    hashes = np.r_[prefix.spans(starts, starts + SHINGLE), prefix.spans(first[short], first[short + 1])]
    text = np.r_[text, short]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            hashes, first = shingle_sets(texts)
            n = np.diff(first)
            full = np.flatnonzero(n)
            signature = np.zeros((len(texts), COORDINATES), dtype=np.uint16)
            posts = np.zeros((len(texts), POSTED), dtype=np.int64)
            whole = np.zeros(len(texts), dtype=np.uint64)
            if len(full):
                begin = first[full]
                whole[full] = np.add.reduceat(mixed(hashes), begin)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(hashes * factor, begin)
                    signature[full, k] = (least >> np.uint64(16)).astype(np.uint16)
                    if k < POSTED:
                        posts[full, k] = mixed(least + np.uint64(k)).view(np.int64)
            empty = n == 0
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].slice(texts.first, len(texts)),
                    "n_shingles": n,
                    "content": pa.array(whole.view(np.int64), mask=empty),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary(), mask=empty),
                    "posts": pa.array(list(posts), pa.list_(pa.int64()), mask=empty),
                }
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            hashes, first = shingle_sets(texts)
            sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            ids = batch["doc_id"].slice(texts.first, len(texts))
            yield pa.RecordBatch.from_pydict({"id": ids, "shingles": pa.array(sets, pa.binary())})


def _lists(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, groups, sizes and signatures of each list that has come together, group by group."""
    key, block = np.asarray(table["key"]), np.asarray(table["block"])
    order = np.lexsort((block, key))
    cuts = np.flatnonzero((np.diff(key[order]) != 0) | (np.diff(block[order]) != 0)) + 1
    group, n = np.asarray(table["component"]), np.asarray(table["n_shingles"])
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            yield rows, group[rows], n[rows], signature[rows]


def _partners(i: int, group: np.ndarray, n: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Later members of a list, in other groups than ``i``, that agree with it on enough coordinates."""
    after = slice(i + 1, None)
    small, large = np.minimum(n[after], n[i]), np.maximum(n[after], n[i])
    others = np.flatnonzero((group[after] != group[i]) & (100 * small >= PERCENT * large)) + i + 1
    return others[np.count_nonzero(signature[others] == signature[i], axis=1) >= MATCHES] if len(others) else others


def _matching(table: pa.Table) -> pa.Table:
    """Members of the lists that have a partner in another group."""
    found = []
    for rows, group, n, signature in _lists(table):
        has = np.zeros(len(rows), dtype=bool)
        for i in range(len(rows) - 1):
            if len(partners := _partners(i, group, n, signature)):
                has[i] = has[partners] = True
        found.append(rows[has])
    return table.take(joined(found, np.int64))


def _links(table: pa.Table) -> pa.Table:
    """Pairs of groups joined by two documents with enough shingles in common; what follows from earlier pairs is left out."""
    found = []
    blobs = table["shingles"].to_pylist()
    for rows, group, n, signature in _lists(table):
        if (group == group[0]).all():
            continue
        group, sets, codes = group.copy(), None, None
        for i in range(len(rows) - 1):
            partners = _partners(i, group, n, signature)
            if not len(partners):
                continue
            if sets is None:
                values, codes = np.unique(np.concatenate([np.frombuffer(blobs[r], np.uint64) for r in rows]), return_inverse=True)
                sets = np.cumsum([0, *n])
                own = np.zeros(len(values), dtype=bool)
            own[codes[sets[i] : sets[i + 1]]] = True
            for j in partners.tolist():
                if group[j] == group[i]:
                    continue
                common = np.count_nonzero(own[codes[sets[j] : sets[j + 1]]])
                if 100 * common >= PERCENT * (n[i] + n[j] - common):
                    found.append((group[i], group[j]))
                    group[group == group[j]] = group[i]
            own[codes[sets[i] : sets[i + 1]]] = False
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are runs of characters other than the space and tab to carriage
    return, with A-Z in lower case. Two documents are linked if the shingles
    of five words that they share are at least 75 % of all that either has.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept``, true where that is
    the document itself. Documents without words, or without a ``doc_id``, are
    linked with nothing and kept. Rows that share a ``doc_id`` are kept or not
    kept together. ``doc_id`` is a whole number; other columns are ignored.
    """
    parts = 4 * shuffle_partitions(docs)
    id_type = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text")
    sketches = stored(
        docs.mapInArrow(
            _sketches, f"doc_id {id_type}, n_shingles long, content long, signature binary, posts array<long>"
        ),
        "sketches",
    )
    linkable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = stored(
        linkable.groupBy("content", "n_shingles").agg(
            F.min("doc_id").cast("long").alias("id"), F.first("signature").alias("signature"), F.first("posts").alias("posts")
        ),
        "classes",
    )
    posts = classes.select("id", F.explode("posts").alias("key"))
    lists = posts.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    posts = stored(posts.join(lists, "key"), "posts")
    members = classes.select("id", "n_shingles", "signature")

    # The whole shingle sets of documents that met another one.
    met = posts.select(F.col("id").cast(id_type).alias("doc_id")).distinct()
    sets = docs.join(met, "doc_id", "left_semi").mapInArrow(_sets, f"id {id_type}, shingles binary")
    sets = stored(sets.select(F.col("id").cast("long"), "shingles").dropDuplicates(["id"]), "sets")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("key", "block"), F.lit(parts)).cast("int"))

    # First each document within its longest list.
    longest = posts.groupBy("id").agg(F.max(F.struct("members", "key")).alias("longest")).select("id", "longest.*")
    blocks = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)).cast("int")
    first = longest.withColumn("block", blocks).join(members, "id").join(sets, "id").withColumn("component", F.col("id"))
    links = stored(dealt(first).groupBy("part").applyInArrow(_links, "a long, b long"), "links")
    groups = components(links)

    # Then the lists in which several groups still meet.
    grouped = posts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_lists = (
        grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    )
    count = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), count).cast("int")
    pair = lambda other: F.least(own, other) * count + F.greatest(own, other)
    open_posts = (
        grouped.join(mixed_lists, "key")
        .withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), count - 1), pair)))
        .join(members, "id")
    )
    schema = "id long, key long, members long, component long, block int, n_shingles long, signature binary, part int"
    columns = [x.split()[0] for x in schema.split(", ")]
    matching = dealt(open_posts).select(columns).groupBy("part").applyInArrow(_matching, schema)
    more = stored(matching.join(sets, "id").groupBy("part").applyInArrow(_links, "a long, b long"), "links")
    joins = components(more).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    everyone = classes.select("id", "content", "n_shingles").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    everyone = everyone.join(joins, "component", "left").select(
        "content", "n_shingles", F.coalesce("joined", "component").cast(id_type).alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("content")).alias("content"))
        .join(everyone, ["content", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stands for its group."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
