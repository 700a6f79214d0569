"""Finds phrases whose words stand together far more often than apart.

Every word of a corpus starts one edge of a weighted de Bruijn graph: the
longest phrase that begins there, from the node of its first words to the node
of its last. Edges are counted once; no shorter phrase is. The flow through a
node, all edges that leave it, says how often its phrase occurs. At the end of
a piece of text the edge runs into a sink, so the flow holds there too.

Where a single edge enters a node with all of its flow and a single one leaves
with all of it, the wording goes on in one way only. Such unary paths are
compacted: their inner nodes are merged into the edges around them and never
scored on their own.

Words too rare for any phrase end a piece as well. They are told by counting
all words in a table of fixed size first, where a rare word can pass for a
frequent one if both share a place, but never the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.llm.rolling import Texts, mixed, slices
from catchlens.llm.storage import stored
from catchlens.sources.tables import checked_broadcast

LONGEST = 3
LEAST = 10
BEST = 2000
# A phrase is dropped if a longer one around it makes up this share of its occurrences, in percent.
HELD = 50
# Parts in which the phrases of a language are ranked first.
PARTS = 32

# Words are counted in this power of two of places before phrases are.
PLACES = 22

NO_LANGUAGE = "und"

_STOPS = np.zeros(256, dtype=bool)
_STOPS[[*(ord(x) for x in ".,;:!?"), *range(0x0A, 0x0E)]] = True
_APART = _STOPS.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, piece and hash of every word, in lower case."""
    apart, stops = _APART[texts.data], np.cumsum(_STOPS[texts.data])
    edge = np.zeros(len(apart) + 1, dtype=bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(~apart & (edge[:-1] | np.r_[True, apart[:-1]]))
    end = np.flatnonzero(~apart & (edge[1:] | np.r_[apart[1:], True])) + 1
    piece = stops[start] + np.searchsorted(texts.offsets, start, side="right")
    return start, end, piece, Texts(_LOWER[texts.data], texts.offsets, 0).bytes_prefix().spans(start, end)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, pa.Array]]:
    """The texts of each language, and a number that keeps its words apart from others'."""
    languages = batch["lang"].fill_null(NO_LANGUAGE)
    for language in languages.unique():
        name = np.frombuffer(language.as_py().encode(), np.uint8)
        # Mixed once more, or a word spelt like its language would get hash 0.
        seed = mixed(Texts(name, np.array([0, len(name)]), 0).bytes_prefix().spans(np.array([0]), np.array([len(name)])))[0]
        yield language.as_py(), seed, batch["text"].filter(pa.compute.equal(languages, language))


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACES)).astype(np.int32)


def _place_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, seed, column in _by_language(batch):
            for texts in slices(column):
                places, times = np.unique(_place(mixed(_words(texts)[3] ^ seed)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(times)], ["place", "times"])


def frequent_places(docs: DataFrame, least: int) -> bytes:
    """One bit for every place, set if its words occur ``least`` times or more together."""
    counted = docs.select("lang", "text").mapInArrow(_place_counts, "place int, times long")
    counted = counted.groupBy("place").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    frequent = np.zeros(1 << PLACES, dtype=bool)
    frequent[counted.select("place").toArrow()["place"].to_numpy()] = True  # no more rows than places
    return np.packbits(frequent).tobytes()


def _bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)


def _edges(batches: Iterator[pa.RecordBatch], longest: int, places: bytes) -> Iterator[pa.RecordBatch]:
    """The phrases that start at frequent words, and how often each does in a slice of texts.

    A phrase is the hashes of its words, 0 from the end of its piece or a rare
    word on.
    """
    frequent = _bits(places)
    for batch in batches:
        for _, seed, column in _by_language(batch):
            for texts in slices(column):
                _, _, piece, hashes = _words(texts)
                hashes, n = mixed(hashes ^ seed), len(hashes)
                hashes[~frequent[_place(hashes)]] = 0
                phrase = [hashes]
                for k in range(1, min(longest, n + 1)):
                    goes_on = (piece[k:] == piece[:-k]) & (phrase[-1][:-k] != 0)
                    phrase.append(np.r_[np.where(goes_on, hashes[k:], np.uint64(0)), np.zeros(k, np.uint64)])
                phrase += [np.zeros(n, np.uint64)] * (longest - len(phrase))
                starts = hashes != 0
                phrase = [x[starts] for x in phrase]
                order = np.lexsort(phrase[::-1])  # neighbours that begin alike compress well, too
                phrase = [x[order] for x in phrase]
                first = np.flatnonzero(np.r_[True, np.any([x[1:] != x[:-1] for x in phrase], axis=0)][: len(order)])
                columns = [*(x[first].view(np.int64) for x in phrase), np.diff(np.r_[first, len(order)])]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [*(f"w{k}" for k in range(longest)), "n"])


def _vocabulary(batches: Iterator[pa.RecordBatch], places: bytes) -> Iterator[pa.RecordBatch]:
    """The distinct frequent words of each slice of texts: hash, language and spelling; and under no hash the number of all words."""
    frequent = _bits(places)
    for batch in batches:
        for language, seed, column in _by_language(batch):
            for texts in slices(column):
                start, end, _, hashes = _words(texts)
                hashes, first = np.unique(mixed(hashes ^ seed), return_index=True)
                hashes, first = (x[frequent[_place(hashes)]] for x in (hashes, first))
                raw = _LOWER[texts.data].tobytes()
                words = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": pa.array([None, *hashes.view(np.int64).tolist()], pa.int64()),
                        "lang": pa.array([language] * (len(words) + 1), pa.string()),
                        "spelling": pa.array([b"", *words], pa.binary()).cast(pa.string()),
                        "times": pa.array([len(start), *[0] * len(words)], pa.int64()),
                    }
                )


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, places: bytes | None = None) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs: ``phrase`` (hashes of its words) and ``n``.

    Phrases with fewer than ``least`` occurrences are left out of the result,
    not out of the counts. ``places`` is what ``frequent_places`` returns for
    the same ``docs`` and ``least``, if it is known already.
    """
    places = places or frequent_places(docs, least)
    names = [f"w{k}" for k in range(longest)]
    flow = docs.select("lang", "text").mapInArrow(lambda x: _edges(x, longest, places), ", ".join(f"{x} long" for x in [*names, "n"]))
    # All phrases that begin with the same two words meet in one task, so only the counts of single words travel again.
    flow, found = flow.repartition(*names[:2]), None
    for k in range(longest, 0, -1):
        flow = flow.groupBy(*names[:k]).agg(F.sum("n").alias("n"))
        own = flow.where(F.col("n") >= least).select(F.array(*names[:k]).alias("phrase"), "n")
        found = own if found is None else found.unionByName(own)
    # Phrases that run into the sink go only now: asked for earlier, each length would count the edges anew.
    return stored(found, "phrases").where(F.element_at("phrase", -1) != 0)


def unary_paths(counts: DataFrame, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """The wordings that go on in one way only, from the counts of ``phrase_counts``.

    Returns the inner nodes (``phrase``), and for each edge on such a path
    (``phrase``) the number of words of the whole path, ``fixed_words``.
    """
    edges, nodes = counts.where(F.size("phrase") == longest), counts.where(F.size("phrase") == longest - 1)
    into = edges.select(F.slice("phrase", 2, longest - 1).alias("node"), "n", F.col("phrase").alias("edge"))
    out = edges.select(F.slice("phrase", 1, longest - 1).alias("node"), "n", F.col("phrase").alias("end"))
    # An edge as heavy as its node carries all of its flow, so there is no other.
    inner = stored(nodes.withColumnRenamed("phrase", "node").join(into, ["node", "n"]).join(out, ["node", "n"]), "inner_nodes")
    ahead = inner.select("edge", "end", F.lit(1).alias("steps"))
    while True:  # every edge looks twice as far ahead each time, until all see the end of their path
        further = ahead.select(F.col("edge").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        if ahead.join(further, "end", "left_semi").isEmpty():
            break
        steps = F.col("steps") + F.coalesce("_steps", F.lit(0))
        ahead = stored(ahead.join(further, "end", "left").select("edge", F.coalesce("_end", "end").alias("end"), steps.alias("steps")), "paths")
    lengths = ahead.groupBy("end").agg((F.max("steps") + longest).alias("fixed_words"))
    on_path = ahead.select("edge", "end").unionByName(lengths.select(F.col("end").alias("edge"), "end"))
    return inner.select(F.col("node").alias("phrase")), on_path.join(lengths, "end").select(F.col("edge").alias("phrase"), "fixed_words")


def _score(a: Column, left: Column, right: Column) -> Column:
    """``1000000 * a * a / (left * right)``, rounded down; exact for counts of up to 15 digits."""
    return F.call_function("div", a.cast("decimal(15,0)") * a.cast("decimal(15,0)") * F.lit(1_000_000).cast("decimal(7,0)"), left.cast("decimal(19,0)") * right.cast("decimal(19,0)"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST, held: int = HELD) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words in every language.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text``; other columns
    are ignored. Texts are lower-cased (A to Z) and cut into pieces at stops
    and line ends; words are what spaces and tabs separate. A phrase lies in
    one piece and occurs at least ``least`` times, overlaps included. It is
    scored where cutting it in two lowers the score most, and left out if a
    longer phrase around it makes up ``held`` percent of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, those of
    its two parts ``l`` and ``r``, the words of the language ``n``, ``score``,
    and ``fixed_words``: the length of the wording that always surrounds the
    phrase. Ties are ranked by count, then by the phrase's bytes.
    """
    places = frequent_places(docs, least)
    counts = phrase_counts(docs, longest, least, places)
    inner, fixed = unary_paths(counts, longest)
    phrases = counts.where(F.size("phrase") > 1)
    part = lambda at: F.slice("phrase", at["from"], at["size"])
    within = F.expr(
        "flatten(transform(sequence(1, size(phrase)), f -> transform(sequence(2, greatest(2, size(phrase) - f + 1)), s -> (f as from, s as size))))"
    )
    shorter = phrases.where(F.size("phrase") > 2).select("phrase", "n", F.explode(within).alias("at"))
    shorter = shorter.where("at.size < size(phrase) AND at.from + at.size <= size(phrase) + 1")
    around = shorter.groupBy(part(F.col("at")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = phrases.join(inner, "phrase", "left_anti").join(around, "phrase", "left")
    kept = kept.where(F.coalesce(100 * F.col("longer") < held * F.col("n"), F.lit(True)))
    cuts = kept.select("phrase", "n", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(f"n_{side}")), side)
    lowest = F.min(F.struct(_score(F.col("n"), F.col("n_left"), F.col("n_right")).alias("score"), "k", "n_left", "n_right"))
    scored = cuts.groupBy("phrase", "n").agg(lowest.alias("cut"))

    words = docs.select("lang", "text").mapInArrow(lambda x: _vocabulary(x, places), "word long, lang string, spelling string, times long")
    frequent = counts.where(F.size("phrase") == 1).select(F.col("phrase")[0].alias("word"), F.lit(True).alias("known"))
    # Broadcast, frequent words spare all others the way to another task.
    words = words.join(checked_broadcast(frequent, frequent.count()), "word", "left").where("word IS NULL OR known")
    words = stored(words.groupBy("word", "lang", "spelling").agg(F.sum("times").alias("times")), "vocabulary", compression="zstd")
    total = words.where("word IS NULL").select("lang", F.col("times").alias("total"))
    spelt = scored.select("phrase", "n", "cut", F.posexplode("phrase").alias("at", "word")).join(words.drop("times"), "word")
    spelling = F.array_join(F.sort_array(F.collect_list(F.struct("at", "spelling")))["spelling"], " ")
    spelt = spelt.groupBy("phrase", "lang", "n", "cut").agg(spelling.alias("text"))
    spelt = spelt.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the best of every part first, so that no task ranks a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("n"), "text")
        spelt = spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    top = spelt.join(total, "lang").join(fixed, "phrase", "left")
    return top.select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        F.col("text").alias("phrase"),
        F.col("n").alias("a"),
        F.col("cut.n_left").alias("l"),
        F.col("cut.n_right").alias("r"),
        F.col("total").alias("n"),
        F.col("cut.score").alias("score"),
        F.coalesce("fixed_words", F.size("phrase")).alias("fixed_words"),
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most telling phrases of two and three words in each language of a source folder."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
