"""Scores the quality of texts with a classifier that learns from positives and unlabelled text.

Few texts are known to be good; the rest of the web is a mix. The classifier
minimises the unbiased estimate of its risk that trusted positives, unlabelled
text and the share of good texts allow. The part of that estimate that stands
for bad texts can't be negative in truth, so the training steps back wherever
it gets there by fitting too closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.rolling import Texts, slices, word_prefix
from catchlens.llm.storage import stored

# Labelled and unlabelled rows that the classifier is fitted on, at most.
SAMPLE = 40_000
GOOD = 0.7

HIDDEN = 24
STEPS = 1500
BATCH = 2000

_KINDS = np.zeros(256, dtype=np.uint8)  # other punctuation
_KINDS[0x80:] = 1
_KINDS[ord("a") : ord("z") + 1] = 2
_KINDS[ord("A") : ord("Z") + 1] = 3
_KINDS[ord("0") : ord("9") + 1] = 4
_KINDS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 5
_KINDS[0x0A] = 6
_KINDS[[ord(x) for x in ".,;:'\"-"]] = 7
_KINDS[[ord(x) for x in "!?"]] = 8
_KINDS[[ord(x) for x in "|<>{}[]\\/=_#*&%$@~^+"]] = 9


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values)][first])


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its number of distinct hashes, and how often the most frequent one occurs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, int)
    count, most = np.bincount(text[new], minlength=len(first) - 1), np.zeros(len(first) - 1, dtype=np.int64)
    np.maximum.at(most, text[new], np.diff(np.r_[new, len(text)]))
    return count, most


def features(texts: Texts) -> np.ndarray:
    """A row of numbers for each text, about its characters, words, lines and repetition in whole."""
    kinds = _KINDS[texts.data]
    n = np.diff(texts.offsets)
    shares = [_sums(kinds == k, texts.offsets) / np.maximum(n, 1) for k in range(10)]
    start, end, first = texts.words()
    words = np.diff(first)
    some = np.maximum(words, 1)
    hashes = texts.word_hashes(lower=True)[0]
    distinct, most = _distinct(hashes, first)
    within = np.ones(len(hashes), dtype=bool)
    within[first[1:][words > 0] - 1] = False  # no pair begins at a text's last word
    pair_starts = np.flatnonzero(within)
    pairs_first = np.searchsorted(pair_starts, first)
    pairs, pair_most = _distinct(word_prefix(hashes).spans(pair_starts, pair_starts + 2), pairs_first)
    pair_count = np.maximum(np.diff(pairs_first), 1)
    length = end - start
    is_end = kinds[end - 1] if len(end) else kinds[:0]
    upper_start = kinds[start] == 3 if len(start) else np.zeros(0, bool)
    same_next = np.zeros(len(hashes), dtype=bool)
    same_next[pair_starts] = hashes[pair_starts] == hashes[np.minimum(pair_starts + 1, len(hashes) - 1)] if len(hashes) else False
    columns = [
        *shares,
        np.log1p(n),
        np.log1p(words),
        n / some,
        _sums(length.astype(float) ** 2, first) / some,
        _sums(length == 1, first) / some,
        _sums(length > 15, first) / some,
        np.log(np.maximum(distinct, 1)) / np.log(some + 1),
        distinct / some,
        most / some,
        pairs / pair_count,
        pair_most / pair_count,
        _sums(same_next, first) / some,
        _sums((is_end == 0) | (is_end == 9), first) / some,
        _sums(is_end == 7, first) / some,
        _sums(is_end == 8, first) / some,
        _sums(upper_start, first) / some,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                rows = pa.array(list(features(texts)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(texts.first, len(texts)), "features": rows})

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<float>")


class Classifier:
    """A small network on standardised features, fitted to the non-negative risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0):
        random = np.random.default_rng(seed)
        everything = np.concatenate([positive, unlabelled]).astype(float)
        self.mean, self.scale = everything.mean(axis=0), everything.std(axis=0) + 1e-6
        positive, unlabelled = self._standard(positive), self._standard(unlabelled)
        width = positive.shape[1]
        self.weights = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, STEPS + 1):
            p = positive[random.integers(0, len(positive), BATCH)]
            u = unlabelled[random.integers(0, len(unlabelled), BATCH)]
            rate = 0.01 * (1 - step / (STEPS + 1))
            for weight, gradient, (m, v) in zip(self.weights, self._gradients(p, u, prior), moments, strict=True):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8) + 1e-3 * weight)

    def _standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)))

    def _gradients(self, p: np.ndarray, u: np.ndarray, prior: float) -> list[np.ndarray]:
        (hidden_p, score_p), (hidden_u, score_u) = self._forward(p), self._forward(u)
        loss_negative = lambda score: -np.log(np.maximum(1 - score, 1e-12)).mean()
        bad = loss_negative(score_u) - prior * loss_negative(score_p)
        if bad >= 0:
            slope_p, slope_u = prior * (score_p - 1) - prior * score_p, score_u
        else:  # step back from the overfitted part alone
            slope_p, slope_u = prior * score_p, -score_u
        total = [np.zeros_like(w) for w in self.weights]
        for x, hidden, slope in ((p, hidden_p, slope_p / len(p)), (u, hidden_u, slope_u / len(u))):
            inner = slope[:, None] * self.weights[2] * (1 - hidden**2)
            for sum_, part in zip(total, (x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)), strict=True):
                sum_ += part
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self._forward(self._standard(rows))[1]


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of all ids, by checksum, whose labels no classifier sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _some(rows: DataFrame, sample: int, seed: int) -> DataFrame:
    """At most ``sample`` rows, chosen by the hash of ``doc_id``; tasks pass on little more than these."""
    place = F.xxhash64("doc_id", F.lit(seed))
    share = min(1.0, 1.2 * sample / max(1, rows.count()))
    return rows.where(place <= min(int(share * 2**64) - 2**63, 2**63 - 1)).orderBy(place).limit(sample)


def scored(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The quality of every document, as ``labels.quality`` marks it.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    Good ones outside the held-out quarter are the trusted positives, and
    their share among the labels there is the class prior. At most ``sample``
    labelled and ``sample`` unlabelled texts are used for fitting.

    Returns for each row ``doc_id``, ``held_out``, ``score`` (0 to 1),
    ``predicted``, 1 from a score of 0.7, and ``fitted``. Null and empty texts are scored like
    any other. Other columns are ignored. Without any positive nothing can be
    learnt: all score 0.5, ``predicted`` is 0 and ``fitted`` is false.
    """
    rows = stored(with_features(docs), "features")
    known = labels.where("quality IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = _some(known, sample, 0)
    fitting = rows.join(F.broadcast(known), "doc_id").select("quality", "features").toArrow()  # at most ``sample`` labels
    anyone = _some(rows.where(~held_out()), sample, 1).select("features").toArrow()
    matrix = lambda table: np.array(table["features"].to_pylist(), dtype=np.float32)
    quality = np.asarray(fitting["quality"])
    positive = matrix(fitting)[quality == 1]
    model = Classifier(positive, matrix(anyone), float(np.mean(quality == 1))) if len(positive) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["features"]
            table = np.asarray(lists.flatten()).reshape(len(lists), -1)
            scores = model.scores(table) if model else np.full(len(lists), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    result = rows.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return result.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), F.lit(model is not None).alias("fitted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document of a source folder."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return scored(read("documents"), read("labels"))
