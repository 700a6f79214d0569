"""Phrase mining against plain counting on made-up texts, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from catchlens.llm.collocations import collocations, phrase_counts, unary_paths

SCHEMA = "lang string, text string, phrase int, n string"  # the last two clash with inner names
LOWER = {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _texts() -> list[tuple]:
    rng = random.Random(11)
    words = ["the", "The", "port", "of", "Éa", "éa", "fish", "x", "in", "a\x85b", "ß"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(1, 60))) for _ in range(60)]
    texts = [re.sub(" port", lambda _: rng.choice([" port", ". port", "\nport", "\t port", "  port"]), x) for x in texts]
    fixed = "released under the terms of that licence"
    odd = [None, "", " \t", "...", "one", "a b", "a a a a a a a a a a a a a a", fixed, *[f"{fixed}. {x}" for x in texts[:12]]]
    return [(rng.choice(["en", "fr", None, "und"]), x) for x in [*texts, *odd]] + [("de", f"{fixed}!")] * 11


def _plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], start=1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_phrases_equal_plain_counting(spark):
    rows = _texts()
    docs = spark.createDataFrame([(*row, 1, "y") for row in rows], SCHEMA)
    for least, best in ((10, 2000), (2, 15)):
        got = sorted(tuple(r)[:8] for r in collocations(docs, least=least, best=best).collect())
        assert got == _plain(rows, least, best)


def test_words_spelt_like_a_language(spark):
    texts = ["de en und fr", "und de", "fr en de de", "en fr und"]
    rows = [(lang, text) for lang in ("de", "en", "fr", None) for text in texts for _ in range(12 + len(lang or ""))]
    got = collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(tuple(r)[:8] for r in got) == _plain(rows, 10, 2000)


def test_fixed_wordings_are_compacted(spark):
    docs = spark.createDataFrame([("en", "we met at the old fish market, then left")] * 12, "lang string, text string")
    inner, fixed = unary_paths(phrase_counts(docs))
    assert inner.count() == 4 and [r.fixed_words for r in fixed.collect()] == [7] * 5
    assert {r.fixed_words for r in collocations(docs).collect() if len(r.phrase.split(" ")) == 3} == {7}


def test_edges_are_shuffled_once(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "a b c a b c a b d")] * 12, "lang string, text string")
    monkeypatch.setattr("catchlens.llm.collocations.stored", lambda df, name: df)
    plan = phrase_counts(docs)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((w0[^)]*)", plan)
    assert {tuple(re.findall(r"w\d", x)) for x in dealt} == {("w0", "w1"), ("w0",)}


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
