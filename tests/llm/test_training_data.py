"""Each operator against a plain computation on small rows, odd ones included. All texts and keys are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from catchlens.llm.benchmark_leaks import leaks
from catchlens.llm.chats import rendered
from catchlens.llm.configurations import configurations, fractional
from catchlens.llm.fingerprints import fingerprinted_edits
from catchlens.llm.guessing import guesses
from catchlens.llm.near_duplicates import near_duplicate_groups
from catchlens.llm.packing import packed, sequences, token_pieces
from catchlens.llm.passages import without_repeated_passages
from catchlens.llm.quality import scored
from catchlens.llm.rolling import slices
from catchlens.llm.secrets import secret_spans, with_secrets, without_secrets
from catchlens.llm.substrings import without_repeated_strings
from catchlens.llm.suffixes import sorted_suffixes
from catchlens.llm.token_files import read_tokens, write_tokens
from catchlens.llm.tokens import Encoder, encoded

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, chunk string, part int, length int"  # the last three clash with inner names


def _texts() -> list[str | None]:
    """Null, empty, short, repeated, periodic and near-copied texts of made-up words."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    write = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = write(120), write(45)
    near = []
    for _ in range(12):
        changed = base.split(" ")
        for _ in range(rng.choice([1, 2, 4, 6])):
            changed[rng.randrange(len(changed))] = "Changed"
        near.append(" ".join(changed))
    odd = [None, "", " \n\t ", "one", "one", "two  words", "a " * 150, "ab" * 300, write(3000)]
    return [*odd, base, base, base.upper(), *near, *(f"{write(30)} {passage}\n{write(20)}" for _ in range(6)), passage]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x", 1, None) for i, text in enumerate(_texts())], SCHEMA)


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Deal even the few texts of the tests into several chunks and parts."""
    monkeypatch.setattr("catchlens.llm.repeats.CHUNK_BYTES", 9_000)
    monkeypatch.setattr("catchlens.llm.repeats.PART_BYTES", 12_000)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _covered(items: list, length: int) -> list[list[bool]]:
    seen = Counter(tuple(x[i : i + length]) for x in items for i in range(len(x) - length + 1))
    out = []
    for x in items:
        hit = [False] * len(x)
        for i in range(len(x) - length + 1):
            if seen[tuple(x[i : i + length])] > 1:
                hit[i : i + length] = [True] * length
        out.append(hit)
    return out


def test_repeated_passages(docs):
    words = [WORD.findall(x or "") for x in _texts()]
    for row in without_repeated_passages(docs).collect():
        own, hit = words[row.doc_id], _covered(words, 35)[row.doc_id]
        kept = " ".join(w for w, gone in zip(own, hit, strict=True) if not gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), sum(hit), kept)


def test_repeated_strings(docs):
    raw = [(x or "").encode() for x in _texts()]
    covered = _covered(raw, 200)
    for row in without_repeated_strings(docs).collect():
        own, hit = raw[row.doc_id], covered[row.doc_id]
        runs = sum(now and not before for now, before in zip(hit, [False, *hit], strict=False))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), sum(hit), runs)
        assert row.kept == bytes(b for b, gone in zip(own, hit, strict=True) if not gone)


def test_a_common_string_in_many_surroundings(spark, monkeypatch):
    """One string of 150 bytes stands in many texts, and is repeated at 200 bytes in some of them only."""
    monkeypatch.setattr("catchlens.llm.substrings.SORTED", 700)
    rng = random.Random(8)
    write = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common, longer = write(150), write(60)
    raw = [f"{write(90)}{common}{longer[: rng.choice([0, 20, 49, 50, 60])]}{write(90)}".encode() for _ in range(80)]
    docs = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(raw)], "doc_id long, text string")
    covered = _covered(raw, 200)
    for row in without_repeated_strings(docs).collect():
        assert row.kept == bytes(b for b, gone in zip(raw[row.doc_id], covered[row.doc_id], strict=True) if not gone)


def test_suffixes_are_sorted_and_equal_ones_marked():
    rng = np.random.default_rng(0)
    data = np.frombuffer(bytes(rng.integers(97, 99, 60, dtype=np.uint8)) * 9 + b"ab" * 90, np.uint8)
    starts, same = sorted_suffixes(data, np.arange(len(data) - 63), 64)
    found = [data[i : i + 64].tobytes() for i in starts]
    assert found == sorted(found)
    assert same.tolist() == [False, *(a == b for a, b in zip(found, found[1:], strict=False))]


def test_near_duplicates(docs):
    lower = {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    texts = [WORD.findall((x or "").translate(lower)) for x in _texts()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_token_files_round_trip(spark, docs, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    write_tokens(docs, str(tmp_path / "ids"), tokenizer_file, end_id=0)
    encode, before = Tokenizer.from_file(tokenizer_file).encode, 0
    for row in read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*encode(_texts()[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (before, len(ids), ids)
        before += len(ids)


def test_ids_equal_the_tokenizers_own_around_blanks_and_stops(tokenizer_file):
    from tokenizers import Tokenizer

    rng, whole = random.Random(4), Tokenizer.from_file(tokenizer_file)
    signs = [*"  \n\n\t\r\x0b\x1c\x85\xa0\u2003aBé1'.,:!?)", "'s", "23", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(5000)]
    for part, ids, first in encoded(pa.array(texts), tokenizer_file, end_id=0):
        for k in range(len(part)):
            own = whole.encode(texts[part.first + k], add_special_tokens=False).ids
            assert ids[first[k] : first[k + 1]].tolist() == [*own, 0]


def test_ids_with_little_room_to_remember_pieces(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("catchlens.llm.tokens.PLACES", 4)
    monkeypatch.setattr("catchlens.llm.tokens.REMEMBERED", 500)
    rng, whole, own = random.Random(8), Tokenizer.from_file(tokenizer_file), Encoder(tokenizer_file)
    for _ in range(20):
        texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(30))) for _ in range(10)]
        for part in slices(pa.array(texts)):
            ids, first = own.encode(part)
            assert [ids[a:b].tolist() for a, b in pairwise(first)] == [whole.encode(x, add_special_tokens=False).ids for x in texts]
        assert len(own.hashes) == 16 and own.held < 1500


def test_packing_leaves_pieces_in_their_tasks(spark, docs, tokenizer_file):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many pieces
    try:
        plan = packed(token_pieces(docs, tokenizer_file))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_packing_keeps_every_token(docs, tokenizer_file):
    pieces = token_pieces(docs, tokenizer_file, capacity=256)
    rows = packed(pieces, 256)
    whole = {r.sequence_id: r for r in sequences(rows).collect()}
    for row in rows.collect():
        ids = whole[row.sequence_id].ids
        assert ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
    assert all(len(r.ids) == 4 * r.length <= 4 * 256 for r in whole.values())
    assert len(whole) <= -(-sum(r.length for r in whole.values()) // 256) + 1


def test_the_pipeline_ends_in_token_ids(spark, docs, tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_file))
    encode, found = Tokenizer.from_file(tokenizer_file).encode, {}
    for row in corpus_pipeline.pack(spark, docs, "").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length == sum(x.length for x in row.pieces) <= 1024
        found |= {(x.doc_id, x.start): ids[x.offset : x.offset + x.length] for x in row.pieces}
    for i, text in enumerate(_texts()):
        own = [x for key in sorted(found) if key[0] == i for x in found[key]]
        assert own == [*encode(text or "", add_special_tokens=False).ids, 2]


def test_configurations_use_every_piece_once():
    counts = np.bincount(np.random.default_rng(1).integers(1, 65, 5000), minlength=65)
    used, total = configurations(counts), np.zeros(65, dtype=int)
    for configuration, times in used.items():
        assert sum(length * n for length, n in configuration) <= 64
        for length, n in configuration:
            total[length] += n * times
    assert (total == counts).all()
    assert sum(used.values()) <= 1.005 * (counts @ np.arange(65)) / 64 + 1


def test_configurations_suit_a_few_frequent_lengths():
    counts = np.zeros(1025, dtype=int)
    counts[[600, 424, 256, 168]] = 1200
    # 600 + 424, 4 * 256 and 6 * 168 fill 1,200, 300 and 200 sequences.
    assert configurations(counts).total() <= 1.005 * 1700


def test_sequences_come_from_the_linear_program(monkeypatch):
    counts = np.bincount(np.random.default_rng(2).integers(1, 65, 50_000), minlength=65)
    cover = fractional(counts)
    assert sum(cover.values()) <= 1.02 * (counts @ np.arange(65)) / 64
    placed = []
    monkeypatch.setattr("catchlens.llm.configurations.best_fit", lambda left: placed.append(left.sum()) or Counter())
    assert set(configurations(counts)) <= set(cover) and placed[0] < 0.1 * counts.sum()


def test_leaks_are_found_in_long_documents(spark):
    rng = random.Random(5)
    write = lambda n: " ".join(f"v{rng.randrange(5000)}" for _ in range(n))
    items = [write(n) for n in (6, 20, 59)]
    texts = [f"{write(4000)} {items[1]} {write(500)}", items[0].upper(), write(900), None, "", f"{items[2][:60]} {write(50)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (7, None), (None, "x")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, tests).collect()} == {(0, 1), (1, 0)}


def test_secrets_are_found_and_redacted(spark):
    key = "AKIA" + "Q7" * 8  # made up for the test, like all values here
    texts = [f"use {key} now", 'api_key = "abc123"', "token: abc", "the password is kX9#vQ2!mZ7r ok", "the password is important here", None, ""]
    kinds = [["access"], ["assign"], [], ["guess"], [], [], []]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    assert [[s.kind for s in r.secrets] for r in with_secrets(docs).orderBy("doc_id").collect()] == kinds
    clean = [r.text for r in without_secrets(docs).orderBy("doc_id").collect()]
    assert clean == ["use [secret] now", '[secret]"', texts[2], "the password is [secret] ok", *texts[4:]]
    assert guesses("password123") < guesses("kX9#vQ2!mZ7r")
    assert secret_spans("é " + "0123456789abcdef" * 2) == [(2, 34, "hex")]


def test_long_credentials_are_found_to_their_end():
    value = "".join(random.Random(6).choices("abcXYZ0123456789+/", k=800))  # made up for the test
    assert secret_spans(f"Authorization: Bearer {value} end") == [(22, 822, "guess")]


def test_credentials_are_redacted_beyond_the_first_symbol(spark):
    texts = ["password: Xk9abc$Qm2!zT ok", "password=abc123$ ok", "password: abcdef1. Then"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in without_secrets(docs).orderBy("doc_id").collect()]
    assert clean == ["[secret] ok", "[secret] ok", "[secret] Then"]
    assert secret_spans(texts[0]) == [(0, 16, "assign"), (10, 23, "guess")]


def test_random_values_of_every_form_are_found():
    for value in ("qzkwvjxrmtpbhdgn", "xK9$mQ2v"):  # made up for the test
        assert secret_spans(f"the passphrase is {value} ok") == [(18, 18 + len(value), "guess")]
    for word in ("important", "REQUIRED", "unvollständig", "verification", "BasicAuth"):
        assert secret_spans(f"the passphrase is {word} ok") == []


def test_prose_is_left_alone():
    ordinary = "self-portrait well-known https://example.com/docs/intro state-of-the-art 19th-century case-sensitive (un)successful and/or-gate"
    for word in ordinary.split():
        assert secret_spans(f"the secret {word} of the artist; a token is {word}, too") == []
    kept = "correct-horse-battery-staple"  # made up for the test, as are the values below
    assert secret_spans(f"the passphrase is {kept}.") == [(18, 18 + len(kept), "guess")]
    rng = random.Random(8)
    values = ["".join(rng.choices("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!$%-", k=rng.randrange(10, 30))) for _ in range(1000)]
    assert sum(bool(secret_spans(f"the password is {value} ok")) for value in values) >= 990


def test_a_keyword_does_not_hide_the_next_one():
    text = "the secret password is Xy$9!kQz7 ok"  # made up for the test
    assert secret_spans(text) == [(23, 32, "guess")]


def test_fingerprints_follow_edits(docs):
    rows = {r.doc_id: r for r in fingerprinted_edits(docs).collect()}
    assert rows[9].fingerprint == rows[10].fingerprint
    assert rows[9].near_next == 1 and rows[0].near_next == 1 and rows[2].near_next == 0
    assert 0.1 < rows[8].near_edited < 1
    assert rows[3].n_chars == 3 and len(rows) == len(_texts())


def test_only_maximal_conversations_are_rendered(spark):
    turns = lambda conv, *said: [(conv, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(said)]
    rows = [*turns(1, "a"), *turns(2, "a", "b"), *turns(3, "a", "b", "c"), *turns(4, "a", "x"), *turns(5, "a", "x"), *turns(5, "a", "x"), (None, 0, "user", "z"), (6, 0, None, None)]
    found = {r.conv_id: r for r in rendered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: (r.n_turns, r.n_logs) for k, r in found.items()} == {3: (3, 1), 4: (2, 2), 6: (1, 1)}
    assert found[4].text == "<|user|>\na<|end|>\n<|assistant|>\nx<|end|>"


def test_quality_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    labels = read("labels")
    rows = scored(read("documents"), labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_without_labels_all_documents_are_kept(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == len(_texts())


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        without_repeated_passages(none),
        without_repeated_strings(none),
        near_duplicate_groups(none),
        packed(token_pieces(none, tokenizer_file)),
        leaks(none, items),
        with_secrets(none),
        fingerprinted_edits(none),
        scored(none, labels),
    ):
        assert result.count() == 0
