"""Finds passwords, keys and tokens in texts.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Looser wordings around a credential are common in prose too, so what follows
them counts only if it would take too many guesses to be an ordinary word.
Without a colon or equals sign in between, joined words, numbers and web
addresses are taken for prose as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.llm.guessing import guesses, reads_as_prose

KINDS = ("assign", "access", "hex", "guess")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]+")
# What follows a keyword is only looked at, since it may be the next keyword.
CONTEXT = re.compile(
    r"""\b(?:password|passwd|passphrase|passcode|pwd|credentials?|bearer|secret|token|api[ _-]?key|private[ _-]?key)"""
    r"""(?=["']?(\x20*[:=]\x20*|\x20+is:?\x20+|\x20+)["']?([^\s"'<>。，、；：！？]{8}))""",
    re.IGNORECASE | re.ASCII,
)
# Values that withstand this power of ten of guesses are secrets: more than two words, or eight random characters.
STRONG = 10.1
# A text without any of these holds nothing that the patterns above could find.
_ANY = r"(?i)passw|passphrase|passcode|pwd|credential|bearer|secret|token|api[ _-]?key|private[ _-]?key|akia|[0-9a-f]{24}"

# All that a credential can hold, up to a blank or quote.
VALUE = re.compile(r"""[^\s"'<>。，、；：！？]+""", re.ASCII)

REDACTED = "[secret]"


def _value_end(text: str, start: int) -> int:
    """Where the credential at ``start`` ends, without the punctuation of the sentence around it."""
    return start + len(VALUE.match(text, start)[0].rstrip(".,;:!?)"))


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets, in order of start, then of kind."""
    assigned = [m for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found = [(*m.span(), "assign") for m in assigned]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEXADECIMAL.finditer(text) if len(m[0]) >= 24]
    # The patterns stop at the first sign that they don't know; the rest of such a value is as secret.
    at = 0
    for match in assigned:
        if match.end() > at and (end := _value_end(text, match.start(2))) > match.end():
            found.append((match.start(2), end, "guess"))
            at = end
    known = sorted(found)
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, b, _ in known), max)]
    at = end = 0
    for match in CONTEXT.finditer(text):
        start = match.start(2)
        if start < at:  # inside the value found last
            continue
        if start >= end:  # else it ends with the value before
            end = _value_end(text, start)
        if end - start < 8 or end <= ends[bisect_right(starts, start)]:
            continue
        value, marked = text[start:end], bool(set(match[1]) & {":", "="})
        if guesses(value, STRONG) >= STRONG and (marked or not reads_as_prose(value)):
            found.append((start, end, "guess"))
            at = end
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _suspects(column: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int, str]]]]:
    """Row, text and spans of every text of a column that holds secrets."""
    rows = pc.indices_nonzero(pc.match_substring_regex(column, _ANY).fill_null(False))
    for row, text in zip(rows.to_pylist(), column.take(rows).to_pylist(), strict=True):
        if spans := secret_spans(text):
            yield row, text, spans


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row and its ``secrets``: kind, start and end in characters, end excluded.

    Null and empty texts have none. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            secrets: list[list[dict]] = [[] for _ in range(len(batch))]
            for row, _, spans in _suspects(batch["text"]):
                secrets[row] = [{"kind": name, "start": start, "end": end} for start, end, name in spans]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "secrets": pa.array(secrets, kind)})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all else stays."""
    place = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed = {}
            for row, text, spans in _suspects(batch.column(place)):
                parts, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        parts += [text[at:start], REDACTED]
                    at = max(at, end)
                changed[row] = "".join([*parts, text[at:]])
            if changed:
                mask = pa.array([row in changed for row in range(len(batch))])
                texts = pc.replace_with_mask(batch.column(place), mask, pa.array(changed.values(), batch.column(place).type))
                batch = batch.set_column(place, "text", texts)
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, a digest of those, and all spans."""
    found = with_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = written(F.filter("secrets", lambda x: x["kind"] != "guess"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
