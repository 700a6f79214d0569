"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation follows a small grammar: perhaps a system turn, then user
and assistant in pairs. What a turn's role and fault allow makes it a symbol,
and weighted interval parsing finds the cheapest edits that turn the symbols
into a sentence of the grammar. In its Chomsky normal form the grammar has one
nonterminal for each way to get from one state to another, so a span is either
one edited turn or two neighbouring spans that meet in a state. Such a grammar
derives every span through any split, so one split a span is enough, and spans
are combined bottom-up while their length doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# States: nothing said, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
# What may be said in which state, and the state after it.
SAID = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ENDS = (0, 3)

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Turns parsed at once and remembered: most conversations repeat a few patterns.
BLOCK = 8

# The best (cost, edits) for every pair of states; None where no edits lead from one to the other.
Cells = tuple[tuple[tuple[int, str] | None, ...], ...]


def _joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together. At equal cost, edits that come first in ASCII win."""
    best = lambda p, q: min(
        ((a[0] + b[0], a[1] + b[1]) for r in STATES if (a := left[p][r]) and (b := right[r][q])), default=None
    )
    return tuple(tuple(best(p, q) for q in STATES) for p in STATES)


def _inserted() -> Cells:
    """The cells of an empty span: turns may be inserted anywhere, as many as it takes."""
    cells = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        for (p, r), (cost, edits) in list(cells.items()):
            for role in "ua":
                if r in SAID[role]:
                    q = SAID[role][r]
                    cells[p, q] = min(cells.get((p, q), (99, "")), (cost + INSERT, edits + "I"))
    return tuple(tuple(cells.get((p, q)) for q in STATES) for p in STATES)


INSERTED = _inserted()


@lru_cache(maxsize=64)
def _edited(symbol: str) -> Cells:
    """The cells of one turn. Its symbol is its role's initial, a capital if cut off, and ``-`` if it must go."""
    late = CUT_OFF if symbol.isupper() else 0
    ways: dict[tuple[int, int], list[tuple[int, str]]] = {(p, p): [(DELETE, "D")] for p in STATES}
    if symbol != "-":
        for role, steps in SAID.items():
            for p, q in steps.items():
                if role == symbol.lower():
                    ways.setdefault((p, q), []).append((late, "K"))
                if role != "s":
                    ways.setdefault((p, q), []).append((late + RELABEL, "R"))
    alone = tuple(tuple(min(ways[p, q]) if (p, q) in ways else None for q in STATES) for p in STATES)
    return _joined(_joined(INSERTED, alone), INSERTED)


def _combined(spans: list[Cells]) -> Cells:
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=100_000)
def _block(symbols: str) -> Cells:
    return _combined([_edited(symbol) for symbol in symbols])


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of making ``symbols`` a sound conversation, and the edits in order.

    Edits are ``K`` (keep), ``R`` (give another role), ``D`` (delete) and
    ``I`` (insert). Of equally cheap ones the first in ASCII order is taken.
    """
    if not symbols:
        return 0, ""
    cells = _combined([_block(symbols[i : i + BLOCK]) for i in range(0, len(symbols), BLOCK)])
    return min(cells[0][end] for end in ENDS if cells[0][end])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns follow each other; a long one costs a byte for each turn."""
    own, symbols = None, []

    def found(names: list, texts: list[str]) -> pa.RecordBatch:
        costs, edits = zip(*map(cheapest_edits, texts), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, kind), pa.array(costs, pa.int64()), pa.array(edits, pa.string())], ["conv_id", "cost", "audit"]
        )

    for batch in batches:
        kind, ids = batch["conv_id"].type, batch["conv_id"].to_pylist()
        text = "".join(batch["symbol"].to_pylist())
        first = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)] if ids else []
        names, texts = [], []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if symbols and ids[a] != own:
                names.append(own)
                texts.append("".join(symbols))
                symbols = []
            own = ids[a]
            symbols.append(text[a:b])
        if names:
            yield found(names, texts)
    if symbols:
        yield found([own], ["".join(symbols)])


def _last_sign(text: Column) -> Column:
    """The last character that isn't a space or a control character from tab to carriage return; empty if none."""
    return F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))


def checked_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation (from 1) and its first fault.

    A turn is ``blank``, a ``duplicate`` of an earlier one with its role and
    text, or ``truncated``: its last visible character ends no sentence. Turns
    are ordered by ``turn``, nulls first, then role and text. Null roles and
    texts count as one space. Rows without ``conv_id`` are left out.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``place`` and ``fault``.
    """
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", text("role"), text("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # The first window's key also serves the second, so the turns are shuffled once.
    turns = turns.repartition("conv_id").withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = _last_sign(F.col("text"))
    fault = F.when(last == "", "blank").when(F.col("_again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return turns.withColumn("_again", earlier).withColumn("fault", fault).drop("_again")


def repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``checked_turns``, and the cheapest edits that mend it.

    Keeping a turn is free, a new role costs 2, deleting a turn 3 and
    inserting an empty one 2; a truncated turn that stays costs 1 more. Blank
    and duplicate turns must go. What is left starts with at most one system
    turn and goes on with user and assistant in turns; it may be empty.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and the
    last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (turns that can't
    follow the one before), ``cost`` and ``audit``, the edits' initials.
    """
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    seen = turns.withColumn("_illegal", ~pair.isin("su", "ua", "au"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = seen.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(F.lit(x))).alias(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if("_illegal").alias("illegal"),
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    )
    symbols = turns.select("conv_id", "place", symbol.alias("symbol")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    edits = symbols.mapInArrow(_parsed, f"conv_id {dict(turns.dtypes)['conv_id']}, cost long, audit string")
    return faults.join(edits, "conv_id")


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the mended conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``turns`` comes from ``checked_turns`` and ``edits`` from ``repairs``.
    Inserted turns have an empty text. Conversations of which nothing is left
    have no rows.
    """
    steps = edits.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    order = Window.partitionBy("conv_id").orderBy("step")
    taken = F.count_if(F.col("edit") != "I").over(order)
    steps = steps.withColumn("place", F.when(F.col("edit") != "I", taken))
    said = steps.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").where("edit <> 'D'")
    number = F.row_number().over(order) - 1
    # Only a kept first turn can be the system's; from there on the roles alternate.
    opened = F.max(F.when((F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(Window.partitionBy("conv_id"))
    role = F.when((F.col("_number") - F.col("_opened")) % 2 == 0, "user").otherwise("assistant")
    return said.withColumn("_number", number).withColumn("_opened", opened).select(
        "conv_id",
        F.col("_number").alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
