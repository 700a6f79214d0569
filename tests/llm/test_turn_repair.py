"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from catchlens.llm.turn_repair import checked_turns, cheapest_edits, repaired, repairs

SOUND = re.compile(r"(s?(ua)+)?")


def _every_edit(symbols: str, inserts: int):
    """All ways to edit ``symbols`` with at most ``inserts`` insertions: cost, edits and resulting roles."""
    if inserts:
        for role in "ua":
            for cost, edits, roles in _every_edit(symbols, inserts - 1):
                yield cost + 2, "I" + edits, role + roles
    if not symbols:
        yield 0, "", ""
        return
    symbol, late = symbols[0], int(symbols[0].isupper())
    for cost, edits, roles in _every_edit(symbols[1:], inserts):
        yield cost + 3, "D" + edits, roles
        if symbol != "-":
            yield cost + late, "K" + edits, symbol.lower() + roles
            for role in "ua":
                yield cost + late + 2, "R" + edits, role + roles


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    short = ["".join(x) for n in range(4) for x in itertools.product("suaA-x", repeat=n)]
    longer = ["".join(rng.choice("suaSUA-x") for _ in range(5)) for _ in range(25)]
    for symbols in [*short, *longer]:
        best = min((cost, edits) for cost, edits, roles in _every_edit(symbols, 3) if SOUND.fullmatch(roles))
        assert cheapest_edits(symbols) == best, symbols


def test_a_long_conversation_is_parsed_in_blocks():
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10001)
    assert cheapest_edits("ua" * 5000 + "-" + "ua" * 5000) == (3, "K" * 10000 + "D" + "K" * 10000)


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Which port is it?"),
        (1, 2, "assistant", "The old one."),
        (2, 0, "user", "Hello."),
        (2, 0, "user", "Hello."),
        (2, 3, "assistant", "Good morning and"),
        (3, None, None, None),
        (3, None, "user", "  \n"),
        (4, 5, "tool", "Ten."),
        (4, 6, "assistant", "It is ten."),
        (5, 1, "assistant", "First?"),
        (None, 0, "user", "Whose is this?"),
    ]
    return spark.createDataFrame([(*row, 7) for row in rows], "conv_id long, turn long, role string, text string, place int")


def test_faults_and_repairs(conversations):
    turns = checked_turns(conversations)
    found = {r.conv_id: tuple(r)[1:] for r in repairs(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "RK"),
        5: (0, 0, 0, 0, 0, 2, "IK"),
    }


def test_repaired_turns(conversations):
    turns = checked_turns(conversations)
    said = {}
    for row in repaired(turns, repairs(turns)).orderBy("conv_id", "turn").collect():
        assert row.turn == len(said.setdefault(row.conv_id, []))
        said[row.conv_id].append((row.role, row.text))
    assert said == {
        1: [("system", "Be brief."), ("user", "Which port is it?"), ("assistant", "The old one.")],
        2: [("user", "Hello."), ("assistant", "Good morning and")],
        4: [("user", "Ten."), ("assistant", "It is ten.")],
        5: [("user", ""), ("assistant", "First?")],
    }


def test_no_conversations(spark, conversations):
    turns = checked_turns(conversations.limit(0))
    edits = repairs(turns)
    assert edits.count() == 0 and repaired(turns, edits).count() == 0
