"""How many guesses it takes to find a password that was made up the way people do.

A value is split into words, dates, repeated characters, keyboard walks and
rest, such that the guesses for all parts multiply to the least number.
Random keys have no cheap split; prose and placeholders do.
"""

from __future__ import annotations

import re
from itertools import pairwise
from math import log10

# Words that passwords and placeholders are made of, most common first.
COMMON_WORDS = (
    "password pass admin user test example changeme secret login welcome letmein master hello root guest default "
    "your here token value string none null true false enter placeholder sample dummy demo hidden redacted love "
    "monkey dragon sunshine princess football baseball shadow superman michael summer winter spring autumn monday"
).split()
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST = max(map(len, COMMON_WORDS))

KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {row[i : i + 2][::way] for row in KEYBOARD_ROWS for i in range(len(row) - 1) for way in (1, -1)}

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?\d\d?[-/.]?\d\d?)?|\d\d?[-/.]\d\d?[-/.](?:19|20)?\d\d", re.ASCII)
_WORD = re.compile(r"[^\W\d_][^\W\d_A-Z]{2,}|[A-Z]{3,}")
_LONGEST_WORD = 24

# The letters that follow each letter from a to z in at least one of 1,000 English, German, French or Spanish words.
_FOLLOWERS = (
    "abcdefghiklmnoprstuvwy aeilorsu acehiklorstu abdehilnorstuwy abcdefghiklmnopqrstuvwxyz aefilorstuy abeghilnorstuw "
    "abceghiklmnoprstuvwz abcdefghiklmnopqrstvwxz aeou aehilosu acdeilmostuvy abeimopsu abcdefghiklmnopqrstuvwyz "
    "abcdefghiklmnoprstuvwy aefhiloprstuy u abcdefghiklmnoprstuvwyz abcdeghiklmnopqrstuwy abceghilmnoprstuvwyz "
    "abcdefghiklmnoprstvwx aeio aehinors aceiopt abehilnoprstw aeiu"
).split()
_PAIRS = {chr(97 + i) + letter for i, letters in enumerate(_FOLLOWERS) for letter in letters}

# Powers of ten: any word of a language, any day of two centuries, one more character by brute force.
ANY_WORD, ANY_DATE, ONE_CHARACTER = 5.0, 4.9, 1.3


def _is_word(letters: str) -> bool:
    """Whether ``letters`` follow each other as they do in words; not judged beyond the letters from a to z."""
    if not letters.isascii():
        return True
    odd = sum(a + b not in _PAIRS for a, b in pairwise(letters.lower()))
    return len(letters) <= _LONGEST_WORD and (odd < 2 or 8 * odd <= len(letters))


# A word in one of the usual cases, or a short number with its ending, as in 19th.
_TOKEN = re.compile(r"([^\W\d_][^\W\d_A-Z]*|[A-Z]+)|\d{1,4}[a-z]{0,2}")
_SIGNS = re.compile(r"[\W_]+")
_ADDRESS = re.compile(r"https?://|www\.", re.IGNORECASE)


def reads_as_prose(value: str) -> bool:
    """Whether ``value`` is an address or a compound such as well-known: only words and short numbers, with signs between.

    Four longer words or more are a passphrase, unless they make up an address.
    """
    tokens = [_TOKEN.fullmatch(token) for token in _SIGNS.split(value) if token]
    if not all(token and (not token[1] or _is_word(token[1])) for token in tokens):
        return False
    return bool(_ADDRESS.match(value)) or sum(len(token[1] or "") >= 3 for token in tokens) < 4


def guesses(value: str, enough: float = float("inf")) -> float:
    """The power of ten of the guesses that ``value`` withstands; 0 for an empty one.

    Once it is certain to reach ``enough``, a number from there on is returned
    without a look at the rest.
    """
    n, lower = len(value), value.lower()
    if len(lower) != n:
        lower = value
    parts: list[list[tuple[int, float]]] = [[] for _ in range(n)]  # by start: end and cost
    for pattern, cost in ((_DATE, ANY_DATE), (_WORD, ANY_WORD)):
        for match in pattern.finditer(value):
            if pattern is _DATE or _is_word(match[0]):
                parts[match.start()].append((match.end(), cost))
    for alike, cost in ((lambda i: lower[i] == lower[i - 1], 1.0), (lambda i: lower[i - 1 : i + 1] in _STEPS, 1.7)):
        start = 0
        for i in range(1, n + 1):
            if i == n or not alike(i):
                if i - start >= 3:
                    parts[start].append((i, cost + log10(i - start)))
                start = i
    best, reach = [0.0] + [float("inf")] * n, 0
    for start in range(n):
        # Every split passes one of the ends from here to the furthest one reached.
        if start % 64 == 63 and reach - start < 64 and (least := min(best[start : reach + 1])) >= enough:
            return least
        for end in range(start + 3, min(n, start + _LONGEST) + 1):
            if rank := _RANKS.get(lower[start:end]):
                capitals = value[start:end] != lower[start:end]
                parts[start].append((end, log10(rank + 1) + 0.3 * capitals))
        for end, cost in [(start + 1, ONE_CHARACTER), *parts[start]]:
            best[end], reach = min(best[end], best[start] + cost), max(reach, end)
    return best[n]
