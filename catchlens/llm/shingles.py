"""Word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    The optimizer may copy an expression to every place that refers to it,
    even into a function that runs for each element of an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: str) -> Column:
    """The hashes of all runs of five words of the column ``text``, in order.

    Words are runs of characters other than white space, in lower case. With
    fewer words, all of them are the only shingle; null and blank texts have
    none.
    """
    clean = F.trim(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", " " * 5))
    some = F.filter(F.split(clean, " "), lambda word: word != "")
    last = lambda words: F.greatest(F.size(words) - SHINGLE, F.lit(0))
    run = lambda words: lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE)))
    hashes = lambda words: F.transform(F.sequence(F.lit(0), last(words)), run(words))
    return F.when(clean == "", F.array().cast("array<long>")).otherwise(bound(some, hashes))
