"""The atlas's 30-step square-root colour scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_COLOURS = 30


def colour_class(value: Column, lo: Column, hi: Column, n_colours: int = N_COLOURS) -> Column:
    """Map ``value`` onto 1..n_colours on a square-root scale from ``lo`` to ``hi``.

    The smallest value of the group gets 1 and the largest ``n_colours``; the
    class is rounded half to even. The order of operations is kept fixed so
    that ties at .5 fall the same way everywhere:
    a = (1 - n) / (sqrt(lo) - sqrt(hi)), b = n - a * sqrt(hi),
    class = round_half_even(a * sqrt(value) + b). NULL when lo equals hi, or
    differs from it so little that their roots are equal.
    """
    a = F.try_divide(F.lit(float(1 - n_colours)), F.sqrt(lo) - F.sqrt(hi))
    b = F.lit(float(n_colours)) - a * F.sqrt(hi)
    scaled = a * F.sqrt(value) + b
    return F.when(lo != hi, F.bround(scaled, 0).cast("int"))
