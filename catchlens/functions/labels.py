"""Text labels of catch records and chart tooltips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_label(left: Column, right: Column, sep: str = " - ") -> Column:
    """``left || sep || right``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(left.cast("string"), F.lit(sep), right)


def tonnes_label(name: Column, tonnes: Column) -> Column:
    """Tooltip entry ``name:tonnes`` with the tonnes as a plain base-10 integer."""
    return F.concat(name, F.lit(":"), tonnes.cast("long").cast("string"))


# Decimal places a summed weight is rounded to before truncation. Weights are
# declared to the kilogram (three decimals), so anything past the sixth is
# floating-point noise from the order of summation, which would otherwise
# turn an exact 1418 into 1417 on one cluster and 1418 on another.
TONNES_ROUNDING_PLACES = 6


def truncated_tonnes(weight: Column) -> Column:
    """A weight truncated toward zero to whole tonnes (after removing summation noise)."""
    w = F.bround(weight, TONNES_ROUNDING_PLACES)
    return F.when(w >= 0, F.floor(w)).otherwise(F.ceil(w)).cast("long")
