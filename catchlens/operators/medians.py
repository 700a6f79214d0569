"""Exact medians of groups that may be far too large to sort.

Counting narrows the search: first by sixteenths of an octave, then by a
millionth, and only the values of the part with the middle one by themselves.
Every count is combined map-side, so no task ever holds a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlens.sources.tables import checked_broadcast


def with_equal_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of ``table`` where all keys agree, a NULL key being equal to NULL."""
    renamed = table.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(renamed, same).drop(*(f"_{key}" for key in keys))


def group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of a positive column for every combination of keys, as ``median``.

    With an even number of rows it is the mean of the middle two. NULL keys
    form groups of their own; values that are NULL, NaN or not above zero are
    left out. ``rows`` is read three times.
    """
    rows = rows.select(*keys, F.col(value).alias("value")).where((F.col("value") > 0) & ~F.isnan("value"))
    octaves = F.log2("value")
    # Each step splits the parts of the one before and keeps their order.
    steps = (F.floor(octaves * 2**4), F.floor(octaves * 2**20), F.col("value"))
    middle = None
    for step, before in zip(steps, (None, *steps), strict=False):
        if middle is None:
            counted = rows.groupBy(*keys, step.alias("part")).agg(F.count(F.lit(1)).alias("n"))
            counted = counted.withColumn("total", F.sum("n").over(Window.partitionBy(*keys))).withColumn("below", F.lit(0).cast("long"))
            within = Window.partitionBy(*keys)
        else:
            small = checked_broadcast(middle.withColumnRenamed("part", "outer"), middle.count())
            inside = with_equal_keys(rows.withColumn("outer", before), small, [*keys, "outer"])
            counted = inside.groupBy(*keys, "total", "below", step.alias("part")).agg(F.count(F.lit(1)).alias("n"))
            within = Window.partitionBy(*keys, "below")
        smaller = F.sum("n").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        placed = counted.withColumn("below", F.col("below") + F.coalesce(smaller, F.lit(0)))
        # The middle two rows have the numbers (total + 1) / 2 and total / 2 + 1, rounded down.
        has_middle = F.expr("below < total div 2 + 1 AND below + n >= (total + 1) div 2")
        middle = placed.where(has_middle).select(*keys, "part", "total", "below").checkpoint(eager=True)
    return middle.groupBy(*keys).agg(((F.min("part") + F.max("part")) / 2).alias("median"))
