"""JSON shapes the web client reads: flat records, year-keyed cell lists, the series/cells pair.

Every document is built with Spark's own JSON functions inside the tasks;
nothing is gathered on the driver. Numbers keep full double precision unless
a rounding is asked for; NULL fields are left out, as ``to_json`` does by
default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """One JSON object per row, from named field expressions (NULL fields omitted)."""
    return df.select(F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()])).alias("json"))


def country_records(countries: DataFrame) -> DataFrame:
    """Country totals as ``{"Country": ..., "CatchWeightT": ...}``, weights rounded half-even to 4 places."""
    return json_records(
        countries,
        {"Country": F.col("country"), "CatchWeightT": F.bround(F.col("catch_weight"), 4)},
    )


def cells_by_year(heat: DataFrame, colour: bool = True) -> DataFrame:
    """One row per year: ``year, json`` with the year's cells as an ordered JSON array.

    Cells are ordered by catch descending, then cell text ascending, by
    sorting structs whose first field is the negated weight. A year's list is
    bounded by the number of map cells, not by the number of facts.
    """
    keyed = F.struct(
        (-F.col("catch_weight")).alias("k"),
        F.col("polygon").alias("Polygon"),
        F.col("catch_weight").alias("CatchWeightT"),
        *([F.col("color")] if colour else []),
    )
    shown = ["Polygon", "CatchWeightT", *(["color"] if colour else [])]
    per_year = heat.groupBy("year").agg(F.sort_array(F.collect_list(keyed)).alias("cells"))
    return per_year.select(
        "year",
        F.to_json(F.transform("cells", lambda c: F.struct(*(c[name].alias(name) for name in shown)))).alias("json"),
    )


def wide_series_records(series: DataFrame) -> DataFrame:
    """One JSON object per year: ``"SeasonYear"`` (text) and one key per scientific name."""
    per_year = series.groupBy("year").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("scientific_name", "catch_weight")))).alias("m")
    )
    body = F.expr("substring(m, 2)")
    return per_year.select(
        "year",
        F.when(F.col("m") == "{}", F.concat(F.lit('{"SeasonYear":"'), F.col("year").cast("string"), F.lit('"}')))
        .otherwise(F.concat(F.lit('{"SeasonYear":"'), F.col("year").cast("string"), F.lit('",'), body))
        .alias("json"),
    )
