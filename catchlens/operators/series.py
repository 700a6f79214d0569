"""Zero-filled annual species series, their wide form and the top-species ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlens.functions.labels import tonnes_label, truncated_tonnes


def zero_filled_series(
    records: DataFrame,
    start: int,
    end: int,
    name_col: str = "scientific_name",
    weight_col: str = "catch_weight",
) -> DataFrame:
    """One row per (year in start..end, species present), weight 0 where none.

    Totals per (year, name) are aggregated first, with a map-side combine, so
    a hot species costs one partial row per task. Each species then gathers
    its yearly totals into a map, whose size is bounded by the year span, not
    by the number of facts, and the year spine is generated from it with
    ``sequence``: no join and no second pass over the totals.
    """
    if start > end:
        return records.sparkSession.createDataFrame(
            [], "year int, scientific_name string, catch_weight double"
        )
    kept = records.where(F.col(name_col).isNotNull())
    totals = kept.groupBy(F.col("year"), F.col(name_col).alias("scientific_name")).agg(
        F.sum(weight_col).alias("total")
    )
    in_range = F.when(F.col("year").between(int(start), int(end)), F.struct("year", "total"))
    per_name = totals.groupBy("scientific_name").agg(
        F.map_from_entries(F.filter(F.collect_list(in_range), lambda e: e.isNotNull())).alias("by_year")
    )
    spine = per_name.select(
        "scientific_name", "by_year", F.explode(F.sequence(F.lit(int(start)), F.lit(int(end)))).alias("year")
    )
    return spine.select(
        F.col("year").cast("int").alias("year"),
        "scientific_name",
        F.coalesce(F.element_at("by_year", F.col("year")), F.lit(0.0)).alias("catch_weight"),
    )


def top_species_per_year(series: DataFrame, n: int = 11) -> DataFrame:
    """Per year, the ``n`` species with the largest whole-tonne catch.

    Ties go by scientific name in binary order. The window is per year, and
    Spark plans the rank limit as a group limit that runs before the shuffle.
    """
    ranked = series.select(
        "year", "scientific_name", truncated_tonnes(F.col("catch_weight")).alias("tonnes")
    ).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("year").orderBy(F.desc("tonnes"), F.asc("scientific_name"))),
    )
    return ranked.where(F.col("rank") <= n).select(
        "year", F.col("rank").cast("int").alias("rank"), "scientific_name", "tonnes"
    )


def top_species_labels(top: DataFrame) -> DataFrame:
    """Tooltip text ``name:tonnes`` for each ranked species."""
    return top.select("year", "rank", tonnes_label(F.col("scientific_name"), F.col("tonnes")).alias("label"))


def wide_series(series: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per year and one column per scientific name.

    Without ``names`` the pivot values are the sorted distinct names, which
    costs one extra job; pass them when known.
    """
    if names is None:
        names = [
            r[0]
            for r in series.select("scientific_name").distinct().orderBy("scientific_name").collect()
        ]
    return series.groupBy("year").pivot("scientific_name", list(names)).agg(F.first("catch_weight"))


def species_share_by_year(series: DataFrame) -> DataFrame:
    """Each species' share of its year's total; NULL when the year's total is 0.

    The year totals are a separate aggregation joined back on the year, so no
    task has to hold a whole year of the series.
    """
    year_totals = series.groupBy("year").agg(F.sum("catch_weight").alias("year_total"))
    return series.join(year_totals, "year").select(
        "year",
        "scientific_name",
        "catch_weight",
        F.when(F.col("year_total") != 0, F.col("catch_weight") / F.col("year_total")).alias("share"),
    )


def linear_trend(series: DataFrame) -> DataFrame:
    """Least-squares line ``catch_weight = intercept + slope * year`` per species."""
    x = F.col("year").cast("double")
    y = F.col("catch_weight")
    stats = series.groupBy("scientific_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("mean_catch"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.count(F.when(y > 0, True)).alias("years_with_catch"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return stats.select(
        "scientific_name",
        slope.alias("slope"),
        (F.col("mean_catch") - slope * F.col("mx")).alias("intercept"),
        "mean_catch",
        F.col("years_with_catch").cast("long").alias("years_with_catch"),
    )
