"""Grid summary reports: the heat map, cell densities and their colour scales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlens.functions.colour import colour_class
from catchlens.sources.tables import clean_measure

DEFAULT_START = 1946
DEFAULT_END = 2014


def grid_records(
    grid: DataFrame,
    start: int | None = DEFAULT_START,
    end: int | None = DEFAULT_END,
    scientific_names: Sequence[str] | None = None,
    positive_only: bool = True,
) -> DataFrame:
    """Grid rows in the report shape, with the report filters applied.

    ``year`` bounds and the name list are plain column predicates, so they reach
    the Parquet scan (and prune year partitions of a partitioned lake table).
    """
    if positive_only:
        grid = grid.where(F.col("value") > 0.0)
    rows = grid.select(
        "year",
        "month",
        F.col("geom").alias("polygon"),
        "gear",
        "flag",
        F.col("species").alias("species_code"),
        F.col("species_scientific_name").alias("scientific_name"),
        clean_measure("value").alias("catch_weight"),
    )
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("year") >= int(start))
    if end is not None:
        cond = cond & (F.col("year") <= int(end))
    if scientific_names:
        cond = cond & F.col("scientific_name").isin(list(scientific_names))
    if positive_only:
        cond = cond & (F.col("catch_weight") > 0.0)
    return rows.where(cond)


def year_extent(cells: DataFrame, value_col: str = "catch_weight") -> DataFrame:
    """Smallest and largest cell value and the cell count per year."""
    return cells.groupBy("year").agg(
        F.min(value_col).alias("lo"), F.max(value_col).alias("hi"), F.count(F.lit(1)).alias("n_cells")
    )


def heatmap(records: DataFrame) -> DataFrame:
    """Catch per (year, cell) with a colour class scaled within each year.

    The per-year extent is a second, tiny aggregation joined back on the year,
    so cells are never funnelled into one task per year.
    """
    cells = (
        records.where(F.col("polygon").isNotNull())
        .groupBy("year", "polygon")
        .agg(F.sum("catch_weight").alias("catch_weight"))
    )
    extent = year_extent(cells)
    return cells.join(extent, "year").select(
        "year",
        "polygon",
        "catch_weight",
        colour_class(F.col("catch_weight"), F.col("lo"), F.col("hi")).alias("color"),
    )


def density_classes(records: DataFrame) -> DataFrame:
    """Rows per cell with a colour class scaled over all cells.

    The global extent is one scalar subquery: Spark evaluates it once and
    ships two numbers to the tasks.
    """
    cells = records.groupBy("polygon").agg(F.count(F.lit(1)).alias("freq"))
    extent = cells.select(F.struct(F.min("freq").alias("lo"), F.max("freq").alias("hi"))).scalar()
    return cells.select(
        "polygon", "freq", colour_class(F.col("freq"), extent.getField("lo"), extent.getField("hi")).alias("color")
    )


def density_extent(cells: DataFrame) -> DataFrame:
    """Global smallest and largest record count per cell; no row for no cells."""
    return cells.agg(
        F.min("freq").alias("min_freq"), F.max("freq").alias("max_freq"), F.count(F.lit(1)).alias("n_cells")
    ).where(F.col("n_cells") > 0)


def top_cells_per_year(heat: DataFrame, n: int = 10) -> DataFrame:
    """Per year, the ``n`` cells with the largest catch, ties by WKT text."""
    w = Window.partitionBy("year").orderBy(F.desc("catch_weight"), F.asc("polygon"))
    ranked = heat.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "year", F.col("rank").cast("int").alias("rank"), "polygon", "catch_weight", "color"
    )


def years_with_catch(records: DataFrame) -> DataFrame:
    """Years holding at least one positive catch on a known cell, with their row counts."""
    return (
        records.where(F.col("polygon").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def cell_species_richness(records: DataFrame) -> DataFrame:
    """Distinct species names and codes per (year, cell), with the cell's catch."""
    code = F.when(F.col("species_code") != "", F.col("species_code"))
    return (
        records.where(F.col("polygon").isNotNull())
        .groupBy("year", "polygon")
        .agg(
            F.countDistinct("scientific_name").alias("n_species"),
            F.countDistinct(code).alias("n_codes"),
            F.sum("catch_weight").alias("catch_weight"),
        )
    )


def species_in_grid(grid: DataFrame) -> DataFrame:
    """Distinct (code, scientific name) pairs of the grid summary, blank codes excluded."""
    return (
        grid.where(F.col("species").isNotNull() & (F.col("species") != ""))
        .select("species", "species_scientific_name")
        .distinct()
        .select(
            F.col("species").alias("name"),
            F.col("species_scientific_name").alias("scientific_name"),
            F.col("species_scientific_name").alias("id"),
        )
    )
