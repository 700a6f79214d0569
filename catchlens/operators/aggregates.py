"""Grouped totals shared by the country, cell and species reports.

All of them are plain hash aggregations: Spark combines map-side before the
shuffle, so a hot key (one species holds a tenth of all facts) costs one
partial row per task rather than a straggler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_sum(column: str) -> Column:
    """Sum that is NULL as soon as one input is NULL (no NA removal)."""
    return F.when(F.count(F.lit(1)) == F.count(F.col(column)), F.sum(column))


def catch_by_country_year(records: DataFrame) -> DataFrame:
    """Catch per (year, country name); NULL countries drop, a NULL weight poisons its group."""
    return (
        records.where(F.col("country").isNotNull())
        .groupBy("year", "country")
        .agg(strict_sum("catch_weight").alias("catch_weight"))
    )


def catch_by_country(records: DataFrame) -> DataFrame:
    """Catch per country name over all years, in one aggregation of the records."""
    return (
        records.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(strict_sum("catch_weight").alias("catch_weight"))
    )


def species_pairs(records: DataFrame) -> DataFrame:
    """Distinct (species code, scientific name) pairs with neither part NULL nor empty."""
    return (
        records.where(
            F.col("species_code").isNotNull()
            & F.col("scientific_name").isNotNull()
            & (F.col("species_code") != "")
            & (F.col("scientific_name") != "")
        )
        .select(F.col("species_code").alias("id"), F.col("scientific_name").alias("name"))
        .distinct()
    )


def cell_record_counts(records: DataFrame, geoms: DataFrame | None = None) -> DataFrame:
    """Records per cell WKT; a NULL polygon forms its own group.

    With ``geoms`` (``id_area, geom``, one row per area) the records are
    counted per numeric area key first and the cell text is attached to the
    small result, so the shuffle never carries geometry text; areas sharing
    one text are then merged.
    """
    if geoms is None:
        return records.groupBy("polygon").agg(F.count(F.lit(1)).alias("freq"))
    by_area = records.groupBy("id_area").agg(F.count(F.lit(1)).alias("n"))
    return (
        by_area.join(geoms.select("id_area", F.col("geom").alias("polygon")), "id_area")
        .groupBy("polygon")
        .agg(F.sum("n").cast("long").alias("freq"))
    )


def cell_catch_by_year(records: DataFrame, geoms: DataFrame | None = None) -> DataFrame:
    """Catch per (year, cell), NULL cells dropped; ``geoms`` as in :func:`cell_record_counts`."""
    if geoms is None:
        return (
            records.where(F.col("polygon").isNotNull())
            .groupBy("year", "polygon")
            .agg(F.sum("catch_weight").alias("catch_weight"))
        )
    by_area = records.groupBy("year", "id_area").agg(F.sum("catch_weight").alias("w"))
    cells = geoms.where(F.col("geom").isNotNull()).select("id_area", F.col("geom").alias("polygon"))
    return (
        by_area.join(cells, "id_area")
        .groupBy("year", "polygon")
        .agg(F.sum("w").alias("catch_weight"))
    )


def totals_by(records: DataFrame, *keys: str) -> DataFrame:
    """Catch and record count per key combination, rows with a NULL key dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        records.where(cond)
        .groupBy(*keys)
        .agg(F.sum("catch_weight").alias("catch_weight"), F.count(F.lit(1)).alias("n_records"))
    )
