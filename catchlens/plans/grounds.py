"""Where fishing moved: reports that read a few years out of the landed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.operators import records
from catchlens.sources import lake
from catchlens.sources.tables import Warehouse

BEFORE = (2005, 2009)
AFTER = (2010, 2014)


def ground_shares(wh: Warehouse, before: tuple[int, int] = BEFORE, after: tuple[int, int] = AFTER) -> DataFrame:
    """Each species' catch per cell in two periods (years inclusive), and its share of the species' catch.

    Returns ``scientific_name``, ``polygon``, ``weight_before``,
    ``weight_after``, ``share_before`` and ``share_after``; a share is NULL
    where the species has no catch in the period.
    """
    kept = [records.filtered_records(wh, *years).withColumn("late", F.lit(years is after)) for years in (before, after)]
    weight = lambda late: F.sum(F.when(F.col("late") == late, F.col("catch_weight")).otherwise(0.0))
    rows = kept[0].unionByName(kept[1]).where("scientific_name IS NOT NULL")
    by_area = rows.groupBy("scientific_name", "id_area").agg(weight(False).alias("before"), weight(True).alias("after"))
    cells = wh.dim("areas_with_geom").where("geom IS NOT NULL").select("id_area", F.col("geom").alias("polygon"))
    by_cell = by_area.join(cells, "id_area").groupBy("scientific_name", "polygon")
    by_cell = by_cell.agg(F.sum("before").alias("weight_before"), F.sum("after").alias("weight_after"))
    totals = by_cell.groupBy("scientific_name").agg(F.sum("weight_before").alias("_before"), F.sum("weight_after").alias("_after"))
    share = lambda part: F.when(F.col(f"_{part}") > 0, F.col(f"weight_{part}") / F.col(f"_{part}")).alias(f"share_{part}")
    return by_cell.join(totals, "scientific_name").select(
        "scientific_name", "polygon", "weight_before", "weight_after", share("before"), share("after")
    )


def fishing_ground_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the catch facts by year, then compare fishing grounds reading only the two periods' years."""
    lake.catch_facts_snapshot(spark, source_dir)
    return ground_shares(lake.LandedWarehouse(spark, source_dir))
