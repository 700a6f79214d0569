"""Declarations that are too heavy to be true, such as kilograms entered as tonnes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.operators.medians import group_medians, with_equal_keys
from catchlens.operators.records import GEAR_ATLAS, TONNES_UNITS
from catchlens.plans.reports import warehouse
from catchlens.sources.tables import Warehouse, checked_broadcast

# How many times the usual weight makes a declaration suspicious.
TIMES_USUAL = 1000.0


def suspicious_declarations(spark: SparkSession, source_dir: str | Warehouse, times_usual: float = TIMES_USUAL) -> DataFrame:
    """Catch facts far heavier than the median of their species and gear.

    Returns each fact's own columns, its ``year`` (NULL where the period is
    unknown), the ``median_weight`` it was held against, and
    ``area_year_share``, its part of all tonnes of its area and year. Facts
    declared twice are listed twice.
    """
    wh = warehouse(spark, source_dir)
    tonnes = F.col("id_catchunit").isin(list(TONNES_UNITS)) & (F.col("v_catch") > 0) & ~F.isnan("v_catch")
    facts = wh.catches.where(tonnes)
    kind = ["id_species_standard", GEAR_ATLAS]
    medians = group_medians(facts, kind, "v_catch").withColumnRenamed("median", "median_weight").checkpoint(eager=True)
    heavy = with_equal_keys(facts, checked_broadcast(medians, medians.count()), kind)
    heavy = heavy.where(F.col("v_catch") > times_usual * F.col("median_weight"))

    years = wh.dim("time_dim").where("id_time IS NOT NULL").select("id_time", "year")
    # By period first: many facts share one, and a year is only looked up for their sums.
    sums = facts.groupBy("id_area", "id_time").agg(F.sum("v_catch").alias("weight")).join(years, "id_time", "left")
    sums = sums.groupBy("id_area", "year").agg(F.sum("weight").alias("area_weight"))
    found = with_equal_keys(heavy.join(years, "id_time", "left"), sums, ["id_area", "year"])
    share = F.col("v_catch") / F.col("area_weight")
    return found.select(*facts.columns, "year", "median_weight", F.least(share, F.lit(1.0)).alias("area_year_share"))
