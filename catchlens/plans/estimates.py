"""Estimates that combine located catch with the nominal totals.

Located declarations say where and when fish was caught but miss part of the
catch; nominal totals are complete but mostly give a whole year and a large
area. Both estimates keep the nominal totals and take only proportions from
the located catch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.operators.records import TONNES_UNITS
from catchlens.plans.reports import warehouse
from catchlens.sources.tables import Warehouse, clean_measure

STRATUM = ("year", "flag", "species")


def _tonnes(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Positive tonnes of known year, flag and species: ``year``, ``month``, ``flag``, ``species``, ``id_area``, ``weight``."""
    tonnes = facts.where(F.col("id_catchunit").isin(list(TONNES_UNITS)) & (F.col("v_catch") > 0)).where(clean_measure("v_catch") > 0)
    return (
        tonnes.join(wh.dim("time_dim").where("year IS NOT NULL"), "id_time")
        .join(wh.dim("flag_labels").withColumnRenamed("id_flag", "id_flag_standard"), "id_flag_standard")
        .join(wh.dim("species").withColumnRenamed("id_species", "id_species_standard"), "id_species_standard")
        .select(
            "year",
            "month",
            F.col("codesource_flag").alias("flag"),
            F.col("codesource_species").alias("species"),
            "id_area",
            F.col("v_catch").alias("weight"),
        )
    )


def raise_catch_to_nominal(spark: SparkSession, source_dir: str | Warehouse) -> DataFrame:
    """Located catch per year, species and cell, scaled to the nominal totals.

    Within a year, flag and species all cells are scaled alike, so that they
    add up to the nominal total, be it higher or lower. Catch without a
    nominal total stays as it is, and totals without any located catch go to
    a NULL cell.

    Returns ``year``, ``species`` (code), ``polygon``, ``located_weight`` and
    ``raised_weight``, summed over flags.
    """
    wh = warehouse(spark, source_dir)
    # A hash stands for a cell's text, which may be long, until everything is summed.
    areas = wh.dim("areas_with_geom").where("geom IS NOT NULL").withColumn("cell", F.xxhash64("geom"))
    located = _tonnes(wh, wh.catches).join(areas.select("id_area", "cell"), "id_area")
    located = located.groupBy(*STRATUM, "cell").agg(F.sum("weight").alias("weight"))
    nominal = _tonnes(wh, wh.total_catches).groupBy(*STRATUM).agg(F.sum("weight").alias("nominal"))
    strata = located.groupBy(*STRATUM).agg(F.sum("weight").alias("located")).join(nominal, list(STRATUM), "full")
    factor = F.coalesce(F.col("nominal") / F.col("located"), F.lit(1.0))
    raised = located.join(strata.where("located IS NOT NULL"), list(STRATUM)).select(
        "year", "species", "cell", "weight", (F.col("weight") * factor).alias("raised")
    )
    nowhere = strata.where("located IS NULL").select(
        "year", "species", F.lit(None).cast("long").alias("cell"), F.lit(0.0).alias("weight"), F.col("nominal").alias("raised")
    )
    summed = raised.unionByName(nowhere).groupBy("year", "species", "cell")
    summed = summed.agg(F.sum("weight").alias("located_weight"), F.sum("raised").alias("raised_weight"))
    texts = areas.select("cell", F.col("geom").alias("polygon")).distinct()
    return summed.join(texts, "cell", "left").select("year", "species", "polygon", "located_weight", "raised_weight")


def _season(located: DataFrame, *by: str) -> DataFrame:
    """The share of every month in the located catch of each group, as a list of at most twelve."""
    months = located.where("month IS NOT NULL").groupBy(*by, "month").agg(F.sum("weight").alias("weight"))
    entries = F.collect_list(F.struct("month", "weight"))
    total = F.sum("weight")
    shares = months.groupBy(*by).agg(entries.alias("entries"), total.alias("total"))
    share = lambda entry: F.struct(entry["month"].alias("month"), (entry["weight"] / F.col("total")).alias("share"))
    return shares.select(*by, F.transform("entries", share).alias("_".join(["season", *by])))


def monthly_nominal_catch(spark: SparkSession, source_dir: str | Warehouse) -> DataFrame:
    """Nominal catch per year, flag, species and month, whole-year totals spread over the months.

    Totals without a month follow the season of the located catch of their
    flag and species over all years; where there is none, of the species
    alone; failing that they stay under a NULL month.

    Returns ``year``, ``flag``, ``species`` (codes), ``month``,
    ``monthly_weight`` (declared for the month) and ``shared_weight``.
    """
    wh = warehouse(spark, source_dir)
    nominal = _tonnes(wh, wh.total_catches).groupBy(*STRATUM, "month").agg(F.sum("weight").alias("weight"))
    located = _tonnes(wh, wh.catches).groupBy("flag", "species", "month").agg(F.sum("weight").alias("weight"))
    yearly = nominal.where("month IS NULL").drop("month")
    yearly = yearly.join(_season(located, "flag", "species"), ["flag", "species"], "left").join(_season(located, "species"), "species", "left")
    unknown = F.array(F.struct(F.lit(None).cast("int").alias("month"), F.lit(1.0).alias("share")))
    shared = yearly.select(*STRATUM, "weight", F.explode(F.coalesce("season_flag_species", "season_species", unknown)).alias("part"))
    shared = shared.select(*STRATUM, "part.month", F.lit(0.0).alias("monthly"), (F.col("weight") * F.col("part.share")).alias("shared"))
    monthly = nominal.where("month IS NOT NULL").select(*STRATUM, "month", F.col("weight").alias("monthly"), F.lit(0.0).alias("shared"))
    both = monthly.unionByName(shared).groupBy("year", "flag", "species", "month")
    return both.agg(F.sum("monthly").alias("monthly_weight"), F.sum("shared").alias("shared_weight"))
