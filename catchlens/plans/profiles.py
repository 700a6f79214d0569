"""Species profiles: when, where, by whom and with which gear each species is caught."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.functions.colour import colour_class
from catchlens.operators import records
from catchlens.plans.exports import write_lines
from catchlens.plans.reports import warehouse
from catchlens.sources.tables import Warehouse

# Section of a profile and the record column that it groups by.
SECTIONS = {"year": "year", "month": "month", "country": "country", "gear": "gear", "cell": "id_area"}


def profile_entries(wh: Warehouse) -> DataFrame:
    """Catch of every species per year, month, country, gear and cell, in one pass over the facts.

    Returns ``scientific_name``, ``section``, ``entry`` (text; NULL for records
    without a value), ``n_records``, ``catch_weight``, its ``share`` of the
    species' catch and, for known cells, a ``color`` scaled over the species.
    """
    rows = records.filtered_records(wh).where("scientific_name IS NOT NULL")
    columns = list(SECTIONS.values())
    grouped = rows.groupingSets([["scientific_name", column] for column in columns], "scientific_name", *columns)
    section, entry = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, column in SECTIONS.items():
        section = F.when(F.grouping(column) == 0, name).otherwise(section)
        entry = F.coalesce(F.col(column).cast("string"), entry)  # all columns but the section's are NULL
    summed = grouped.agg(section.alias("section"), F.count(F.lit(1)).alias("n_records"), F.sum("catch_weight").alias("catch_weight"))
    summed = summed.select("scientific_name", "section", entry.alias("entry"), "id_area", "n_records", "catch_weight")

    # Several areas may have one shape.
    areas = wh.dim("areas_with_geom").select("id_area", "geom")
    cells = summed.where("section = 'cell'").join(areas, "id_area").groupBy("scientific_name", "section", F.col("geom").alias("entry"))
    cells = cells.agg(F.sum("n_records").alias("n_records"), F.sum("catch_weight").alias("catch_weight"))
    entries = summed.where("section <> 'cell'").drop("id_area").unionByName(cells)

    weight = F.col("catch_weight")
    cell_weight = F.when((F.col("section") == "cell") & F.col("entry").isNotNull(), weight)
    whole = Window.partitionBy("scientific_name", "section")  # no more rows than there are years, countries or cells
    colour = colour_class(cell_weight, F.min(cell_weight).over(whole), F.max(cell_weight).over(whole))
    return entries.select("*", (weight / F.sum(weight).over(whole)).alias("share"), colour.alias("color"))


def profile_documents(entries: DataFrame) -> DataFrame:
    """One JSON object per species with its name and five lists, the largest catch first, as ``json``."""
    fields = ["entry", "n_records", "catch_weight", "share", "color"]
    keyed = F.struct((-F.col("catch_weight")).alias("k"), *fields)
    lists = [F.sort_array(F.collect_list(F.when(F.col("section") == name, keyed))).alias(name) for name in SECTIONS]
    shown = lambda name: F.transform(name, lambda item: F.struct(*(item[field].alias(field) for field in fields))).alias(name)
    profile = F.struct("scientific_name", *(shown(name) for name in SECTIONS))
    return entries.groupBy("scientific_name").agg(*lists).select(F.to_json(profile).alias("json"))


def species_profiles(spark: SparkSession, source_dir: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Write the profile of every species as one JSON line each; return the entries of all profiles."""
    from catchlens.session import source_tag, work_path

    wh = warehouse(spark, source_dir)
    entries = profile_entries(wh).checkpoint(eager=True)
    write_lines(profile_documents(entries), out_dir or work_path(spark, "exports", source_tag(wh.source_dir), "species_profiles"))
    return entries
