"""Export jobs: write report answers as JSON for the web client and return what was written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.operators import export
from catchlens.plans import reports
from catchlens.plans.geometry import TWO_REGIONS


def _out(spark: SparkSession, source_dir: str, name: str, out_dir: str | None) -> str:
    from catchlens.session import source_tag, work_path

    return out_dir or work_path(spark, "exports", source_tag(source_dir), name)


def write_lines(df: DataFrame, path: str) -> DataFrame:
    """Write the ``json`` column as text lines (replacing earlier output) and read them back."""
    df.select("json").write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "json")


def write_countries(countries: DataFrame, path: str) -> DataFrame:
    """Write country totals as JSON lines, one object per country."""
    return write_lines(export.country_records(countries), path)


def country_json_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the country totals as JSON lines, one object per country."""
    return write_countries(reports.catch_by_country(spark, source_dir), _out(spark, source_dir, "country_json", out_dir))


def _write_document(items: DataFrame, path: str, opening: str, closing: str, between: str = "") -> None:
    """Write items as one JSON text, spread over part files that are joined in the order of their names.

    ``items`` has ``part`` (from 0), ``position`` and ``json``; it is sorted by
    both. ``between`` separates two parts.
    """
    marks = [(-1, 0, opening), (0, 1 << 30, between), (9, 0, closing)]
    marks = items.sparkSession.createDataFrame(marks, "part int, position int, json string")
    firsts = items.groupBy("part").agg(F.min("position").alias("first"))
    comma = F.when(F.col("position") > F.col("first"), ",").otherwise("")
    lines = items.join(firsts, "part").select("part", "position", F.concat(comma, "json").alias("json"))
    lines.unionByName(marks).orderBy("part", "position").select("json").write.mode("overwrite").text(path)


def _written_once(df: DataFrame) -> DataFrame:
    """``df`` computed once, for writing it and returning it."""
    return df.checkpoint(eager=True)


def write_cells(cells: DataFrame, path: str, colour: bool) -> DataFrame:
    """Write the cells of each year, the largest catch first, as one document keyed by year text; return ``year, json``."""
    per_year = _written_once(export.cells_by_year(cells, colour))
    entry = F.concat(F.lit('"'), F.col("year").cast("string"), F.lit('":'), F.col("json"))
    _write_document(per_year.select(F.lit(0).alias("part"), F.col("year").alias("position"), entry.alias("json")), path, "{", "}")
    return per_year


def heatmap_json_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, regions: Sequence[str] | None = None
) -> DataFrame:
    """Write the heat map as one JSON document: each year's cells, the largest catch first."""
    heat = reports.catch_heatmap(spark, source_dir, regions=regions)
    path = _out(spark, source_dir, "heatmap_in_regions_json" if regions else "heatmap_json", out_dir)
    return write_cells(heat, path, colour=True)


def heatmap_json_in_regions_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the heat map of two drawn regions as one JSON document."""
    return heatmap_json_export(spark, source_dir, out_dir, TWO_REGIONS)


def located_cells_json_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the located catch of each year's cells as one JSON document, the largest catch first."""
    cells = reports.cell_catch_by_year(spark, source_dir)
    return write_cells(cells, _out(spark, source_dir, "located_cells_json", out_dir), colour=False)


def species_lists_json_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lists of both species pickers, each as one JSON array in the order shown.

    Returns ``list`` ('catch' or 'grid'), ``position`` from 1 and ``json``.
    """
    found = []
    pickers = {
        "catch": (reports.species_with_catch(spark, source_dir), ["name", "id"]),
        "grid": (reports.species_in_grid(spark, source_dir), ["name", "scientific_name"]),
    }
    for name, (species, order) in pickers.items():
        place = F.row_number().over(Window.orderBy(*(F.col(c).asc_nulls_last() for c in order)))  # a row for each species
        fields = {c: F.col(c).cast("string") for c in species.columns}
        listed = species.select(F.lit(name).alias("list"), place.alias("position"), F.to_json(F.struct(*(v.alias(c) for c, v in fields.items()))).alias("json"))
        listed = _written_once(listed)
        path = _out(spark, source_dir, f"species_{name}_json", f"{out_dir}/{name}" if out_dir else None)
        _write_document(listed.select(F.lit(0).alias("part"), "position", "json"), path, "[", "]")
        found.append(listed)
    return found[0].unionByName(found[1])


def write_chart(series: DataFrame, cells: DataFrame, path: str) -> DataFrame:
    """Write the two-part answer of a chart as one JSON pair: the series by year first, the cells second."""
    series = export.wide_series_records(series)
    fields = {"polygons": "polygon", "freq": "freq", "color": "color"}
    cells = export.json_records(cells, {name: F.col(column) for name, column in fields.items() if column in cells.columns})
    years = series.select(F.lit(0).alias("part"), F.get_json_object("json", "$.SeasonYear").cast("int").alias("position"), "json")
    place = F.row_number().over(Window.orderBy("json"))  # a row for each map cell
    both = _written_once(years.unionByName(cells.select(F.lit(1).alias("part"), place.alias("position"), "json")))
    _write_document(both, path, "[[", "]]", "],[")
    named = F.when(F.col("part") == 0, "series").otherwise("cells")
    return both.orderBy("part", "position").select(named.alias("part"), "json")


def series_and_cells_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the located species series in wide form and the record counts of the cells."""
    series, cells = reports.species_series(spark, source_dir), reports.cell_record_counts(spark, source_dir)
    return write_chart(series, cells, _out(spark, source_dir, "series_and_cells", out_dir))


def grid_series_and_cells_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the grid species series in wide form and the coloured cells."""
    series, cells = reports.grid_species_series(spark, source_dir), reports.cell_density_classes(spark, source_dir)
    return write_chart(series, cells, _out(spark, source_dir, "grid_series_and_cells", out_dir))
