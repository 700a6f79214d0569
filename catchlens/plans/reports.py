"""The atlas reports as jobs over a warehouse export folder.

Each job takes a session and the folder holding the exported tables and
returns a lazy DataFrame; nothing runs until the caller acts on it. In place
of the folder it takes a ``Warehouse``, such as one of landed tables. Report
parameters (years, species, regions) are keyword arguments with the atlas's
defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.operators import aggregates, heatmap, records, series
from catchlens.operators.records import DEFAULT_END, DEFAULT_START, GEAR_ATLAS, GEAR_STANDARD
from catchlens.sources.tables import Warehouse


def warehouse(spark: SparkSession, source_dir: str | Warehouse) -> Warehouse:
    """The tables of a source folder; a warehouse stands for itself."""
    return source_dir if isinstance(source_dir, Warehouse) else Warehouse(spark, source_dir)


# ---------------------------------------------------------------- star records


def catch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled catch records on the standard gear key, no filter."""
    return records.catch_records(warehouse(spark, source_dir), gear_key=GEAR_STANDARD)


def catch_records_with_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled catch records on the atlas gear key, with each fact's cell WKT."""
    return records.catch_records(warehouse(spark, source_dir), gear_key=GEAR_ATLAS, with_cells=True)


def _kept_records(
    wh: Warehouse,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Filtered records still carrying ``id_area`` for id-keyed cell work."""
    from catchlens.operators.spatial import keep_facts_in_regions

    kept = records.filtered_records(wh, start, end, species_codes)
    if regions:
        kept = keep_facts_in_regions(kept, wh.dim("areas_with_geom"), regions)
    return kept


def filtered_records(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Catch records with cells kept by the report filters (and regions, when given)."""
    kept = _kept_records(warehouse(spark, source_dir), start, end, species_codes, regions)
    return kept.select(*records.record_columns(with_cells=True))


# ---------------------------------------------------------------- country report


def _country_records(
    spark: SparkSession, source_dir: str, start: int, end: int, species_codes: Sequence[str] | None
) -> DataFrame:
    wh = warehouse(spark, source_dir)
    facts = wh.facts_between("catches", start, end)
    recs = records.catch_records(wh, facts, gear_key=GEAR_STANDARD, keep=("id_catchunit",))
    return recs.where(records.report_filter(start, end, species_codes, positive_only=False))


def catch_by_country(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Total declared catch per country name; zero and negative weights count."""
    return aggregates.catch_by_country(_country_records(spark, source_dir, start, end, species_codes))


def catch_by_country_year(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Total declared catch per year and country name."""
    return aggregates.catch_by_country_year(_country_records(spark, source_dir, start, end, species_codes))


# Species codes of the country report for chosen species (1990-2005).
COUNTRY_REPORT_SPECIES = ("EVS", "CUR", "drq")


def catch_by_country_for_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country totals for three chosen species codes over 1990-2005."""
    return catch_by_country(spark, source_dir, 1990, 2005, COUNTRY_REPORT_SPECIES)


# ---------------------------------------------------------------- species pickers


def species_with_catch(spark: SparkSession, source_dir: str, end: int = DEFAULT_END) -> DataFrame:
    """Code and scientific name of every species with a positive tonnes total catch up to ``end``."""
    wh = warehouse(spark, source_dir)
    caught = wh.facts_between("total_catches", None, end).where("v_catch > 0")  # reaches the scan; NaN passes and is sorted out below
    recs = records.catch_records(wh, facts=caught, gear_key=GEAR_ATLAS, keep=("id_catchunit",))
    kept = recs.where(records.report_filter(None, end))
    return aggregates.species_pairs(kept)


def species_in_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Species codes of the grid summary with their scientific names."""
    return heatmap.species_in_grid(warehouse(spark, source_dir).grid_catches)


# ---------------------------------------------------------------- located series and cells


def species_series(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Zero-filled annual catch per scientific name from located records."""
    kept = filtered_records(spark, source_dir, start, end, species_codes, regions)
    return series.zero_filled_series(kept, start, end)


def cell_record_counts(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Located records per map cell."""
    wh = warehouse(spark, source_dir)
    kept = _kept_records(wh, start, end, species_codes, regions)
    return aggregates.cell_record_counts(kept, wh.dim("areas_with_geom"))


def cell_catch_by_year(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Located catch per year and cell, largest first within a year."""
    wh = warehouse(spark, source_dir)
    kept = _kept_records(wh, start, end, species_codes, regions)
    cells = aggregates.cell_catch_by_year(kept, wh.dim("areas_with_geom"))
    return cells.orderBy("year", F.desc("catch_weight"), "polygon")


def top_species_per_year(spark: SparkSession, source_dir: str, n: int = 11) -> DataFrame:
    """Per year, the ``n`` species with the largest whole-tonne located catch."""
    return series.top_species_per_year(species_series(spark, source_dir), n)


def top_species_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tooltip labels ``name:tonnes`` of the top species per year."""
    return series.top_species_labels(top_species_per_year(spark, source_dir))


def species_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each species' share of its year's located catch."""
    return series.species_share_by_year(species_series(spark, source_dir))


def species_catch_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line trend of annual located catch per species."""
    return series.linear_trend(species_series(spark, source_dir))


def species_series_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The located species series with one column per scientific name."""
    return series.wide_series(species_series(spark, source_dir))


# Species codes of the 1960s series: two codes that share one scientific name,
# one ordinary code and one code with no facts.
SERIES_REPORT_SPECIES = ("EVS", "PVN", "AAX", "ZZZ")


def species_series_for_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located species series for four chosen codes over 1960-1969."""
    return species_series(spark, source_dir, 1960, 1969, SERIES_REPORT_SPECIES)


# ---------------------------------------------------------------- located breakdowns


def catch_by_ocean_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located tonnes and records per year and ocean name."""
    return aggregates.totals_by(filtered_records(spark, source_dir), "year", "ocean")


def catch_by_gear_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located tonnes and records per year and gear name."""
    return aggregates.totals_by(filtered_records(spark, source_dir), "year", "gear")


def catch_by_family_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located tonnes and records per year and taxonomic family."""
    return aggregates.totals_by(filtered_records(spark, source_dir), "year", "family")


def country_species_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located tonnes, records and active years per (country, scientific name)."""
    kept = filtered_records(spark, source_dir).where(
        F.col("country").isNotNull() & F.col("scientific_name").isNotNull()
    )
    return kept.groupBy("country", "scientific_name").agg(
        F.sum("catch_weight").alias("catch_weight"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def catch_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal profile: located tonnes per scientific name and month, with the month's share."""
    kept = filtered_records(spark, source_dir).where(
        F.col("month").isNotNull() & F.col("scientific_name").isNotNull()
    )
    by_month = kept.groupBy("scientific_name", "month").agg(F.sum("catch_weight").alias("catch_weight"))
    totals = by_month.groupBy("scientific_name").agg(F.sum("catch_weight").alias("species_total"))
    return by_month.join(totals, "scientific_name").select(
        "scientific_name",
        "month",
        "catch_weight",
        (F.col("catch_weight") / F.col("species_total")).alias("share"),
    )


def approx_weight_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of single-record weight per species.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a species holding a third of all facts is never collected
    into one task; with ``accuracy`` 10,000 the rank error is at most 0.01%.
    """
    kept = filtered_records(spark, source_dir).where(F.col("scientific_name").isNotNull())
    q = F.percentile_approx("catch_weight", [0.5, 0.9], accuracy)
    return (
        kept.groupBy("scientific_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("scientific_name", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# ---------------------------------------------------------------- grid reports


def _grid(
    spark: SparkSession,
    source_dir: str,
    start: int | None = DEFAULT_START,
    end: int | None = DEFAULT_END,
    scientific_names: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    from catchlens.operators.spatial import keep_rows_in_regions

    rows = heatmap.grid_records(warehouse(spark, source_dir).grid_catches, start, end, scientific_names)
    if regions:
        rows = keep_rows_in_regions(rows, regions)
    return rows


def catch_heatmap(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    scientific_names: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Grid catch per year and cell with a 30-step colour class scaled within each year."""
    rows = _grid(spark, source_dir, start, end, scientific_names, regions)
    return heatmap.heatmap(rows).orderBy("year", F.desc("catch_weight"), "polygon")


# Scientific names of the heat map for chosen species; matched exactly.
HEATMAP_REPORT_NAMES = ("Thunnoïdes méridionalis", "Migouus plebulouis")


def catch_heatmap_for_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat map over 1946-2014 for two chosen scientific names."""
    return catch_heatmap(spark, source_dir, scientific_names=HEATMAP_REPORT_NAMES)


def grid_species_series(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    scientific_names: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Zero-filled annual grid catch per scientific name."""
    rows = _grid(spark, source_dir, start, end, scientific_names, regions)
    return series.zero_filled_series(rows, start, end)


# Scientific names of the 2000-2023 grid series: two with catch, one with none.
GRID_SERIES_REPORT_NAMES = ("Grizeus siopaea", "Migouus plebulouis", "Nonexistus nullus")


def grid_species_series_for_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid species series for three chosen names over 2000-2023."""
    return grid_species_series(spark, source_dir, 2000, 2023, GRID_SERIES_REPORT_NAMES)


def cell_density_classes(
    spark: SparkSession,
    source_dir: str,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    scientific_names: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Grid rows per cell with a colour class scaled over all cells."""
    rows = _grid(spark, source_dir, start, end, scientific_names, regions)
    return heatmap.density_classes(rows)


def grid_top_species_per_year(spark: SparkSession, source_dir: str, n: int = 11) -> DataFrame:
    """Per year, the ``n`` species with the largest whole-tonne grid catch."""
    return series.top_species_per_year(grid_species_series(spark, source_dir), n)


def heatmap_year_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the smallest and largest heat-map cell total and the number of cells."""
    heat = catch_heatmap(spark, source_dir)
    return heatmap.year_extent(heat).select(
        "year", F.col("lo").alias("min_catch"), F.col("hi").alias("max_catch"), "n_cells"
    )


def density_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global smallest and largest record count per grid cell."""
    return heatmap.density_extent(cell_density_classes(spark, source_dir))


def years_with_catch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of 1946-2014 with positive grid catch on a known cell."""
    return heatmap.years_with_catch(_grid(spark, source_dir))


def top_cells_per_year(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Per year, the ``n`` heat-map cells with the largest grid catch."""
    return heatmap.top_cells_per_year(catch_heatmap(spark, source_dir), n)


def cell_species_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct species per grid cell and year."""
    return heatmap.cell_species_richness(_grid(spark, source_dir))


def approx_distinct_cells_per_species(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct grid cells per scientific name (HyperLogLog++, relative error ``rsd``)."""
    rows = _grid(spark, source_dir).where(
        F.col("polygon").isNotNull() & F.col("scientific_name").isNotNull()
    )
    return rows.groupBy("scientific_name").agg(
        F.approx_count_distinct("polygon", rsd).cast("double").alias("cells_estimate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def star_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly tonnes per scientific name from the star and from the grid summary, side by side."""
    wh = warehouse(spark, source_dir)
    star = (
        records.catch_records(wh, gear_key=GEAR_ATLAS, with_cells=True, keep=("id_catchunit",))
        .where(records.report_filter(None, None))
        .where(F.col("year").isNotNull() & F.col("scientific_name").isNotNull())
        .groupBy("year", "scientific_name")
        .agg(F.sum("catch_weight").alias("star_weight"))
    )
    grid = (
        heatmap.grid_records(wh.grid_catches, None, None)
        .where(F.col("year").isNotNull() & F.col("scientific_name").isNotNull())
        .groupBy("year", "scientific_name")
        .agg(F.sum("catch_weight").alias("grid_weight"))
    )
    both = star.join(grid, ["year", "scientific_name"], "full_outer")
    star_w = F.coalesce(F.col("star_weight"), F.lit(0.0))
    grid_w = F.coalesce(F.col("grid_weight"), F.lit(0.0))
    return both.select(
        "year",
        "scientific_name",
        star_w.alias("star_weight"),
        grid_w.alias("grid_weight"),
        (star_w - grid_w).alias("difference"),
    )


# Species codes of the cell report for chosen species; one of them has no catch.
CELL_REPORT_SPECIES = ("EVS", "PVN", "AAX", "ZZZ")


def cell_catch_by_year_for_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located catch per year and cell for chosen species codes over 1990-2005."""
    return cell_catch_by_year(spark, source_dir, 1990, 2005, CELL_REPORT_SPECIES)
