"""Geometry jobs over the stored area geometries and the region-limited reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.functions.wkt import bounding_box, parse_wkt, point_count
from catchlens.operators import heatmap, spatial
from catchlens.operators.records import DEFAULT_END, DEFAULT_START
from catchlens.plans import reports
from catchlens.sources.tables import Warehouse, read_table

# Two drawn regions of the atlas map: a box across the equator and a triangle.
TWO_REGIONS = (
    "-30 -10,-30 10,10 10,10 -10,-30 -10",
    "40 0,60 0,40 20,40 0",
)
# A drawn box with a hole in it (shell first, then the hole).
REGION_WITH_HOLE = "-100 -20,-100 20,-60 20,-60 -20,-100 -20),(-90 -10,-90 10,-70 10,-70 -10,-90 -10"
# The regions compared side by side by the per-region report.
COMPARED_REGIONS = (*TWO_REGIONS, REGION_WITH_HOLE)


def _areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "areas_with_geom")


def cell_geometry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored area geometry parsed into parts, rings and points."""
    shaped = _areas(spark, source_dir).select("id_area", parse_wkt(F.col("geom")).alias("shape"))
    return shaped.select("id_area", "shape", point_count(F.col("shape")).alias("n_points"))


def cell_bounding_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Axis-aligned bounding box of every stored area geometry."""
    shaped = _areas(spark, source_dir).select("id_area", parse_wkt(F.col("geom")).alias("shape"))
    return shaped.select("id_area", *bounding_box(F.col("shape")))


def valid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored area geometry flagged valid or not by the OGC polygon rules."""
    return spatial.validity(_areas(spark, source_dir), "id_area", "geom")


def region_filter(spark: SparkSession, source_dir: str, regions: Sequence[str] = TWO_REGIONS) -> DataFrame:
    """Stored areas whose geometry is valid and meets at least one drawn region."""
    return spatial.region_filter(_areas(spark, source_dir), regions)


def geometry_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas whose geometry is missing, unlisted, NULL, empty or invalid."""
    area = read_table(spark, source_dir, "area").select("id_area").where(F.col("id_area").isNotNull())
    geoms = _areas(spark, source_dir)
    missing = area.join(geoms, "id_area", "left_anti").select("id_area", F.lit("missing").alias("issue"))
    unlisted = geoms.join(area, "id_area", "left_anti").select("id_area", F.lit("unlisted").alias("issue"))
    shapes = spatial.shape_table(geoms, "id_area", "geom")
    valid = spatial.validity_of(shapes)
    flagged = shapes.join(valid, "gid").join(
        geoms.select(F.col("id_area").alias("gid"), "geom"), "gid"
    )
    is_empty = F.col("shape").isNotNull() & (F.size("shape") == 0)
    per_geom = flagged.select(
        F.col("gid").alias("id_area"),
        F.when(F.col("geom").isNull(), "null")
        .when(is_empty, "empty")
        .when(~F.col("is_valid"), "invalid")
        .alias("issue"),
    ).where(F.col("issue").isNotNull())
    return missing.unionByName(unlisted).unionByName(per_geom)


def catch_by_region(
    spark: SparkSession, source_dir: str, regions: Sequence[str] = COMPARED_REGIONS
) -> DataFrame:
    """Located catch and records per drawn region and year; a record counts in each region it meets."""
    wh = Warehouse(spark, source_dir)
    from catchlens.operators.records import filtered_records

    kept = filtered_records(wh)
    hits = spatial.cells_meeting_regions(wh.dim("areas_with_geom"), "id_area", "geom", regions)
    return (
        kept.join(hits, "id_area")
        .groupBy(F.col("region_id").cast("int").alias("region_id"), "year")
        .agg(F.sum("catch_weight").alias("catch_weight"), F.count(F.lit(1)).alias("n_records"))
    )


# ---------------------------------------------------------------- region-limited reports


def species_series_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located species series over 1946-2014 for facts whose cell meets either of two regions."""
    return reports.species_series(spark, source_dir, regions=TWO_REGIONS)


def cell_record_counts_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located records per cell for cells meeting either of two regions."""
    return reports.cell_record_counts(spark, source_dir, regions=TWO_REGIONS)


def cell_catch_by_year_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located catch per year and cell for cells meeting a region with a hole."""
    return reports.cell_catch_by_year(spark, source_dir, regions=(REGION_WITH_HOLE,))


def catch_heatmap_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid heat map for 1980-2000 limited to cells meeting either of two regions."""
    return reports.catch_heatmap(spark, source_dir, 1980, 2000, regions=TWO_REGIONS)


def grid_species_series_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid species series over 1946-2014 for cells meeting one region."""
    return reports.grid_species_series(spark, source_dir, regions=TWO_REGIONS[:1])


def cell_density_classes_in_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid record counts and density colours for cells meeting either of two regions."""
    return reports.cell_density_classes(spark, source_dir, regions=TWO_REGIONS)


# ---------------------------------------------------------------- hotspots


def hotspot_patches(
    spark: SparkSession,
    source_dir: str,
    min_color: int = 25,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Per year, group the hottest heat-map cells into patches of touching cells.

    Touching is a geometric relation between cell texts that does not depend
    on the year, so it is computed once over the distinct hot cells; the
    per-year link graph is then the touching pairs whose both ends are hot in
    that year, and patches are its connected components.
    """
    from catchlens.operators.graph import connected_components

    rows = heatmap.grid_records(Warehouse(spark, source_dir).grid_catches, start, end)
    heat = heatmap.heatmap(rows)
    hot = heat.where(F.col("color") >= min_color).select("year", "polygon", F.xxhash64("polygon").alias("node"))
    hot = hot.checkpoint(eager=True)
    cells = hot.select("polygon").distinct()
    shapes = spatial.shape_table(cells, "polygon", "polygon").where(F.col("shape").isNotNull())
    left = shapes.select("gid", "shape")
    touching = spatial.meeting_pairs(left, left).where(F.col("gid") < F.col("rid"))
    links = (
        touching.join(hot.select("year", F.col("polygon").alias("gid")), "gid")
        .join(hot.select("year", F.col("polygon").alias("rid")), ["year", "rid"])
        .select("year", F.xxhash64("gid").alias("src"), F.xxhash64("rid").alias("dst"))
    )
    labels = connected_components(hot.select("year", "node"), links, group_col="year")
    cells = hot.join(labels, ["year", "node"])
    patches = cells.groupBy("year", "label").agg(F.min("polygon").alias("patch"), F.count(F.lit(1)).alias("patch_cells"))
    return cells.join(patches, ["year", "label"]).select("year", "polygon", "patch", "patch_cells")
