"""Typed lake tables: landing the warehouse export, and keeping the grid summary up to date.

Facts land in folders by catch year, so a report on a few years reads only
those. All tables are versioned: a job that stops midway leaves the table as
it was, and a re-run replaces it instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.session import shuffle_partitions
from catchlens.sources import schemas
from catchlens.sources.tables import Warehouse, check_every_file, checked_broadcast, clean_measure, read_table, table_path
from catchlens.sources.versions import VersionedTable

# The folder column of landed facts: the year of their period, NULL where it is unknown.
CATCH_YEAR = "catch_year"


def spread(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of one partition value together, split over as many tasks as their size needs."""
    return df.hint("rebalance", *partition_by)


def dealt_by_cell(df: DataFrame) -> DataFrame:
    """Bring the rows of a year and ``cell`` together, and each year into few tasks: its column ``part`` numbers them.

    Grouped by ``year``, ``part`` and more, the rows are summed and written
    without another shuffle, and few files of a year repeat a cell's text.
    """
    tasks = max(8, shuffle_partitions(df) // 8)
    return df.withColumn("part", F.pmod("cell", F.lit(tasks))).repartition("year", "part")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``path``; return it read back.

    With ``partition_by``, each value gets a folder; ``spread`` the rows first
    to keep the number of files small.
    """
    return VersionedTable(df.sparkSession, path).write(df, partition_by)


def lake_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Default location of a lake table landed from ``source_dir``."""
    from catchlens.session import source_tag, work_path

    return work_path(spark, "lake", source_tag(source_dir), name)


def _typed_facts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = read_table(spark, source_dir, name)
    measure = "value" if name == "grid_catches" else "v_catch"
    return df.select(*[clean_measure(c).alias(c) if c == measure else F.col(c) for c in df.columns])


def _with_catch_year(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Facts with the year of their period; NULL where the period is unknown or listed with several years."""
    years = wh.dim("time_dim").where("id_time IS NOT NULL").groupBy("id_time")
    years = years.agg(F.when(F.min("year") == F.max("year"), F.min("year")).alias(CATCH_YEAR))
    return facts.join(F.broadcast(years) if wh.small("time_dim") else years, "id_time", "left").select(*facts.columns, CATCH_YEAR)


def land_table(spark: SparkSession, source_dir: str, name: str, out_path: str | None = None) -> DataFrame:
    """Land one fact table of the export with its declared schema, by year, NaN measures as NULL."""
    path = out_path or lake_path(spark, source_dir, name)
    check_every_file(spark, table_path(source_dir, name), schemas.TABLES[name], name)
    facts, year = _typed_facts(spark, source_dir, name), "year"
    if name != "grid_catches":
        facts, year = _with_catch_year(Warehouse(spark, source_dir), facts), CATCH_YEAR
    return write_table(spread(facts, [year]), path, year).select(*schemas.TABLES[name].names)


def catch_facts_snapshot(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Land the located catch facts as a typed lake table, by catch year."""
    return land_table(spark, source_dir, "catches", out_path)


def total_catch_snapshot(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Land the nominal catch totals as a typed lake table, by catch year."""
    return land_table(spark, source_dir, "total_catches", out_path)


def grid_mart_snapshot(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Land the gridded catch summary as a lake table partitioned by year."""
    return land_table(spark, source_dir, "grid_catches", out_path)


class LandedWarehouse(Warehouse):
    """The warehouse with its facts read from landed tables, one version of each throughout.

    Reports take it in place of a source folder and give the same rows; year
    ranges read only the folders of their years.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **paths: str):
        """``paths`` names the landed tables that aren't at their default location."""
        super().__init__(spark, source_dir)
        self._tables = {
            name: VersionedTable(spark, paths.get(name) or lake_path(spark, source_dir, name)) for name in schemas.FACT_TABLES
        }
        self._versions = {name: table.current() for name, table in self._tables.items()}

    def fact(self, name: str) -> DataFrame:
        return self._landed(name).select(*schemas.TABLES[name].names)

    def facts_between(self, name: str, start: int | None, end: int | None) -> DataFrame:
        year = F.col("year" if name == "grid_catches" else CATCH_YEAR)
        inside = (year >= start if start is not None else F.lit(True)) & (year <= end if end is not None else F.lit(True))
        # Periods unknown when the facts landed may have got their year since.
        return self._landed(name).where(inside | year.isNull()).select(*schemas.TABLES[name].names)

    def _landed(self, name: str) -> DataFrame:
        return self._tables[name].read(self._versions[name])


MART_GRAIN = ("year", "month", "geom", "gear", "flag", "species", "species_scientific_name")


def _located_cells(wh: Warehouse) -> DataFrame:
    """The areas with a geometry and the hash that stands for its text."""
    return wh.dim("areas_with_geom").where(F.col("geom").isNotNull()).withColumn("cell", F.xxhash64("geom"))


def _dated(wh: Warehouse, facts: DataFrame, place: str) -> DataFrame:
    """The facts in tonnes with their year and month, and of the rest only the keys that the summary needs."""
    dated = facts.where(F.col("id_catchunit").isin(1, 3)).join(wh.dim("time_dim"), "id_time")
    return dated.select("year", "month", place, "id_geargroup_atlas", "id_flag_standard", "id_species_standard", "v_catch")


def _summed(wh: Warehouse, dated: DataFrame, *place: str) -> DataFrame:
    """Tonnes and facts for each grain of the summary, by the columns ``place`` of the facts."""
    joined = (
        dated.join(wh.dim("gear_labels").withColumnRenamed("id_gear", "id_geargroup_atlas"), "id_geargroup_atlas")
        .join(wh.dim("flag_labels").withColumnRenamed("id_flag", "id_flag_standard"), "id_flag_standard")
        .join(wh.dim("species").withColumnRenamed("id_species", "id_species_standard"), "id_species_standard")
        .join(
            wh.dim("species_asfis").withColumnRenamed("x3a_code", "codesource_species"),
            "codesource_species",
            "left",
        )
    )
    return joined.groupBy(
        "year",
        "month",
        *place,
        F.col("codesource_gear").alias("gear"),
        F.col("codesource_flag").alias("flag"),
        F.col("codesource_species").alias("species"),
        F.col("scientific_name").alias("species_scientific_name"),
    ).agg(F.sum(clean_measure("v_catch")).alias("value"), F.count(F.lit(1)).alias("n_records"))


def _by_cell(wh: Warehouse, facts: DataFrame, areas: DataFrame) -> DataFrame:
    return _dated(wh, facts.join(areas.select("id_area", "cell"), "id_area"), "cell")


def _in_order(by_cell: DataFrame) -> DataFrame:
    """Rows in the order of their files, so that a writer need not sort them with their texts."""
    return by_cell.sortWithinPartitions("year", "cell")


def grid_mart_from_star(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Tonnes per cell, year, month, gear, flag and species, rebuilt from the star.

    Facts in tonnes units (``facts``, by default all catches) are joined to
    time, geometry, gear (atlas key), flag and species, and left-joined to the
    scientific names. Cell texts take up to tens of kilobytes, so a hash
    stands for each text while rows are summed and sorted for writing; the
    text itself joins last, in place. Facts are shuffled once, before they get
    their labels.
    """
    areas = _located_cells(wh)
    by_cell = _summed(wh, dealt_by_cell(_by_cell(wh, wh.catches if facts is None else facts, areas)), "part", "cell")
    texts = areas.select("cell", "geom").distinct()
    return _in_order(by_cell).join(texts, "cell").select(*MART_GRAIN, "value", "n_records")


def build_grid_mart(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the gridded summary from the star and write it partitioned by year."""
    mart = grid_mart_from_star(Warehouse(spark, source_dir))
    path = out_path or lake_path(spark, source_dir, "grid_mart_rebuilt")
    return write_table(mart, path, partition_by="year")


def quadrant_mart_from_star(wh: Warehouse) -> DataFrame:
    """The gridded summary on 5-degree squares, with the catch of all areas, located or not.

    The catch of an area is shared over the squares it overlaps, by surface.
    Where that is unknown it stays under a NULL cell, so nothing gets lost.
    Facts are summed for each area before they are shared out.
    """
    from catchlens.operators.quadrants import square_shares

    shares = square_shares(wh.dim("areas_with_geom")).checkpoint(eager=True)
    shared = _summed(wh, _dated(wh, wh.catches, "id_area"), "id_area").join(shares, "id_area", "left")
    shared = shared.withColumn("geom", F.col("square")).withColumn("value", F.col("value") * F.coalesce("share", F.lit(1.0)))
    return shared.groupBy(*MART_GRAIN).agg(F.sum("value").alias("value"))


def build_quadrant_mart(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the summary on 5-degree squares by year; ``LandedWarehouse`` reads it in place of ``grid_catches``."""
    mart = quadrant_mart_from_star(Warehouse(spark, source_dir))
    return write_table(spread(mart, ["year"]), out_path or lake_path(spark, source_dir, "quadrant_mart"), "year")


# Until when the declarations of a grid summary were loaded.
LOADED_BEFORE = "loaded_before"


def start_grid_mart(wh: Warehouse, path: str, loaded_before: str) -> DataFrame:
    """Build a grid summary that can be refreshed, from the catches loaded before a time (as written, no zone)."""
    facts = wh.catches.where(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    return VersionedTable(wh.spark, path).write(grid_mart_from_star(wh, facts), "year", {LOADED_BEFORE: loaded_before})


def _merged(summary: DataFrame, added: DataFrame) -> DataFrame:
    """Two summaries by cell as one, ready to be written after a single shuffle."""
    grain = ["part", *(column if column != "geom" else "cell" for column in MART_GRAIN)]
    merged = dealt_by_cell(summary.unionByName(added)).groupBy(*grain)
    return _in_order(merged.agg(F.sum("value").alias("value"), F.sum("n_records").alias("n_records")))


def refresh_grid_mart(wh: Warehouse, path: str, loaded_before: str | None = None) -> DataFrame:
    """Fold the declarations loaded since the last refresh into the grid summary at ``path``.

    Takes the catches loaded from the summary's mark up to ``loaded_before``,
    by default all that are there, whatever their catch year. Only years that
    receive some are rewritten; the new mark goes live with their rows, so a
    repeated or restarted refresh adds nothing twice. Loads must be complete
    before their time is passed.

    Returns the revised cells: ``year``, ``geom``, ``value_before`` and
    ``value_after`` (tonnes of the cell and year, NULL where none are known)
    and ``new_records``.
    """
    table = VersionedTable(wh.spark, path)
    old = table.current()
    since = F.col("loaded_at") >= F.lit(old.marks[LOADED_BEFORE]).cast("timestamp_ntz")
    facts = wh.catches.where(since)
    if loaded_before is None:
        # Just behind the newest load, so that the next refresh starts with later ones.
        newest = facts.agg((F.max("loaded_at") + F.expr("INTERVAL 1 MICROSECOND")).cast("string")).first()[0]
        loaded_before = newest or old.marks[LOADED_BEFORE]
    facts = facts.where(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    areas = _located_cells(wh)
    added = _summed(wh, _by_cell(wh, facts, areas), "cell").checkpoint(eager=True)
    years = [row.year for row in added.select("year").distinct().collect()]  # at most the years of the calendar
    before = table.read(old)
    known = [year for year in years if year is not None]
    touched = before.where(F.col("year").isin(known) | (F.col("year").isNull() if None in years else F.lit(False)))
    touched = touched.withColumn("cell", F.xxhash64("geom"))
    if years:
        texts = areas.select("cell", "geom").unionByName(touched.select("cell", "geom")).distinct().checkpoint(eager=True)
        size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("geom")), F.lit(0))).first()
        texts = checked_broadcast(texts, *size)  # so that the merged rows stay where they are
        merged = _merged(touched.drop("geom"), added).join(texts, "cell").select(*before.columns)
        table.write(merged, "year", {LOADED_BEFORE: loaded_before}, keep_others=True)
    after = table.read().withColumn("cell", F.xxhash64("geom"))
    revised = added.groupBy("year", "cell").agg(F.sum("n_records").alias("new_records"))
    for name, rows in (("value_before", touched), ("value_after", after)):
        values = rows.groupBy(F.col("year").alias("_year"), F.col("cell").alias("_cell")).agg(F.sum("value").alias(name))
        same = F.col("year").eqNullSafe(F.col("_year")) & (F.col("cell") == F.col("_cell"))
        revised = revised.join(values, same, "left").drop("_year", "_cell")
    texts = areas.select("cell", "geom").distinct()
    return revised.join(texts, "cell").select("year", "geom", "value_before", "value_after", "new_records")
