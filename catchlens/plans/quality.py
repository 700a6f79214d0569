"""Data-quality jobs that explain why report totals differ from raw fact totals.

Each check is a single pass over the facts: dimension key sets are broadcast
(after their size check) and every fact is tagged map-side, so the only
shuffle is the final aggregation of a handful of counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.sources.schemas import TABLES
from catchlens.sources.tables import Warehouse, clean_measure, read_table

FACT_KEYS = (
    "id_area",
    "id_time",
    "id_geargroup_standard",
    "id_geargroup_atlas",
    "id_flag_standard",
    "id_species_standard",
    "id_ocean",
    "id_catchunit",
)
FACT_COLUMNS = tuple(f.name for f in TABLES["catches"].fields)

# The links of the star: report name, fact key column, dimension and its key.
STAR_LINKS = (
    ("area", "id_area", "area", "id_area"),
    ("geometry", "id_area", "areas_with_geom", "id_area"),
    ("time", "id_time", "time_dim", "id_time"),
    ("gear_standard", "id_geargroup_standard", "gear_labels", "id_gear"),
    ("gear_atlas", "id_geargroup_atlas", "gear_labels", "id_gear"),
    ("flag", "id_flag_standard", "flag_labels", "id_flag"),
    ("species_label", "id_species_standard", "species_labels", "id_species"),
    ("species", "id_species_standard", "species", "id_species"),
    ("scientific_name", "species_code", "species_asfis", "x3a_code"),
    ("ocean", "id_ocean", "rfmo_areas", "id_origin_institution"),
)

# Every dimension with the key the star joins it on.
DIMENSION_KEYS = (
    ("area", "id_area"),
    ("areas_with_geom", "id_area"),
    ("time_dim", "id_time"),
    ("gear_labels", "id_gear"),
    ("flag_labels", "id_flag"),
    ("species", "id_species"),
    ("species_labels", "id_species"),
    ("species_asfis", "x3a_code"),
    ("rfmo_areas", "id_origin_institution"),
)


def _key_counts(wh: Warehouse, dim: str, key: str, alias: str) -> DataFrame:
    """Rows per key of a dimension (dimension-sized, so broadcast after the size check)."""
    counts = read_table(wh.spark, wh.source_dir, dim).groupBy(F.col(key).alias(f"{alias}_key")).agg(
        F.count(F.lit(1)).alias(f"{alias}_n")
    )
    return F.broadcast(counts) if _dimension_small(wh, dim) else counts


def _dimension_small(wh: Warehouse, dim: str) -> bool:
    from catchlens.sources.schemas import DIMENSION_BROADCAST_MAX_BYTES, DIMENSION_BROADCAST_MAX_ROWS
    from catchlens.sources.tables import measured_size, table_path

    df = read_table(wh.spark, wh.source_dir, dim)
    n_rows, n_bytes = measured_size(wh.spark, df, table_path(wh.source_dir, dim))
    return n_rows <= DIMENSION_BROADCAST_MAX_ROWS and n_bytes <= DIMENSION_BROADCAST_MAX_BYTES


def _with_species_code(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Facts with the species code their species key points at (NULL when none)."""
    codes = read_table(wh.spark, wh.source_dir, "species").select(
        F.col("id_species").alias("id_species_standard"), F.col("codesource_species").alias("species_code")
    )
    codes = F.broadcast(codes) if _dimension_small(wh, "species") else codes
    return facts.join(codes, "id_species_standard", "left")


def join_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per star link: facts lost to a NULL key, to an unknown key, and rows added by repeated keys."""
    wh = Warehouse(spark, source_dir)
    facts = _with_species_code(wh, wh.catches)
    tagged = facts
    aggs: list[Column] = []
    for name, fact_key, dim, dim_key in STAR_LINKS:
        counts = _key_counts(wh, dim, dim_key, name)
        tagged = tagged.join(counts, tagged[fact_key] == counts[f"{name}_key"], "left").drop(f"{name}_key")
        key = F.col(fact_key)
        matches = F.col(f"{name}_n")
        aggs += [
            F.count(F.when(key.isNull(), 1)).alias(f"{name}__null"),
            F.count(F.when(key.isNotNull() & matches.isNull(), 1)).alias(f"{name}__unmatched"),
            F.coalesce(F.sum(matches - 1), F.lit(0)).cast("long").alias(f"{name}__extra"),
        ]
    totals = tagged.agg(*aggs)
    stack = ", ".join(
        f"'{name}', `{name}__null`, `{name}__unmatched`, `{name}__extra`" for name, *_ in STAR_LINKS
    )
    return totals.selectExpr(
        f"stack({len(STAR_LINKS)}, {stack}) as (link, null_keys, unmatched_keys, extra_rows)"
    ).select(
        "link",
        F.col("null_keys").cast("long"),
        F.col("unmatched_keys").cast("long"),
        F.col("extra_rows").cast("long"),
    )


def unit_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, weight and bad weights per catch unit and year (NULL year and unit kept as groups)."""
    wh = Warehouse(spark, source_dir)
    years = wh.dim("time_dim").select("id_time", "year")
    rows = wh.catches.join(years, "id_time", "left").select("year", "id_catchunit", clean_measure("v_catch").alias("w"))
    return rows.groupBy("year", "id_catchunit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("w").alias("weight"),
        F.count(F.when(F.col("w").isNull(), 1)).alias("bad_weights"),
    )


def _known(wh: Warehouse, dim: str, key: str, flag: str, as_col: str) -> DataFrame:
    keys = read_table(wh.spark, wh.source_dir, dim).select(F.col(key).alias(as_col)).where(
        F.col(as_col).isNotNull()
    ).distinct().withColumn(flag, F.lit(True))
    return F.broadcast(keys) if _dimension_small(wh, dim) else keys


def split_catch_rows(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Facts split into clean rows and quarantined rows with the first reason each failed.

    Reasons, checked in order: ``null_key`` (an id column is NULL),
    ``unknown_key`` (a key with no dimension row, or a species code with no
    scientific name), ``bad_weight`` (NULL, NaN or negative), ``unit`` (not a
    tonnes unit).
    """
    facts = _with_species_code(wh, wh.catches)
    checks = [
        ("area", "id_area", "id_area"),
        ("areas_with_geom", "id_area", "id_area"),
        ("time_dim", "id_time", "id_time"),
        ("gear_labels", "id_gear", "id_geargroup_standard"),
        ("gear_labels", "id_gear", "id_geargroup_atlas"),
        ("flag_labels", "id_flag", "id_flag_standard"),
        ("species", "id_species", "id_species_standard"),
        ("species_labels", "id_species", "id_species_standard"),
        ("species_asfis", "x3a_code", "species_code"),
        ("rfmo_areas", "id_origin_institution", "id_ocean"),
    ]
    tagged = facts
    known_flags = []
    for i, (dim, key, fact_col) in enumerate(checks):
        flag = f"known_{i}"
        keys = _known(wh, dim, key, flag, f"k_{i}")
        tagged = tagged.join(keys, tagged[fact_col] == keys[f"k_{i}"], "left").drop(f"k_{i}")
        known_flags.append(F.col(flag).isNotNull())
    any_null = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | F.col(k).isNull()
    all_known = F.lit(True)
    for k in known_flags:
        all_known = all_known & k
    bad_weight = F.col("v_catch").isNull() | F.isnan("v_catch") | (F.col("v_catch") < 0)
    reason = (
        F.when(any_null, "null_key")
        .when(~all_known, "unknown_key")
        .when(bad_weight, "bad_weight")
        .when(~F.col("id_catchunit").isin(1, 3), "unit")
    )
    with_reason = tagged.select(*FACT_COLUMNS, reason.alias("reason"))
    clean = with_reason.where(F.col("reason").isNull()).select(*FACT_COLUMNS)
    quarantined = with_reason.where(F.col("reason").isNotNull())
    return clean, quarantined


def quarantine_bad_catch_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined catch rows to two tables; return the quarantined table.

    Both tables are written under ``out_dir`` (by default a folder of the
    session's checkpoint location kept per source) and replaced on re-run.
    """
    from catchlens.sources.lake import write_table
    from catchlens.session import source_tag, work_path

    wh = Warehouse(spark, source_dir)
    base = out_dir or work_path(spark, "quality", source_tag(source_dir))
    clean, quarantined = split_catch_rows(wh)
    write_table(clean, f"{base}/catches_clean")
    return write_table(quarantined, f"{base}/catches_quarantine")


def duplicate_catch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch facts repeated verbatim (NULL equal to NULL, NaN to NaN) with their copy counts."""
    facts = Warehouse(spark, source_dir).catches
    return facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def dimension_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys listed more than once, with their row counts."""
    parts = []
    for dim, key in DIMENSION_KEYS:
        df = read_table(spark, source_dir, dim)
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(dim).alias("dimension"), "key_value", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GRID_GRAIN = ("year", "month", "geom", "gear", "flag", "species", "species_scientific_name")


def grid_grain_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid grains holding more than one row, with their identical-row count and summed value."""
    grid = Warehouse(spark, source_dir).grid_catches
    per_row = grid.groupBy(*GRID_GRAIN, "value").agg(
        F.count(F.lit(1)).alias("copies"),
    )
    return (
        per_row.groupBy(*GRID_GRAIN)
        .agg(
            F.sum("copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum(F.col("copies") * clean_measure("value")).alias("value"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            *GRID_GRAIN,
            "n_rows",
            (F.col("n_rows") - F.col("n_distinct")).alias("identical_rows"),
            "value",
        )
    )


def late_declarations(spark: SparkSession, source_dir: str, lag_years: int = 2) -> DataFrame:
    """Per catch year: facts, late facts, late tonnes and the latest load time.

    A fact is late when it landed on or after 1 January of its catch year plus
    ``lag_years``; timestamps are compared as written, with no time zone.
    """
    wh = Warehouse(spark, source_dir)
    years = wh.dim("time_dim").select("id_time", "year").where(F.col("year").isNotNull())
    rows = wh.catches.join(years, "id_time")
    cutoff = F.make_timestamp_ntz(
        F.col("year") + lag_years, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    late = F.col("loaded_at") >= cutoff
    tonnes = F.when(late & F.col("id_catchunit").isin(1, 3), clean_measure("v_catch"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.sum(tonnes), F.lit(0.0)).alias("late_weight"),
        F.max("loaded_at").alias("max_loaded_at"),
    )
