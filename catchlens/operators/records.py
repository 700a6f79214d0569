"""The star join of catch facts into labelled catch records, and the report filters.

Facts stay where they are: every dimension is a size-checked broadcast, so the
whole join runs map-side in one stage, and the filters on fact columns
(catch unit, weight) reach the Parquet scan while the year and species filters
land on the dimension side of their joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlens.functions.labels import joined_label
from catchlens.sources.schemas import CATCH_RECORD_COLUMNS
from catchlens.sources.tables import Warehouse, clean_measure

GEAR_STANDARD = "id_geargroup_standard"
GEAR_ATLAS = "id_geargroup_atlas"

# Catch units whose weights are tonnes; the reports add them unconverted.
TONNES_UNITS = (1, 3)

DEFAULT_START = 1946
DEFAULT_END = 2014


def star_join(
    wh: Warehouse,
    facts: DataFrame | None = None,
    gear_key: str = GEAR_STANDARD,
    with_cells: bool = False,
) -> DataFrame:
    """Inner-join facts to every dimension of the star.

    A NULL or unknown key drops the fact; a dimension key listed n times
    repeats it n times. The result holds the fact columns and all dimension
    attributes the catch record needs.
    """
    if facts is None:
        facts = wh.catches
    joined = (
        facts.join(wh.dim("area"), "id_area")
        .join(wh.dim("time_dim"), "id_time")
        .join(wh.dim("gear_labels").withColumnRenamed("id_gear", gear_key), gear_key)
        .join(wh.dim("flag_labels").withColumnRenamed("id_flag", "id_flag_standard"), "id_flag_standard")
        .join(
            wh.dim("species_labels").withColumnRenamed("id_species", "id_species_standard"),
            "id_species_standard",
        )
        .join(wh.dim("species").withColumnRenamed("id_species", "id_species_standard"), "id_species_standard")
        .join(wh.dim("species_asfis").withColumnRenamed("x3a_code", "codesource_species"), "codesource_species")
        .join(wh.dim("rfmo_areas").withColumnRenamed("id_origin_institution", "id_ocean"), "id_ocean")
    )
    if with_cells:
        joined = joined.join(wh.dim("areas_with_geom"), "id_area")
    return joined


def label_records(joined: DataFrame, with_cells: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Project joined facts onto the catch record shape.

    ``keep`` names extra fact columns (such as ``id_catchunit``) carried along
    for later filters.
    """
    columns = [
        F.col("english_name_ocean").alias("ocean"),
        F.col("year"),
        F.col("month"),
        joined_label(F.col("month"), F.col("month_name")).alias("month_label"),
        F.col("month_name"),
        F.col("codesource_gear").alias("gear_code"),
        F.col("english_name_gear").alias("gear"),
        F.col("codesource_species").alias("target_species_code"),
        F.col("scientific_name"),
        F.col("family"),
        clean_measure("v_catch").alias("catch_weight"),
        joined_label(F.col("scientific_name"), F.col("codesource_species")).alias("species_label"),
        F.col("codesource_species").alias("species_code"),
        F.col("codesource_flag").alias("country_code"),
        F.col("english_name_flag").alias("country"),
    ]
    if with_cells:
        columns.append(F.col("geom").alias("polygon"))
    columns.extend(F.col(c) for c in keep)
    return joined.select(*columns)


def catch_records(
    wh: Warehouse,
    facts: DataFrame | None = None,
    gear_key: str = GEAR_STANDARD,
    with_cells: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Labelled catch records: the star join followed by the record projection."""
    return label_records(star_join(wh, facts, gear_key, with_cells), with_cells, keep)


def species_code_filter(codes: Sequence[str] | None) -> F.Column | None:
    """Exact match on species codes; ``None`` or an empty list means every species."""
    if not codes:
        return None
    return F.col("species_code").isin(list(codes))


def report_filter(
    start: int | None = DEFAULT_START,
    end: int | None = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    units: Sequence[int] | None = TONNES_UNITS,
    positive_only: bool = True,
) -> F.Column:
    """The conjunction of the report predicates over a record carrying ``id_catchunit``.

    Years are inclusive at both ends (a bound of ``None`` is open); a NULL year
    fails any bound. With ``positive_only`` a NULL or NaN weight fails too.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("year") >= F.lit(int(start)))
    if end is not None:
        cond = cond & (F.col("year") <= F.lit(int(end)))
    species = species_code_filter(species_codes)
    if species is not None:
        cond = cond & species
    if units is not None:
        cond = cond & F.col("id_catchunit").isin([int(u) for u in units])
    if positive_only:
        cond = cond & (F.col("catch_weight") > F.lit(0.0))
    return cond


def filtered_records(
    wh: Warehouse,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    species_codes: Sequence[str] | None = None,
    gear_key: str = GEAR_ATLAS,
    with_cells: bool = True,
) -> DataFrame:
    """Catch records kept by the report filters: year range, tonnes units, positive weight.

    The unit and weight predicates are also stated on the raw fact columns so
    that Parquet can skip row groups; NaN weights (which compare greater than
    zero) are removed by the record-level predicate.
    """
    facts = wh.facts_between("catches", start, end)
    facts = facts.where(F.col("id_catchunit").isin(list(TONNES_UNITS)) & (F.col("v_catch") > 0.0))
    records = catch_records(wh, facts=facts, gear_key=gear_key, with_cells=with_cells, keep=("id_catchunit", "id_area"))
    kept = records.where(report_filter(start, end, species_codes))
    return kept.drop("id_catchunit")


def record_columns(with_cells: bool) -> list[str]:
    return list(CATCH_RECORD_COLUMNS) + (["polygon"] if with_cells else [])
