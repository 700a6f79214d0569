"""Declared schemas of the catch warehouse tables.

Every table is read against one of these schemas, so a file whose columns or
types drift from the warehouse's declared layout is rejected instead of silently
producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_FACT_FIELDS = (
    ("id_area", T.LongType()),
    ("id_time", T.LongType()),
    ("id_geargroup_standard", T.LongType()),
    ("id_geargroup_atlas", T.LongType()),
    ("id_flag_standard", T.LongType()),
    ("id_species_standard", T.LongType()),
    ("id_ocean", T.LongType()),
    ("id_catchunit", T.LongType()),
    ("v_catch", T.DoubleType()),
    ("loaded_at", T.TimestampNTZType()),
)

CATCHES = _schema(*_FACT_FIELDS)
TOTAL_CATCHES = _schema(*_FACT_FIELDS)

GRID_CATCHES = _schema(
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("geom", T.StringType()),
    ("gear", T.StringType()),
    ("flag", T.StringType()),
    ("species", T.StringType()),
    ("species_scientific_name", T.StringType()),
    ("value", T.DoubleType()),
)

AREA = _schema(("id_area", T.LongType()))
AREAS_WITH_GEOM = _schema(("id_area", T.LongType()), ("geom", T.StringType()))
TIME_DIM = _schema(
    ("id_time", T.LongType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
)
GEAR_LABELS = _schema(
    ("id_gear", T.LongType()),
    ("codesource_gear", T.StringType()),
    ("english_name_gear", T.StringType()),
)
FLAG_LABELS = _schema(
    ("id_flag", T.LongType()),
    ("codesource_flag", T.StringType()),
    ("english_name_flag", T.StringType()),
)
SPECIES = _schema(("id_species", T.LongType()), ("codesource_species", T.StringType()))
SPECIES_LABELS = _schema(("id_species", T.LongType()))
SPECIES_ASFIS = _schema(
    ("x3a_code", T.StringType()),
    ("scientific_name", T.StringType()),
    ("family", T.StringType()),
)
RFMO_AREAS = _schema(
    ("id_origin_institution", T.LongType()),
    ("english_name_ocean", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "catches": CATCHES,
    "total_catches": TOTAL_CATCHES,
    "grid_catches": GRID_CATCHES,
    "area": AREA,
    "areas_with_geom": AREAS_WITH_GEOM,
    "time_dim": TIME_DIM,
    "gear_labels": GEAR_LABELS,
    "flag_labels": FLAG_LABELS,
    "species": SPECIES,
    "species_labels": SPECIES_LABELS,
    "species_asfis": SPECIES_ASFIS,
    "rfmo_areas": RFMO_AREAS,
}

FACT_TABLES = ("catches", "total_catches", "grid_catches")
DIMENSION_TABLES = tuple(name for name in TABLES if name not in FACT_TABLES)

# Dimensions are broadcast to every task. They are fixed-size reference lists
# (thousands of rows at most); their rows and bytes are measured once and
# checked against these bounds before each broadcast, and a dimension above
# either bound falls back to a shuffled join.
DIMENSION_BROADCAST_MAX_ROWS = 2_000_000
DIMENSION_BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Catch records as the star join labels them.
CATCH_RECORD_COLUMNS = (
    "ocean",
    "year",
    "month",
    "month_label",
    "month_name",
    "gear_code",
    "gear",
    "target_species_code",
    "scientific_name",
    "family",
    "catch_weight",
    "species_label",
    "species_code",
    "country_code",
    "country",
)
