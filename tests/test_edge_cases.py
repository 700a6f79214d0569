"""Small hand-built inputs, with odd rows, for the report operators."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from catchlens.operators import aggregates, heatmap, series
from catchlens.functions.colour import colour_class


def _colours(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ext = df.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    out = df.crossJoin(ext).select("v", colour_class(F.col("v"), F.col("lo"), F.col("hi")).alias("c"))
    return [r.c for r in out.orderBy("v").collect()]


def test_colour_class_rounds_half_to_even(spark):
    assert _colours(spark, [1, 4, 9]) == [1, 16, 30]
    assert _colours(spark, [1, 16, 841, 3481]) == [1, 2, 15, 30]
    assert _colours(spark, [7]) == [None]


def test_colour_class_never_falls(spark):
    values = [0.5 + i * i * 0.37 for i in range(60)]
    got = _colours(spark, values)
    assert got[0] == 1 and got[-1] == 30
    assert all(a <= b for a, b in zip(got, got[1:]))


def test_country_total_is_null_when_any_weight_is_missing(spark):
    rows = [("X", 5.0), ("X", -1.0), ("Y", 2.0), ("Y", None), (None, 9.0)]
    df = spark.createDataFrame(rows, "country string, catch_weight double")
    got = {r.country: r.catch_weight for r in aggregates.catch_by_country(df).collect()}
    assert got == {"X": 4.0, "Y": None}


def test_country_report_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "country string, catch_weight double")
    assert aggregates.catch_by_country(df).count() == 0


def _series_rows(spark, rows):
    return spark.createDataFrame(rows, "year int, scientific_name string, catch_weight double")


def test_series_fills_gaps_with_zero(spark):
    df = _series_rows(spark, [(2000, "A", 1.0), (2000, "A", 2.0), (2002, "B", 5.0)])
    got = {(r.year, r.scientific_name): r.catch_weight for r in series.zero_filled_series(df, 2000, 2002).collect()}
    assert got == {
        (2000, "A"): 3.0, (2001, "A"): 0.0, (2002, "A"): 0.0,
        (2000, "B"): 0.0, (2001, "B"): 0.0, (2002, "B"): 5.0,
    }


def test_series_outside_the_data_or_reversed_is_empty(spark):
    df = _series_rows(spark, [(2000, "A", 1.0)])
    # Species present in the input but no years in the range still get zero rows.
    assert series.zero_filled_series(df, 1990, 1991).where("catch_weight <> 0").count() == 0
    assert series.zero_filled_series(df, 2002, 2000).count() == 0
    empty = _series_rows(spark, [])
    assert series.zero_filled_series(empty, 2000, 2002).count() == 0


def test_series_keeps_full_precision_and_merges_codes_by_name(spark):
    df = _series_rows(spark, [(2000, "A", 12345678.25), (2000, "B", 1.0), (2000, "B", 2.0), (2000, None, 7.0)])
    got = {(r.year, r.scientific_name): r.catch_weight for r in series.zero_filled_series(df, 2000, 2000).collect()}
    assert got == {(2000, "A"): 12345678.25, (2000, "B"): 3.0}


def test_top_species_ties_go_by_name_after_truncation(spark):
    rows = [(2000, f"S{i:02d}", float(100 - i)) for i in range(11)]
    rows += [(2000, "Zeta", 5.9), (2000, "Alpha", 5.1)]
    df = _series_rows(spark, rows)
    top = series.top_species_per_year(df, 11).orderBy("rank").collect()
    assert len(top) == 11
    # 5.9 and 5.1 both truncate to 5; neither reaches the top 11 here.
    assert [r.scientific_name for r in top] == [f"S{i:02d}" for i in range(11)]
    short = series.top_species_per_year(_series_rows(spark, [(2000, "Zeta", 5.9), (2000, "Alpha", 5.1)]), 11)
    assert [(r.rank, r.scientific_name, r.tonnes) for r in short.orderBy("rank").collect()] == [
        (1, "Alpha", 5),
        (2, "Zeta", 5),
    ]


def test_tonnes_label_is_a_plain_integer(spark):
    df = spark.createDataFrame([(2000, 1, "T. alba", 12345678)], "year int, rank int, scientific_name string, tonnes long")
    assert series.top_species_labels(df).first().label == "T. alba:12345678"


def test_pivot_keeps_names_with_dots(spark):
    df = _series_rows(spark, [(2000, "T. alba", 1.0)])
    wide = series.wide_series(df)
    assert wide.columns == ["year", "T. alba"]


def test_species_pairs_drop_blank_and_missing(spark):
    rows = [("AAA", "Genus a"), ("AAA", "Genus a"), ("BBB", ""), ("CCC", None)]
    df = spark.createDataFrame(rows, "species_code string, scientific_name string")
    assert [(r.id, r.name) for r in aggregates.species_pairs(df).collect()] == [("AAA", "Genus a")]


def test_species_in_grid_keeps_null_names_and_drops_blank_codes(spark):
    rows = [("AAA", "Genus a"), ("AAA", "Genus b"), ("BBB", None), ("", "x"), (None, "y"), ("AAA", "Genus a")]
    df = spark.createDataFrame(rows, "species string, species_scientific_name string")
    got = sorted((r.name, r.scientific_name or "") for r in heatmap.species_in_grid(df).collect())
    assert got == [("AAA", "Genus a"), ("AAA", "Genus b"), ("BBB", "")]


def test_density_colours_follow_record_counts_not_weight(spark):
    rows = [("P", 1.0)] * 3 + [("Q", 100.0)]
    df = spark.createDataFrame(rows, "polygon string, catch_weight double")
    got = {r.polygon: (r.freq, r.color) for r in heatmap.density_classes(df).collect()}
    assert got == {"P": (3, 30), "Q": (1, 1)}


def test_heatmap_orders_ties_by_cell_text(spark):
    rows = [(2000, "B", 5.0), (2000, "A", 5.0), (2000, "C", 1.0)]
    df = spark.createDataFrame(rows, "year int, polygon string, catch_weight double")
    heat = heatmap.heatmap(df).orderBy("year", F.desc("catch_weight"), "polygon")
    assert [r.polygon for r in heat.collect()] == ["A", "B", "C"]


def test_nan_weights_count_as_missing(spark):
    rows = [(2000, 1, "P", "g", "f", "s", "n", float("nan")), (2000, 1, "P", "g", "f", "s", "n", 2.0)]
    df = spark.createDataFrame(
        rows, "year int, month int, geom string, gear string, flag string, species string, species_scientific_name string, value double"
    )
    kept = heatmap.grid_records(df)
    assert [r.catch_weight for r in kept.collect()] == [2.0]
    assert not math.isnan(kept.agg(F.sum("catch_weight")).first()[0])
