"""Properties of the report operators over generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catchlens.operators import aggregates, heatmap, series

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.sampled_from(["Alpha a", "Beta b", "T. alba", "Zeta z", "ünïcode n"])
record = st.tuples(st.integers(1995, 2005), st.one_of(st.none(), names), st.integers(1, 5000).map(lambda v: v / 8.0))


@SETTINGS
@given(rows=st.lists(record, min_size=1, max_size=40), span=st.tuples(st.integers(1990, 2000), st.integers(2000, 2010)))
def test_gap_filling_keeps_the_total_and_the_shape(spark, rows, span):
    start, end = span
    df = spark.createDataFrame(rows, "year int, scientific_name string, catch_weight double")
    out = series.zero_filled_series(df, start, end).collect()
    species = {n for y, n, _ in rows if n is not None}
    assert len(out) == (end - start + 1) * len(species)
    want = sum(w for y, n, w in rows if n is not None and start <= y <= end)
    assert math.isclose(sum(r.catch_weight for r in out), want, rel_tol=1e-12, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["P", "Q", "R", None]), st.integers(1, 100).map(float)), min_size=1, max_size=40))
def test_cell_counts_add_up_and_colours_never_fall(spark, rows):
    df = spark.createDataFrame(rows, "polygon string, catch_weight double")
    cells = heatmap.density_classes(df).collect()
    assert sum(r.freq for r in cells) == len(rows)
    ordered = sorted(cells, key=lambda r: r.freq)
    colours = [r.color for r in ordered]
    if len({r.freq for r in cells}) > 1:
        assert all(c is not None and 1 <= c <= 30 for c in colours)
        assert all(a <= b for a, b in zip(colours, colours[1:]))
    else:
        assert all(c is None for c in colours)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(2000, 2002), st.sampled_from(["A", "B", "C", "D"]), st.integers(1, 900).map(float)), min_size=1, max_size=30), parts=st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, "year int, polygon string, catch_weight double")
    a = sorted(tuple(r) for r in heatmap.heatmap(df).collect())
    b = sorted(tuple(r) for r in heatmap.heatmap(df.repartition(parts)).collect())
    assert a == b


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["X", "Y", None]), st.one_of(st.none(), st.integers(-5, 5).map(float))), min_size=0, max_size=20))
def test_country_totals_are_strict_sums(spark, rows):
    df = spark.createDataFrame(rows, "country string, catch_weight double")
    got = {r.country: r.catch_weight for r in aggregates.catch_by_country(df).collect()}
    for c in {c for c, _ in rows if c is not None}:
        ws = [w for cc, w in rows if cc == c]
        assert got[c] == (None if any(w is None for w in ws) else sum(ws))
    assert None not in got


def test_repeating_a_region_changes_nothing(spark):
    from catchlens.operators import spatial

    cells = spark.createDataFrame(
        [(i, f"POLYGON(({i} 0,{i} 1,{i + 1} 1,{i + 1} 0,{i} 0))") for i in range(-5, 5)], "id_area long, geom string"
    )
    region = "-2 -1,-2 2,2 2,2 -1,-2 -1"
    once = sorted(r.id_area for r in spatial.region_filter(cells, [region]).collect())
    twice = sorted(r.id_area for r in spatial.region_filter(cells, [region, region]).collect())
    assert once == twice == [-3, -2, -1, 0, 1, 2]
