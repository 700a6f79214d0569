"""Jobs without reference SQL: parsing, approximations and exports, against exact answers."""

from __future__ import annotations

import json
import math

from catchlens.plans import exports, geometry, reports
from catchlens.sources.tables import read_table
from tests import geometry_oracle as oracle
from tests.compare import duckdb_rows


def test_cell_geometry_and_boxes_match_the_plain_parser(spark, sf001):
    texts = {r.id_area: r.geom for r in read_table(spark, sf001, "areas_with_geom").collect()}
    shapes = {r.id_area: r for r in geometry.cell_geometry(spark, sf001).collect()}
    boxes = {r.id_area: r for r in geometry.cell_bounding_boxes(spark, sf001).collect()}
    assert set(shapes) == set(texts) == set(boxes)
    for i, text in texts.items():
        want = oracle.parse(text)
        got = shapes[i].shape
        if want is None:
            assert got is None and shapes[i].n_points is None and boxes[i].min_x is None
            continue
        assert [[[(p.x, p.y) for p in ring] for ring in part] for part in got] == want
        pts = [p for part in want for ring in part for p in ring]
        assert shapes[i].n_points == len(pts)
        if pts:
            assert (boxes[i].min_x, boxes[i].min_y, boxes[i].max_x, boxes[i].max_y) == (
                min(p[0] for p in pts),
                min(p[1] for p in pts),
                max(p[0] for p in pts),
                max(p[1] for p in pts),
            )
        else:
            assert boxes[i].min_x is None


def test_distinct_cell_estimates_are_within_five_percent(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        """SELECT species_scientific_name, count(DISTINCT geom), count(*) FROM grid_catches
           WHERE year BETWEEN 1946 AND 2014 AND value > 0 AND NOT isnan(value)
             AND geom IS NOT NULL AND species_scientific_name IS NOT NULL GROUP BY 1""",
    )
    exact = {n: (c, r) for n, c, r in rows}
    got = {r.scientific_name: r for r in reports.approx_distinct_cells_per_species(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, (cells, n_rows) in exact.items():
        assert got[name].n_rows == n_rows
        assert abs(got[name].cells_estimate - cells) <= 0.05 * cells


def test_country_json_round_trips(spark, sf001):
    docs = [json.loads(r.json) for r in exports.country_json_export(spark, sf001).collect()]
    totals = {r.country: r.catch_weight for r in reports.catch_by_country(spark, sf001).collect()}
    assert len(docs) == len(totals)
    for d in docs:
        w = totals[d["Country"]]
        if w is None:
            assert "CatchWeightT" not in d
        else:
            assert abs(d["CatchWeightT"] - w) <= 0.5e-4 + 1e-9 * abs(w)


def test_series_and_cells_round_trip(spark, sf001):
    rows = exports.series_and_cells_export(spark, sf001).collect()
    series = {(r.year, r.scientific_name): r.catch_weight for r in reports.species_series(spark, sf001).collect()}
    cells = {r.polygon: r.freq for r in reports.cell_record_counts(spark, sf001).collect()}
    parts = [r.part for r in rows]
    assert parts == sorted(parts, key=lambda p: p != "series")
    seen_years = set()
    for r in rows:
        doc = json.loads(r.json)
        if r.part == "series":
            year = int(doc.pop("SeasonYear"))
            seen_years.add(year)
            for name, w in doc.items():
                assert series[(year, name)] == w
        else:
            assert cells[doc.get("polygons")] == doc["freq"]
    assert seen_years == set(range(1946, 2015))
    assert sum(1 for r in rows if r.part == "cells") == len(cells)


def test_wide_series_matches_long_series(spark, sf001):
    long = {(r.year, r.scientific_name): r.catch_weight for r in reports.species_series(spark, sf001).collect()}
    wide = reports.species_series_wide(spark, sf001)
    names = [c for c in wide.columns if c != "year"]
    assert names == sorted({n for _, n in long})
    for r in wide.collect():
        for n in names:
            assert r[n] == long[(r.year, n)]
