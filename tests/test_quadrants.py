"""Catch shared over 5-degree squares, against clipping each polygon square by square."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from catchlens.operators.quadrants import square_shares
from catchlens.plans import reports
from catchlens.sources import lake
from catchlens.sources.tables import Warehouse, read_table
from tests import geometry_oracle as oracle
from tests.compare import duckdb_rows


def _clipped_surface(ring, x0, y0, size=5):
    """The surface of a ring inside a square, by cutting the ring at each side in turn."""
    for axis, bound, sign in ((0, x0, 1), (0, x0 + size, -1), (1, y0, 1), (1, y0 + size, -1)):
        out = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            inside = [sign * (v[axis] - bound) >= 0 for v in (p, q)]
            if inside[0]:
                out.append(p)
            if inside[0] != inside[1]:
                t = (bound - p[axis]) / (q[axis] - p[axis])
                out.append(tuple(bound if k == axis else p[k] + t * (q[k] - p[k]) for k in (0, 1)))
        ring = out
    return abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:] + ring[:1]))) / 2


def _shares(wkt):
    shape, found = oracle.parse(wkt), defaultdict(float)
    for part in shape or []:
        for k, ring in enumerate(part):
            xs, ys = zip(*ring)
            for i in range(math.floor(min(xs) / 5), math.floor(max(xs) / 5) + 1):
                for j in range(math.floor(min(ys) / 5), math.floor(max(ys) / 5) + 1):
                    found[i * 5, j * 5] += _clipped_surface(ring[:-1], i * 5, j * 5) * (-1 if k else 1)
    total = sum(found.values())
    square = lambda x, y: f"POLYGON(({x} {y},{x} {y + 5},{x + 5} {y + 5},{x + 5} {y},{x} {y}))"
    return {square(*corner): s / total for corner, s in found.items() if s > 1e-11}


def test_shares_equal_clipping(spark, sf0001):
    areas = read_table(spark, sf0001, "areas_with_geom")
    made = [
        (1, "POLYGON((0 0,0 5,5 5,5 0,0 0))"),
        (2, "POLYGON((178 -1,178 3,183 3,183 -1,178 -1),(179 0,180 0,180 1,179 1,179 0))"),
        (3, "POLYGON((2 2,7 12,12 2,2 2))"),
        (4, "POLYGON EMPTY"),
        (5, None),
        (6, "POLYGON((0 0,5 5,5 0,0 5,0 0))"),
    ]
    areas = areas.unionByName(spark.createDataFrame(made, "id_area long, geom string"))
    got = defaultdict(dict)
    for row in square_shares(areas).collect():
        got[row.id_area][row.square] = row.share
    for area, wkt in [tuple(r) for r in areas.collect()]:
        want = _shares(wkt) if wkt and oracle.is_valid(wkt) else {}
        assert got[area].keys() == want.keys(), area
        assert all(got[area][square] == pytest.approx(share, rel=1e-6, abs=1e-9) for square, share in want.items()), area


def test_no_catch_gets_lost_and_grid_reports_read_it(spark, sf0001, tmp_path):
    path = str(tmp_path / "quadrants")
    mart = lake.build_quadrant_mart(spark, sf0001, path)
    _, total = duckdb_rows(
        sf0001,
        """SELECT sum(v_catch) FROM catches JOIN time_dim USING (id_time) JOIN gear_labels ON id_gear = id_geargroup_atlas
        JOIN flag_labels ON id_flag = id_flag_standard JOIN species ON id_species = id_species_standard
        WHERE id_catchunit IN (1, 3) AND NOT isnan(v_catch)""",
    )
    assert sum(r.value for r in mart.collect() if r.value is not None) == pytest.approx(total[0][0])
    heat = reports.catch_heatmap(spark, lake.LandedWarehouse(spark, sf0001, grid_catches=path)).collect()
    assert heat and all(oracle.parse(r.polygon)[0][0][0][0] % 5 == 0 for r in heat)
    assert Warehouse(spark, sf0001).grid_catches.columns == mart.columns
