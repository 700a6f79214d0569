"""Geometry jobs against a brute-force oracle and hand-made shapes."""

from __future__ import annotations

import pytest

from catchlens.functions.wkt import region_wkt
from catchlens.operators import spatial
from catchlens.plans import geometry
from catchlens.sources.tables import read_table
from tests import geometry_oracle as oracle

# Hand-made shapes with the verdict the OGC polygon rules give them.
VALIDITY_CASES = [
    ("square", "POLYGON((0 0,0 1,1 1,1 0,0 0))", True),
    ("repeated vertex", "POLYGON((10 10,10 10,10 20,20 20,20 10,10 10))", True),
    ("empty", "POLYGON EMPTY", True),
    ("multi empty", "MULTIPOLYGON EMPTY", True),
    ("lower-case keyword, loose blanks", "polygon ( ( 0 0 , 0 1 , 1 1 , 1 0 , 0 0 ) )", True),
    ("bow tie", "POLYGON((0 0,5 5,5 0,0 5,0 0))", False),
    ("unclosed", "POLYGON((0 0,0 1,1 1,1 0))", False),
    ("too few points", "POLYGON((0 0,1 1,0 0))", False),
    ("spike", "POLYGON((0 0,0 2,0 1,1 1,1 0,0 0))", False),
    ("self-touching ring", "POLYGON((0 0,0 4,2 2,4 4,4 0,2 2,0 0))", False),
    ("hole inside", "POLYGON((0 0,0 10,10 10,10 0,0 0),(2 2,2 4,4 4,4 2,2 2))", True),
    ("hole touching shell once", "POLYGON((0 0,0 10,10 10,10 0,0 0),(0 5,2 6,2 4,0 5))", True),
    ("hole cutting interior", "POLYGON((0 0,0 10,10 10,10 0,0 0),(0 5,5 10,10 5,5 0,0 5))", False),
    ("hole outside", "POLYGON((0 0,0 10,10 10,10 0,0 0),(20 20,20 22,22 22,22 20,20 20))", False),
    ("hole crossing shell", "POLYGON((0 0,0 10,10 10,10 0,0 0),(5 5,5 15,15 15,15 5,5 5))", False),
    ("nested holes", "POLYGON((0 0,0 10,10 10,10 0,0 0),(1 1,1 9,9 9,9 1,1 1),(2 2,2 3,3 3,3 2,2 2))", False),
    ("disjoint parts", "MULTIPOLYGON(((0 0,0 1,1 1,1 0,0 0)),((5 5,5 6,6 6,6 5,5 5)))", True),
    ("parts touching at a corner", "MULTIPOLYGON(((0 0,0 1,1 1,1 0,0 0)),((1 1,1 2,2 2,2 1,1 1)))", True),
    ("parts sharing an edge", "MULTIPOLYGON(((0 0,0 1,1 1,1 0,0 0)),((1 0,1 1,2 1,2 0,1 0)))", False),
    ("overlapping parts", "MULTIPOLYGON(((0 0,0 2,2 2,2 0,0 0)),((1 1,1 3,3 3,3 1,1 1)))", False),
    ("part inside part", "MULTIPOLYGON(((0 0,0 10,10 10,10 0,0 0)),((2 2,2 3,3 3,3 2,2 2)))", False),
    ("part inside a hole", "MULTIPOLYGON(((0 0,0 10,10 10,10 0,0 0),(2 2,2 8,8 8,8 2,2 2)),((4 4,4 5,5 5,5 4,4 4)))", True),
    ("triangle on a square's boundary", "MULTIPOLYGON(((0 0,0 4,4 4,4 0,0 0)),((0 2,2 4,4 2,0 2)))", False),
    ("square inscribed in a diamond", "MULTIPOLYGON(((0 0,2 2,4 0,2 -2,0 0)),((1 1,3 1,3 -1,1 -1,1 1)))", False),
    ("hole leaving its shell through a vertex", "POLYGON((0 0,0 4,2 4,2 2,4 2,4 0,0 0),(1 1,1 3,2 2,3 3,3 1,1 1))", False),
    ("chain of holes across", "POLYGON((0 0,0 10,10 10,10 0,0 0),(0 5,3 7,5 5,0 5),(5 5,7 7,10 5,5 5))", False),
    ("ring of four holes", "POLYGON((0 0,0 9,9 9,9 0,0 0),(2 4,4 6,3 6,2 4),(4 6,6 4,6 6,4 6),(6 4,4 2,6 2,6 4),(4 2,2 4,2 2,4 2))", False),
    ("open chain of holes", "POLYGON((0 0,0 10,10 10,10 0,0 0),(0 5,3 7,5 5,0 5),(5 5,7 7,9 5,5 5))", True),
    ("three holes at one point", "POLYGON((0 0,0 9,9 9,9 0,0 0),(4 4,2 5,2 4,4 4),(4 4,5 6,6 6,4 4),(4 4,4 2,5 2,4 4))", True),
    ("parts touching at two corners", "MULTIPOLYGON(((0 0,0 3,3 3,3 2,1 2,1 1,3 1,3 0,0 0)),((3 1,4 1,4 2,3 2,3.5 1.5,3 1)))", True),
    ("not a polygon", "LINESTRING(0 0,1 1)", False),
    ("not numbers", "POLYGON((a b,c d,e f,a b))", False),
    ("missing parenthesis", "POLYGON((0 0,0 1,1 1,1 0,0 0)", False),
    ("null", None, False),
]


def test_oracle_agrees_with_hand_made_verdicts():
    for name, wkt, expected in VALIDITY_CASES:
        assert oracle.is_valid(wkt) == expected, name


def test_validity_of_hand_made_shapes(spark):
    rows = [(i, wkt) for i, (_, wkt, _) in enumerate(VALIDITY_CASES)]
    df = spark.createDataFrame(rows, "id long, geom string")
    got = {r.id: r.is_valid for r in spatial.validity(df, "id", "geom").collect()}
    for i, (name, _, expected) in enumerate(VALIDITY_CASES):
        assert got[i] == expected, name


def test_valid_cells_matches_oracle(spark, sf001):
    areas = {r.id_area: r.geom for r in read_table(spark, sf001, "areas_with_geom").collect()}
    got = {r.id_area: r.is_valid for r in geometry.valid_cells(spark, sf001).collect()}
    assert set(got) == set(areas)
    wrong = [i for i, g in areas.items() if got[i] != oracle.is_valid(g)]
    assert not wrong


def _grid_cells(spark):
    # A 24 x 12 grid of 5-degree cells spanning longitude -60..60 and latitude -30..30.
    rows = []
    for gx in range(24):
        for gy in range(12):
            x0, y0 = gx * 5 - 60, gy * 5 - 30
            wkt = f"POLYGON(({x0} {y0},{x0} {y0 + 5},{x0 + 5} {y0 + 5},{x0 + 5} {y0},{x0} {y0}))"
            rows.append((gx * 100 + gy, wkt, x0, y0))
    return rows


REGION_CASES = [
    ("inside one cell", ["1 1,1 2,2 2,2 1,1 1"], 1),
    ("exactly one cell; neighbours touch", ["0 0,0 5,5 5,5 0,0 0"], 9),
    ("box", ["-12 -7,-12 7,12 7,12 -7,-12 -7"], 24),
    ("triangle", ["1 1,18 1,1 18,1 1"], 10),
    ("ring with a hole", ["-19 -19,-19 19,19 19,19 -19,-19 -19),(-11 -11,-11 11,11 11,11 -11,-11 -11"], 48),
    ("outside the grid", ["100 50,100 60,110 60,110 50,100 50"], 0),
    ("box and triangle", ["-12 -7,-12 7,12 7,12 -7,-12 -7", "1 1,18 1,1 18,1 1"], 28),
]


def test_region_filter_counts(spark):
    cells = _grid_cells(spark)
    df = spark.createDataFrame([(i, w) for i, w, _, _ in cells], "id_area long, geom string")
    regions = sorted({r for _, rs, _ in REGION_CASES for r in rs})
    hits = spatial.cells_meeting_regions(df, "id_area", "geom", regions).collect()
    by_region: dict[str, set] = {r: set() for r in regions}
    for h in hits:
        by_region[regions[h.region_id - 1]].add(h.id_area)
    for name, rs, expected in REGION_CASES:
        got = set().union(*(by_region[r] for r in rs))
        want = {i for i, w, _, _ in cells if any(oracle.meets(w, region_wkt(r)) for r in rs)}
        assert got == want, name
        assert len(got) == expected, name


def test_region_filter_keeps_each_area_once(spark):
    cells = _grid_cells(spark)
    df = spark.createDataFrame([(i, w) for i, w, _, _ in cells], "id_area long, geom string")
    both = ["-12 -7,-12 7,12 7,12 -7,-12 -7", "1 1,18 1,1 18,1 1"]
    ids = [r.id_area for r in spatial.region_filter(df, both).collect()]
    assert len(ids) == len(set(ids)) == 28


def test_region_filter_matches_oracle_on_stored_areas(spark, sf001):
    areas = {r.id_area: r.geom for r in read_table(spark, sf001, "areas_with_geom").collect()}
    got = {r.id_area for r in geometry.region_filter(spark, sf001).collect()}
    want = {
        i
        for i, g in areas.items()
        if oracle.is_valid(g) and any(oracle.meets(g, region_wkt(r)) for r in geometry.TWO_REGIONS)
    }
    assert got == want


def test_malformed_regions_are_rejected():
    for bad in ["1 1,2 2,3 3", "a b,c d,e f,a b", "", "1 1,1 2,2 2,2 1"]:
        with pytest.raises(ValueError):
            spatial.check_region(bad)


def test_cell_geometry_and_boxes(spark):
    df = spark.createDataFrame(
        [(1, "MULTIPOLYGON(((0 0,0 1,1 1,0 0)),((5 5,5 7,7 7,5 5),(5.5 6,6 6.5,6 6,5.5 6)))"), (2, "POLYGON EMPTY"), (3, None), (4, "junk")],
        "id_area long, geom string",
    )
    from catchlens.functions.wkt import bounding_box, parse_wkt, point_count
    from pyspark.sql import functions as F

    rows = {
        r.id_area: r
        for r in df.select("id_area", parse_wkt(F.col("geom")).alias("shape"))
        .select("id_area", "shape", point_count(F.col("shape")).alias("n"), *bounding_box(F.col("shape")))
        .collect()
    }
    assert rows[1].n == 12 and len(rows[1].shape) == 2 and len(rows[1].shape[1]) == 2
    assert (rows[1].min_x, rows[1].min_y, rows[1].max_x, rows[1].max_y) == (0.0, 0.0, 7.0, 7.0)
    assert rows[2].shape == [] and rows[2].n == 0 and rows[2].min_x is None
    assert rows[3].shape is None and rows[3].n is None
    assert rows[4].shape is None
