"""Geometry-derived jobs against brute-force answers built from the oracle and DuckDB."""

from __future__ import annotations

import json
from catchlens.plans import exports, geometry
from catchlens.plans.reference_sql import reference_sql
from catchlens.sources.tables import read_table
from tests import geometry_oracle as oracle
from tests.compare import duckdb_rows


def test_hotspot_patches_are_connected_components_of_touching_hot_cells(spark, sf001):
    _, heat = duckdb_rows(sf001, reference_sql()["catch_heatmap"])
    hot = [(y, p) for y, p, _, c in heat if c is not None and c >= 25]
    by_year: dict[int, list[str]] = {}
    for y, p in hot:
        by_year.setdefault(y, []).append(p)
    want = {}
    for y, cells in by_year.items():
        parent = {c: c for c in cells}

        def find(c):
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        for i, a in enumerate(cells):
            for b in cells[i + 1 :]:
                if oracle.meets(a, b):
                    parent[find(a)] = find(b)
        groups: dict[str, list[str]] = {}
        for c in cells:
            groups.setdefault(find(c), []).append(c)
        for members in groups.values():
            for c in members:
                want[(y, c)] = (min(members), len(members))
    got = {(r.year, r.polygon): (r.patch, r.patch_cells) for r in geometry.hotspot_patches(spark, sf001).collect()}
    assert got == want


def test_geometry_issues_match_oracle(spark, sf001):
    area = {r.id_area for r in read_table(spark, sf001, "area").collect()}
    geoms = {r.id_area: r.geom for r in read_table(spark, sf001, "areas_with_geom").collect()}
    want = set()
    for i in area - set(geoms):
        want.add((i, "missing"))
    for i, g in geoms.items():
        if i not in area:
            want.add((i, "unlisted"))
        shape = oracle.parse(g)
        if g is None:
            want.add((i, "null"))
        elif shape == []:
            want.add((i, "empty"))
        elif not oracle.is_valid(g):
            want.add((i, "invalid"))
    got = {(r.id_area, r.issue) for r in geometry.geometry_issues(spark, sf001).collect()}
    assert got == want


def test_heatmap_json_orders_cells_and_omits_missing_colours(spark, sf001):
    rows = exports.heatmap_json_export(spark, sf001).collect()
    assert rows
    for r in rows:
        cells = json.loads(r.json)
        keys = [(-c["CatchWeightT"], c["Polygon"]) for c in cells]
        assert keys == sorted(keys)
        for c in cells:
            assert set(c) <= {"Polygon", "CatchWeightT", "color"}
            if len(cells) == 1:
                assert "color" not in c
