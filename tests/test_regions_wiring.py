"""Region-limited reports equal the plain reports restricted to the oracle's cells."""

from __future__ import annotations

import duckdb

from catchlens.functions.wkt import region_wkt
from catchlens.plans import geometry
from catchlens.plans.reference_sql import reference_sql
from catchlens.sources.schemas import TABLES
from catchlens.sources.tables import read_table
from tests import geometry_oracle as oracle
from tests.compare import assert_same_rows


def _restricted(source_dir, sql, kept_cells, cell_table, cell_col):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW src_{name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
        if name != cell_table:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM src_{name}")
    con.execute("CREATE TABLE kept_cells (cell VARCHAR)")
    con.executemany("INSERT INTO kept_cells VALUES (?)", [(c,) for c in kept_cells])
    con.execute(
        f"CREATE VIEW {cell_table} AS SELECT * FROM src_{cell_table} WHERE {cell_col} IN (SELECT cell FROM kept_cells)"
    )
    return con.execute(sql).fetchall()


def _oracle_cells(texts, regions):
    return {t for t in texts if t is not None and oracle.is_valid(t) and any(oracle.meets(t, region_wkt(r)) for r in regions)}


def test_grid_heatmap_in_regions(spark, sf001):
    grid_cells = {r.geom for r in read_table(spark, sf001, "grid_catches").select("geom").distinct().collect()}
    kept = _oracle_cells(grid_cells, geometry.TWO_REGIONS)
    sql = reference_sql()["catch_heatmap"].replace("BETWEEN 1946 AND 2014", "BETWEEN 1980 AND 2000")
    want = _restricted(sf001, sql, kept, "grid_catches", "geom")
    got = [tuple(r) for r in geometry.catch_heatmap_in_regions(spark, sf001).collect()]
    assert_same_rows(got, want)


def _areas_kept(spark, source_dir, regions):
    areas = {r.id_area: r.geom for r in read_table(spark, source_dir, "areas_with_geom").collect()}
    return _oracle_cells(set(areas.values()), regions)


def test_grid_series_and_densities_in_regions(spark, sf001):
    grid_cells = {r.geom for r in read_table(spark, sf001, "grid_catches").select("geom").distinct().collect()}
    one = _oracle_cells(grid_cells, geometry.TWO_REGIONS[:1])
    want = _restricted(sf001, reference_sql()["grid_species_series"], one, "grid_catches", "geom")
    got = [tuple(r) for r in geometry.grid_species_series_in_regions(spark, sf001).collect()]
    assert_same_rows(got, want)
    two = _oracle_cells(grid_cells, geometry.TWO_REGIONS)
    want = _restricted(sf001, reference_sql()["cell_density_classes"], two, "grid_catches", "geom")
    got = [tuple(r) for r in geometry.cell_density_classes_in_regions(spark, sf001).collect()]
    assert_same_rows(got, want)
