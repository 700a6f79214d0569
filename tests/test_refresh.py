"""Refreshing the grid summary: equal to a rebuild, once only, and never half done."""

from __future__ import annotations

import pytest

from catchlens.sources import lake
from catchlens.sources.tables import Warehouse
from catchlens.sources.versions import VersionedTable
from tests.compare import assert_same_rows

CUTOFF = "2023-06-01 00:00:00"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_equals_a_rebuild_and_adds_nothing_twice(spark, sf0001, tmp_path):
    wh, path = Warehouse(spark, sf0001), str(tmp_path / "mart")
    lake.start_grid_mart(wh, path, CUTOFF)
    table = VersionedTable(spark, path)
    first = set(table.current().folders)
    lake.refresh_grid_mart(wh, path, "2023-09-01 00:00:00")
    revised = lake.refresh_grid_mart(wh, path)
    assert revised.count() > 0
    assert_same_rows(_rows(table.read()), _rows(lake.grid_mart_from_star(wh).select(*table.read().columns)))
    assert first & set(table.current().folders), "years without new declarations keep their files"
    refreshed = table.current()
    assert lake.refresh_grid_mart(wh, path).count() == 0
    assert table.current() == refreshed


def test_a_refresh_that_stops_midway_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    wh, path = Warehouse(spark, sf0001), str(tmp_path / "mart")
    lake.start_grid_mart(wh, path, CUTOFF)
    before = VersionedTable(spark, path).current()

    def stop(self, version):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            lake.refresh_grid_mart(wh, path)
    table = VersionedTable(spark, path)
    assert table.current() == before and table.read().count() > 0
    lake.refresh_grid_mart(wh, path)
    assert table.read().count() == lake.grid_mart_from_star(wh).count()


def test_summaries_merge_in_one_shuffle(spark):
    row = "2000 AS year, 1 AS month, 7L AS cell, 'a' AS gear, 'b' AS flag, 'c' AS species, 'd' AS species_scientific_name"
    old, new = (spark.sql(f"SELECT {row}, {value} AS value, 1L AS n_records") for value in ("2.5D", "4D"))
    merged = lake._merged(old, new)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [(r.value, r.n_records) for r in merged.collect()] == [(6.5, 2)]
