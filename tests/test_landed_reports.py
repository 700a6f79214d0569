"""Reports over landed facts: the same rows as from the export, out of the asked years' folders alone."""

from __future__ import annotations

import pytest

from catchlens.plans import reports
from catchlens.sources import lake
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    paths = {name: str(root / name) for name in ("catches", "total_catches", "grid_catches")}
    for name, path in paths.items():
        lake.land_table(spark, sf0001, name, path)
    return lake.LandedWarehouse(spark, sf0001, **paths)


@pytest.mark.parametrize("name", ["catch_by_country_year", "cell_catch_by_year", "catch_heatmap"])
def test_same_rows_from_either_source(spark, sf0001, landed, name):
    report = getattr(reports, name)
    assert_same_rows(*([tuple(r) for r in report(spark, source, 1990, 1999).collect()] for source in (landed, sf0001)))


@pytest.mark.parametrize(("name", "column"), [("cell_catch_by_year", "catch_year"), ("catch_heatmap", "year")])
def test_other_years_are_skipped(spark, landed, name, column):
    plan = getattr(reports, name)(spark, landed, 1990, 1999)._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.split("PartitionFilters: ")[1:]]
    assert any(f"{column}#" in line.split("PushedFilters")[0] and "1990" in line.split("PushedFilters")[0] for line in filters)


def test_a_few_years_read_few_files(landed):
    every, some = landed.fact("catches"), landed.facts_between("catches", 1990, 1991)
    years = {file.split("catch_year=")[1].split("/")[0] for file in some.where("v_catch > 0").select("id_area").inputFiles()}
    assert len(every.inputFiles()) > 50
    read = {r[0].split("catch_year=")[1].split("/")[0] for r in some.select("_metadata.file_path").distinct().collect()}
    assert read <= {"1990", "1991", "__HIVE_DEFAULT_PARTITION__"} and read <= years
