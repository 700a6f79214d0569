"""Physical plans: filters reach the scans, dimensions are broadcast, nothing runs in Python."""

from __future__ import annotations

import pytest

from catchlens.plans import reports
from catchlens.sources.lake import grid_mart_from_star


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


STAR_JOBS = ["catch_by_country", "species_series", "cell_record_counts", "cell_catch_by_year", "species_with_catch"]
GRID_JOBS = ["catch_heatmap", "grid_species_series", "cell_density_classes", "species_in_grid"]


@pytest.mark.parametrize("name", STAR_JOBS + GRID_JOBS)
def test_no_python_and_no_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", STAR_JOBS)
def test_star_dimensions_are_broadcast_and_facts_never_shuffled_for_joins(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_report_filters_reach_the_fact_scan(spark, sf001):
    text = _plan(reports.cell_record_counts(spark, sf001))
    assert "PushedFilters: [In(id_catchunit, [1,3])" in text or "In(id_catchunit, [1,3])" in text
    assert "GreaterThan(v_catch,0.0)" in text


def test_grid_year_filter_reaches_the_scan(spark, sf001):
    text = _plan(reports.catch_heatmap(spark, sf001, 1980, 2000))
    assert "GreaterThanOrEqual(year,1980)" in text and "LessThanOrEqual(year,2000)" in text
    assert "GreaterThan(value,0.0)" in text


def test_country_report_reads_only_needed_columns(spark, sf001):
    text = _plan(reports.catch_by_country(spark, sf001))
    assert "loaded_at" not in text
