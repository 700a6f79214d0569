"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from catchlens.plans import estimates, grounds, outliers, profiles, quality, reports
from catchlens.plans.reference_sql import reference_sql
from catchlens.sources import lake
from catchlens.streaming import totals
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {
    "catch_records": reports.catch_records,
    "catch_records_with_cells": reports.catch_records_with_cells,
    "filtered_records": reports.filtered_records,
    "catch_by_country": reports.catch_by_country,
    "catch_by_country_year": reports.catch_by_country_year,
    "catch_by_country_for_species": reports.catch_by_country_for_species,
    "species_with_catch": reports.species_with_catch,
    "species_in_grid": reports.species_in_grid,
    "species_series": reports.species_series,
    "species_series_for_species": reports.species_series_for_species,
    "cell_record_counts": reports.cell_record_counts,
    "cell_catch_by_year": reports.cell_catch_by_year,
    "top_species_per_year": reports.top_species_per_year,
    "top_species_labels": reports.top_species_labels,
    "species_share_by_year": reports.species_share_by_year,
    "species_catch_trend": reports.species_catch_trend,
    "catch_by_ocean_year": reports.catch_by_ocean_year,
    "catch_by_gear_year": reports.catch_by_gear_year,
    "catch_by_family_year": reports.catch_by_family_year,
    "country_species_totals": reports.country_species_totals,
    "catch_by_month": reports.catch_by_month,
    "catch_heatmap": reports.catch_heatmap,
    "catch_heatmap_for_species": reports.catch_heatmap_for_species,
    "grid_species_series": reports.grid_species_series,
    "grid_species_series_for_species": reports.grid_species_series_for_species,
    "cell_density_classes": reports.cell_density_classes,
    "grid_top_species_per_year": reports.grid_top_species_per_year,
    "heatmap_year_extent": reports.heatmap_year_extent,
    "density_extent": reports.density_extent,
    "years_with_catch": reports.years_with_catch,
    "top_cells_per_year": reports.top_cells_per_year,
    "cell_species_richness": reports.cell_species_richness,
    "star_mart_reconciliation": reports.star_mart_reconciliation,
    "unit_mix_by_year": quality.unit_mix_by_year,
    "join_loss_report": quality.join_loss_report,
    "quarantine_bad_catch_rows": quality.quarantine_bad_catch_rows,
    "duplicate_catch_rows": quality.duplicate_catch_rows,
    "dimension_key_fanout": quality.dimension_key_fanout,
    "grid_grain_duplicates": quality.grid_grain_duplicates,
    "late_declarations": quality.late_declarations,
    "catch_facts_snapshot": lake.catch_facts_snapshot,
    "total_catch_snapshot": lake.total_catch_snapshot,
    "grid_mart_snapshot": lake.grid_mart_snapshot,
    "build_grid_mart": lake.build_grid_mart,
    "raise_catch_to_nominal": estimates.raise_catch_to_nominal,
    "monthly_nominal_catch": estimates.monthly_nominal_catch,
    "species_profiles": profiles.species_profiles,
    "suspicious_declarations": outliers.suspicious_declarations,
    "fishing_ground_shift": grounds.fishing_ground_shift,
    "streaming_catch_by_country": totals.streaming_catch_by_country,
    "streaming_country_year_upsert": totals.streaming_country_year_upsert,
    "streaming_cell_record_counts": totals.streaming_cell_record_counts,
    "streaming_heatmap": totals.streaming_heatmap,
    "streaming_load_day_totals": totals.streaming_load_day_totals,
}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    cols, duck = duckdb_rows(sf001, SQL[name])
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], duck)
