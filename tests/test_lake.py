"""Landing and splitting catch facts: schema checks, row accounting, re-runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catchlens.plans import quality
from catchlens.sources import lake
from catchlens.sources.schemas import TABLES
from catchlens.sources.tables import SchemaMismatchError, Warehouse, read_table


def _copy_with_drift(spark, source_dir):
    root = tempfile.mkdtemp(prefix="catchlens-drift-")
    for name in TABLES:
        read_table(spark, source_dir, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    drifted = os.path.join(root, "drifted")
    os.makedirs(drifted)
    facts = read_table(spark, source_dir, "catches").withColumn("v_catch", F.col("v_catch").cast("string"))
    facts.write.parquet(os.path.join(drifted, "catches.parquet"))
    return root, drifted


def test_landing_rejects_a_drifted_file(spark, sf0001):
    _, drifted = _copy_with_drift(spark, sf0001)
    with pytest.raises(SchemaMismatchError):
        lake.catch_facts_snapshot(spark, drifted, out_path=os.path.join(tempfile.mkdtemp(), "t"))


def test_landing_twice_gives_one_copy(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="catchlens-lake-"), "catches")
    n = read_table(spark, sf0001, "catches").count()
    assert lake.catch_facts_snapshot(spark, sf0001, out_path=out).count() == n
    assert lake.catch_facts_snapshot(spark, sf0001, out_path=out).count() == n


def test_clean_and_quarantined_rows_add_up(spark, sf0001):
    clean, quarantined = quality.split_catch_rows(Warehouse(spark, sf0001))
    n = read_table(spark, sf0001, "catches").count()
    assert clean.count() + quarantined.count() == n
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "unknown_key", "bad_weight", "unit"}


def test_summary_shuffles_facts_once(spark, sf0001):
    plan = lake.grid_mart_from_star(Warehouse(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(year") == 1
