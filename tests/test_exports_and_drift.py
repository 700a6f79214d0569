"""Exported JSON files parse as one document each; drifted, old and neighbouring files are handled."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from catchlens.functions.colour import colour_class
from catchlens.operators.graph import connected_components
from catchlens.plans import exports
from catchlens.sources import lake
from catchlens.sources.schemas import TABLES
from catchlens.sources.tables import SchemaMismatchError
from catchlens.streaming import totals


def _document(path):
    return json.loads("".join(open(file).read() for file in sorted(glob.glob(f"{path}/part-*"))))


@pytest.mark.parametrize("export", [exports.heatmap_json_export, exports.located_cells_json_export])
def test_year_keyed_documents(spark, sf0001, tmp_path, export):
    rows = export(spark, sf0001, out_dir=str(tmp_path / "out")).collect()
    document = _document(tmp_path / "out")
    assert document == {str(r.year): json.loads(r.json) for r in rows}
    assert list(document) == sorted(document)
    for cells in document.values():
        assert cells == sorted(cells, key=lambda c: (-c["CatchWeightT"], c["Polygon"]))


@pytest.mark.parametrize("export", [exports.series_and_cells_export, exports.grid_series_and_cells_export])
def test_chart_pairs(spark, sf0001, tmp_path, export):
    rows = export(spark, sf0001, out_dir=str(tmp_path / "out")).collect()
    series, cells = _document(tmp_path / "out")
    assert [x["SeasonYear"] for x in series] == [str(year) for year in range(1946, 2015)]
    assert series + cells == [json.loads(r.json) for r in rows]


def test_species_lists_are_numbered_in_order(spark, sf0001, tmp_path):
    rows = exports.species_lists_json_export(spark, sf0001, out_dir=str(tmp_path / "out")).collect()
    for name, columns in (("catch", ("name", "id")), ("grid", ("name", "scientific_name"))):
        written = _document(tmp_path / "out" / name)
        assert written == [json.loads(r.json) for r in sorted(rows, key=lambda r: r.position) if r.list == name]
        keys = [tuple((x.get(c) is None, x.get(c) or "") for c in columns) for x in written]
        assert keys == sorted(keys)


def test_a_year_whose_totals_differ_only_by_rounding_has_no_colours(spark):
    row = spark.sql("SELECT 1.0000000000000002D AS hi, 1.0D AS lo").select(colour_class(F.col("hi"), F.col("lo"), F.col("hi")).alias("c"))
    assert row.first().c is None


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(12).select(F.lit(1).alias("g"), F.col("id").alias("node"))
    links = spark.range(11).select(F.lit(1).alias("g"), F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.label for r in connected_components(nodes, links, "g").collect()} == {0}


def test_a_drifted_second_file_is_rejected(spark, sf0001):
    root = tempfile.mkdtemp(prefix="catchlens-drift-")
    facts = spark.read.parquet(f"{sf0001}/catches.parquet").limit(50)
    facts.coalesce(1).write.parquet(f"{root}/catches.parquet")
    facts.drop("id_catchunit").coalesce(1).write.mode("append").parquet(f"{root}/catches.parquet")
    with pytest.raises(SchemaMismatchError):
        lake.catch_facts_snapshot(spark, root)


def test_streams_count_old_files_and_ignore_neighbours(spark, sf0001):
    root = tempfile.mkdtemp(prefix="catchlens-old-")
    for name in TABLES:
        if name != "catches":
            source = f"{sf0001}/{name}.parquet"
            (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{root}/{name}.parquet")
    facts = spark.read.parquet(f"{sf0001}/catches.parquet")
    first, second = facts.randomSplit([0.5, 0.5], 1)
    first.write.parquet(f"{root}/catches.parquet")
    second.limit(5).write.parquet(f"{root}/catches.parquet.bak")
    totals.streaming_load_day_totals(spark, root).collect()
    have = set(glob.glob(f"{root}/catches.parquet/part-*"))
    second.write.mode("append").parquet(f"{root}/catches.parquet")
    for file in set(glob.glob(f"{root}/catches.parquet/part-*")) - have:
        os.utime(file, (1e9, 1e9))
    counted = totals.streaming_load_day_totals(spark, root).agg(F.sum("n_rows")).first()[0]
    assert counted == first.count() + second.count()


