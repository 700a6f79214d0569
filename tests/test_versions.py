"""Versioned tables: complete at every moment, replaced by partition, cleaned up after."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catchlens.sources.versions import VersionedTable


def _rows(table):
    return sorted(((r.year, r.v) for r in table.read().collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(spark.createDataFrame([(1990, 1), (1991, 2), (None, 3)], "year int, v int"), "year", {"load": "a"})
    return table


def test_partitions_are_replaced_and_others_keep_their_files(spark, table):
    before = {folder for folder in table.current().folders if "1991" not in folder}
    table.write(spark.createDataFrame([(1991, 5), (1992, 6)], "year int, v int"), "year", {"load": "b"}, keep_others=True)
    assert _rows(table) == [(1990, 1), (1991, 5), (1992, 6), (None, 3)]
    assert before < set(table.current().folders) and table.current().marks == {"load": "b"}


def test_a_table_can_be_rewritten_from_itself(table):
    table.write(table.read().withColumn("v", F.col("v") * 10), "year")
    assert _rows(table) == [(1990, 10), (1991, 20), (None, 30)]


def test_a_failed_write_leaves_the_table_as_it_was(spark, table):
    failing = table.read().withColumn("v", F.when(F.col("year") == 1991, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.write(failing, "year")
    assert _rows(table) == [(1990, 1), (1991, 2), (None, 3)]


def test_a_write_that_never_gets_published_is_not_seen(spark, table, monkeypatch):
    def stop(version):
        raise RuntimeError("stopped before the switch")

    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(RuntimeError):
        table.write(spark.createDataFrame([(1990, 9)], "year int, v int"), "year")
    assert _rows(table) == [(1990, 1), (1991, 2), (None, 3)]


def test_empty_and_missing_tables(spark, table, tmp_path):
    assert table.write(table.read().limit(0), "year").count() == 0 and _rows(table) == []
    missing = VersionedTable(spark, str(tmp_path / "none"))
    assert missing.current() is None
    with pytest.raises(FileNotFoundError):
        missing.read()


def test_only_superseded_data_of_this_writer_is_removed(spark, table, tmp_path):
    other = VersionedTable(spark, table.path)
    for v in (7, 8, 9):
        other.write(spark.createDataFrame([(1990, v)], "year int, v int"), "year")
        other.remove_superseded()
    assert _rows(table) == [(1990, 9)]
    years = [os.path.join(d, x) for d, dirs, _ in os.walk(tmp_path / "table" / "data") for x in dirs if x.startswith("year=")]
    assert len(years) == 3 + 2  # the first writer's three, and the last two versions
