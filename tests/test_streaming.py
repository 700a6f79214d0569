"""Streaming jobs resume where they stopped: files arriving later are counted once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from catchlens.plans import reports
from catchlens.sources.schemas import TABLES
from catchlens.sources.tables import read_table
from catchlens.streaming import totals
from tests.compare import assert_same_rows


def _split_source(spark, source_dir):
    """A copy of the export whose catches folder fills up in two rounds."""
    root = tempfile.mkdtemp(prefix="catchlens-stream-src-")
    for name in TABLES:
        if name != "catches":
            read_table(spark, source_dir, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    facts = read_table(spark, source_dir, "catches").withColumn("part", F.pmod(F.xxhash64("id_area", "id_time", "loaded_at"), F.lit(5)))
    return root, facts


def test_restart_counts_every_row_once(spark, sf0001):
    root, facts = _split_source(spark, sf0001)
    target = os.path.join(root, "catches.parquet")
    first = facts.where("part < 2").drop("part")
    first.repartition(2).write.parquet(target)
    totals.streaming_catch_by_country(spark, root).collect()
    facts.where("part >= 2").drop("part").repartition(3).write.mode("append").parquet(target)
    streamed = totals.streaming_catch_by_country(spark, root)
    batch = reports.catch_by_country(spark, sf0001)
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])

    upserted = totals.streaming_country_year_upsert(spark, root)
    rows = [tuple(r) for r in upserted.select("year", "country", "catch_weight").collect()]
    assert len(rows) == len({(y, c) for y, c, _ in rows})
    assert_same_rows(rows, [tuple(r) for r in reports.catch_by_country_year(spark, sf0001).collect()])
